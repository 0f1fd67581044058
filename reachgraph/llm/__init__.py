"""Operators that prepare text for training language models.

Functions that run in Python on the executors travel with the job, so the
executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
