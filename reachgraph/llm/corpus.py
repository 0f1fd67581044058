"""What the corpus operators share: reading, storing between steps, folding case."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.session import scratch_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs a re-read and not a re-run of what came before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null is empty.

    ``lower`` also folds letters outside ASCII, so it serves plain ASCII texts
    only, where it is several times faster than ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keeps_own(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes an operator pass on own columns that are named like its working columns.

    Working columns begin with an underscore. Own columns that do have other names
    while the operator runs and get theirs back in its result.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {own: unused(f"own{own}", docs) for own in docs.columns if own.startswith("_")}
        if not aside:
            return operator(docs, *args, **kwargs)
        out = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
        return out.withColumnsRenamed({other: own for own, other in aside.items()})
    return run
