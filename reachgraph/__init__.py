"""Audience analytics for social-network event logs on Spark.

From an ordered log of sign-ups, deletes, follows, unfollows and posts the
library rebuilds the follower graph as it stood at every point of the log,
lists who could have seen each post, and reports reach (distinct viewers) and
impressions (views) per message over any time frame, together with the error
that comes from adding distinct counts across frames.

Everything is a DataFrame-to-DataFrame function; Catalyst plans the work.
"""

__all__ = ["schema"]
