"""Event-level operators: copies, routing, retweets, kinds and order.

The log may hold exact copies of a row (same seq). Every operator that
counts events first reduces the log to one row per seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.joins import deal
from reachgraph.operators.ordering import with_positions, with_prior_max
from reachgraph.schema import (DEL_USER, EVENT_COLUMNS, FOLLOW, KNOWN_CODES, RETWEET,
                               TWEET, UNFOLLOW, USER)


class RejectedEventError(RuntimeError):
    """Raised in strict mode when the log holds an event that cannot apply."""


def distinct_events(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per seq. Rows sharing a seq are copies, so any one will do. ``tasks`` is as in ``deal``."""
    return deal(log, tasks, "seq").dropDuplicates(["seq"])


def normalize_retweets(events: DataFrame) -> DataFrame:
    """A retweet becomes a tweet of the same text by the retweeter."""
    return events.withColumn(
        "code", F.when(F.col("code") == RETWEET, F.lit(TWEET)).otherwise(F.col("code")))


def applied_kind(code: Column | None = None) -> Column:
    """The kind an event applies as: the stored code, retweets as tweets."""
    code = F.col("code") if code is None else code
    return F.when(code == RETWEET, F.lit(TWEET)).otherwise(code)


def has_fields(kind: Column = None) -> Column:
    """True when the fields the event kind needs are all present."""
    kind = applied_kind() if kind is None else kind
    c = F.col
    return (F.when(kind == USER, c("id").isNotNull() & c("name").isNotNull())
            .when(kind == DEL_USER, c("id").isNotNull())
            .when(kind.isin(FOLLOW, UNFOLLOW),
                  c("follower_id").isNotNull() & c("followed_id").isNotNull())
            .when(kind == TWEET, c("id").isNotNull() & c("user_id").isNotNull()
                  & c("msg").isNotNull() & c("ts").isNotNull())
            .otherwise(F.lit(False)))


def is_accepted(kind_name: str) -> Column:
    """Filter for events of one applied kind that carry the fields it needs."""
    return (applied_kind() == kind_name) & has_fields()


def accepted(log: DataFrame, *kinds: str, tasks: int | None = None) -> DataFrame:
    """One row per seq of the events that apply as one of ``kinds``.

    Copies are equal in every column, so the filter comes first: the scan skips
    other codes and only the events that are wanted get shuffled.
    """
    codes = [*kinds, *([RETWEET] if TWEET in kinds else [])]
    fits = F.lit(False)
    for kind in kinds:
        fits = fits | is_accepted(kind)
    return distinct_events(log.filter(F.col("code").isin(codes)).filter(fits), tasks)


def route_column(kind: Column = None) -> tuple[Column, Column]:
    """(route, reason) for an event with the given applied kind."""
    kind = applied_kind() if kind is None else kind
    known = kind.isin(*KNOWN_CODES)
    route = F.when(known & has_fields(kind), kind).otherwise(F.lit("reject"))
    reason = (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_code"))
              .when(~has_fields(kind), F.lit("missing_field")))
    return route, reason


def route_events(log: DataFrame, strict: bool = False) -> DataFrame:
    """Routes each event to its handler, or to 'reject' with a reason.

    One row per seq: seq, stored code, route, reason. In strict mode the
    first rejected event (least seq) raises instead.
    """
    route, reason = route_column()
    routed = distinct_events(log).select("seq", "code", route.alias("route"),
                                         reason.alias("reason"))
    if strict:
        first = routed.filter(F.col("route") == "reject").orderBy("seq").limit(1).collect()
        if first:
            raise RejectedEventError(
                f"event seq={first[0]['seq']} rejected: {first[0]['reason']}")
    return routed


def rejected_events(log: DataFrame) -> DataFrame:
    """The quarantine: every rejected event with all its fields and a reason."""
    route, reason = route_column()
    return (distinct_events(log.filter(route == "reject")).withColumn("reason", reason)
            .select(*EVENT_COLUMNS, "reason"))


def tweet_events(log: DataFrame) -> DataFrame:
    """Accepted tweet and retweet events with the fields reach needs."""
    return accepted(log, TWEET).select("seq", "msg", "ts", "id")


def event_counts(log: DataFrame) -> DataFrame:
    """Number of events per stored code; null is one group."""
    return distinct_events(log).groupBy("code").agg(F.count(F.lit(1)).alias("n"))


# Rank of each kind when a log without positions is put in order.
KIND_RANK = {USER: 1, FOLLOW: 2, UNFOLLOW: 3, TWEET: 4, RETWEET: 4, DEL_USER: 5}
OTHER_KIND_RANK = 6


def kind_rank(code: Column | None = None) -> Column:
    code = F.col("code") if code is None else code
    rank = F.lit(OTHER_KIND_RANK)
    for kind, value in KIND_RANK.items():
        rank = F.when(code == kind, F.lit(value)).otherwise(rank)
    return rank


def order_events(log: DataFrame, slices: int | None = None) -> DataFrame:
    """Numbers a log that lacks positions by time, kind and content.

    Order: ts ascending (nulls last), kind rank, then id, name, follower_id,
    followed_id, msg, user_id, original_user_id ascending with nulls first.
    """
    rows = distinct_events(log).drop("seq").withColumn("_rank", kind_rank())
    order = [F.col("ts").asc_nulls_last(), F.col("_rank")] + [
        F.col(c).asc_nulls_first() for c in
        ["id", "name", "follower_id", "followed_id", "msg", "user_id", "original_user_id"]]
    numbered = with_positions(rows, order, slices=slices)
    return numbered.select("position", *[c for c in EVENT_COLUMNS if c != "seq"])


def late_events(log: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Events whose ts is earlier than some ts already seen in seq order."""
    rows = distinct_events(log).filter(F.col("ts").isNotNull()).select("seq", "code", "ts")
    kwargs = {"bucket_rows": bucket_rows} if bucket_rows else {}
    with_prior = with_prior_max(rows, "seq", "ts", "prior_max_ts", **kwargs)
    return (with_prior.filter(F.col("ts") < F.col("prior_max_ts"))
            .select("seq", "code", "ts", "prior_max_ts",
                    (F.col("prior_max_ts") - F.col("ts")).alias("lateness")))


def duplicate_ids(log: DataFrame) -> DataFrame:
    """User and tweet ids carried by more than one event; retweets as tweets."""
    kind = applied_kind()
    return (distinct_events(log)
            .filter(kind.isin(USER, TWEET) & F.col("id").isNotNull())
            .groupBy(kind.alias("code"), "id").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what the event-level queries return; the tests compare the operators with it.
EVENT_COUNTS_SQL = """
SELECT code, count(*) AS n
FROM (SELECT DISTINCT ON (seq) * FROM event_log) e
GROUP BY code
"""

DUPLICATE_IDS_SQL = """
SELECT CASE WHEN code = 'retweet' THEN 'tweet' ELSE code END AS code, id, count(*) AS n
FROM (SELECT DISTINCT ON (seq) * FROM event_log) e
WHERE code IN ('user', 'tweet', 'retweet') AND id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
"""

TWEET_EVENTS_SQL = """
SELECT seq, msg, ts, id
FROM (SELECT DISTINCT ON (seq) * FROM event_log) e
WHERE code IN ('tweet', 'retweet')
  AND id IS NOT NULL AND user_id IS NOT NULL AND msg IS NOT NULL AND ts IS NOT NULL
"""

LATE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, code, ts FROM event_log WHERE ts IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_max_ts FROM e)
SELECT seq, code, ts, prior_max_ts, prior_max_ts - ts AS lateness
FROM w WHERE ts < prior_max_ts
"""

ROUTE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) *,
                  CASE WHEN code = 'retweet' THEN 'tweet' ELSE code END AS kind
           FROM event_log),
f AS (SELECT *, CASE kind
        WHEN 'user' THEN id IS NOT NULL AND name IS NOT NULL
        WHEN 'del_user' THEN id IS NOT NULL
        WHEN 'follow' THEN follower_id IS NOT NULL AND followed_id IS NOT NULL
        WHEN 'unfollow' THEN follower_id IS NOT NULL AND followed_id IS NOT NULL
        WHEN 'tweet' THEN id IS NOT NULL AND user_id IS NOT NULL AND msg IS NOT NULL
                          AND ts IS NOT NULL
        ELSE NULL END AS ok
      FROM e)
SELECT seq, code,
       CASE WHEN ok THEN kind ELSE 'reject' END AS route,
       CASE WHEN ok IS NULL THEN 'unknown_code' WHEN NOT ok THEN 'missing_field' END AS reason
FROM f
"""
