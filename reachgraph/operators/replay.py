"""Graph variants that need more than one pass: merging after a cut, and
replaying with refused deletes skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.events import accepted
from reachgraph.operators.graph import EventGraph
from reachgraph.operators.joins import spread_join
from reachgraph.schema import (DEL_USER, EVENT_COLUMNS, EVENT_SCHEMA, FOLLOW, RETWEET, TWEET,
                               UNFOLLOW, USER)
from reachgraph.session import scratch_path, stored


def save_graph_state(log: DataFrame, cut: int, path: str) -> None:
    """Builds the graph from events with seq <= cut and saves its tables under ``path``, each made from those before it."""
    g = EventGraph(log.filter(F.col("seq") <= cut))
    for name, table in {"lives": "lives", "intervals": "intervals", "registry": "registry", "views": "view_log"}.items():
        g.keep(table, os.path.join(path, name), mode="overwrite")


def state_as_events(spark, lives: DataFrame, intervals: DataFrame) -> DataFrame:
    """Open lives and open follows turned back into the events that opened them."""
    users = (lives.filter(F.col("valid_to").isNull())
             .select(F.col("valid_from").alias("seq"), F.lit(USER).alias("code"),
                     F.col("user_id").alias("id"), "name"))
    follows = (intervals.filter(F.col("valid_to").isNull())
               .select(F.col("valid_from").alias("seq"), F.lit(FOLLOW).alias("code"),
                       "follower_id", "followed_id"))
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    return (empty.unionByName(users, allowMissingColumns=True)
            .unionByName(follows, allowMissingColumns=True))


def merge_after_cut(spark, log: DataFrame, cut: int, state_path: str) -> dict:
    """Merges events after ``cut`` into the saved state; returns the merged tables.

    Closed lives and intervals stay as saved; open ones are replayed with the
    new events, which close them in place or leave them open, and new ones
    are appended. Users and tweets keep their first name and first text.
    """
    lives = spark.read.parquet(os.path.join(state_path, "lives"))
    intervals = spark.read.parquet(os.path.join(state_path, "intervals"))
    registry = spark.read.parquet(os.path.join(state_path, "registry"))
    later = log.filter(F.col("seq") > cut).select(*EVENT_COLUMNS)
    g = EventGraph(state_as_events(spark, lives, intervals).unionByName(later))
    for name in ("lives", "intervals"):  # all merged tables but the tweets need them
        g.keep(name, scratch_path(spark, f"merged-{name}"))
    cols = ["follower_id", "followed_id", "valid_from", "valid_to"]
    follows = intervals.filter(F.col("valid_to").isNotNull()).select(*cols).unionByName(
        g.intervals.select(*cols))
    users = lives.filter(F.col("valid_to").isNotNull()).unionByName(g.lives)
    new_tweets = g.registry.join(registry.select("tweet_id"), "tweet_id", "left_anti")
    views = g.view_log.filter(F.col("seq") > cut)
    return {"follow_history": follows, "user_history": users,
            "tweet_registry": registry.unionByName(new_tweets),
            "views": spark.read.parquet(os.path.join(state_path, "views")).unionByName(views)}


def _without(log: DataFrame, skipped: DataFrame) -> DataFrame:
    """The log without the skipped deletes. Other events never meet the list."""
    is_delete = F.col("code").eqNullSafe(DEL_USER)
    return log.filter(~is_delete).unionByName(log.filter(is_delete).join(skipped, "seq", "left_anti"))


def _concerning(log: DataFrame, users: DataFrame, hot: dict | None) -> DataFrame:
    """The events that decide whether ``users`` have an edge at some moment.

    These are their follows in both directions, the tweets that they wrote or that
    someone they ever followed wrote, and the additions and deletes of all users. An
    event can come twice, which changes nothing.
    """
    def of(events: DataFrame, key: str, some: DataFrame) -> DataFrame:
        return spread_join(events, key, some.withColumnRenamed("user_id", "_user"), "_user", None, hot,
                           how="left_semi", spread_by=["seq"])

    follows = log.filter(F.col("code").isin(FOLLOW, UNFOLLOW))
    following = of(follows, "follower_id", users)
    authors = users.unionByName(following.select(F.col("followed_id").alias("user_id"))).distinct()
    return (log.filter(F.col("code").isin(USER, DEL_USER)).unionByName(following)
            .unionByName(of(follows, "followed_id", users))
            .unionByName(of(log.filter(F.col("code").isin(TWEET, RETWEET)), "user_id", authors)))


def replay_skipping_blocked_deletes(log: DataFrame) -> EventGraph:
    """The graph when a delete of a user who still has edges is refused and skipped.

    Skipping a delete keeps a user and its edges alive, which can block later
    deletes, so outcomes depend on earlier ones. Skipping only ever adds
    lives and edges, so the set of refused deletes grows monotonically to a
    fixpoint: start with none skipped, add every delete found blocked, and
    repeat until no new delete is blocked.

    Only users with a delete that isn't refused yet can still change the outcome.
    Each round therefore looks at the events around them alone, taken from those
    of the round before, and the whole graph is built once, at the end.
    """
    deletes = stored(accepted(log, DEL_USER).select("seq", F.col("id").alias("user_id")), "deletes")
    hot = EventGraph(log).hot
    texts = F.when(F.col("msg").isNotNull(), F.lit("")).alias("msg")  # edges don't depend on what was said
    around = log.select(*[texts if c == "msg" else c for c in EVENT_COLUMNS])
    skipped = deletes.select("seq").limit(0)
    while True:
        users = deletes.join(skipped, "seq", "left_anti").select("user_id").distinct()
        around = stored(_concerning(_without(around, skipped), users, hot), "around-deletes")
        g = EventGraph(around, salted=False)
        g.hot = hot
        blocked = stored(g.blocked_deletes.select("seq"), "refused")
        if blocked.isEmpty():
            return EventGraph(_without(log, skipped))
        skipped = skipped.unionByName(blocked)
