"""Data-quality views of the log: what the graph dropped, ignored or refused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators import events as ev
from reachgraph.operators.graph import EventGraph
from reachgraph.schema import FOLLOW, TWEET, UNFOLLOW
from reachgraph.session import scratch_path


def dropped_follows(g: EventGraph) -> DataFrame:
    """Follow events dropped because a user was not live, with the reason."""
    missing_f = F.col("lf_from").isNull()
    missing_d = F.col("ld_from").isNull()
    reason = (F.when(missing_f & missing_d, "both_unknown")
              .when(missing_f, "follower_unknown").otherwise("followed_unknown"))
    return (g.edge_events.filter((F.col("code") == FOLLOW) & (missing_f | missing_d))
            .select("seq", "follower_id", "followed_id", reason.alias("reason")))


def orphan_tweets(g: EventGraph) -> DataFrame:
    """Tweet events whose author was not live: stored, but seen by nobody."""
    return (g.authored.filter(F.col("al_from").isNull())
            .select("seq", "tweet_id", "user_id", "msg"))


def ignored_edge_events(g: EventGraph) -> DataFrame:
    """Follows of a pair already in force and unfollows of a pair not in force."""
    repeats = (g.edge_changes.filter(F.col("_follow") & ~F.col("_changed"))
               .select("seq", "code", "follower_id", "followed_id",
                       F.lit("repeat_follow").alias("kind")))
    applied = g.edge_changes.filter(~F.col("_follow") & F.col("_changed")).select("seq")
    absent = (g.edge_events.filter(F.col("code") == UNFOLLOW)
              .join(applied, "seq", "left_anti")
              .select("seq", "code", "follower_id", "followed_id",
                      F.lit("absent_unfollow").alias("kind")))
    return repeats.unionByName(absent)


def self_follows(g: EventGraph) -> DataFrame:
    return (g.intervals.filter(F.col("follower_id") == F.col("followed_id"))
            .select(F.col("follower_id").alias("user_id"), "valid_from", "valid_to"))


def log_health_audit(g: EventGraph) -> DataFrame:
    """audit, n: one row per data-quality count of the log, zeros included.

    Counts that need the same table come from one aggregate over it. What the graph
    dropped is what the log holds less what the graph has, so events of users who
    were not live need no joins of their own.
    """
    root = scratch_path(g.log.sparkSession, "audit")
    for table in ("lives", "edge_changes"):  # several counts need them
        g.keep(table, f"{root}/{table}")
    route, _ = ev.route_column()
    # Routes as numbers: a text would have to be sorted to be kept for each seq.
    routes = [FOLLOW, UNFOLLOW, TWEET, "reject"]
    number = F.array_position(F.array(*map(F.lit, routes)), route)
    per_event = g.log.groupBy("seq").agg(F.count(F.lit(1)).alias("stored"), F.max(number).alias("route"))
    routed = lambda name: F.count_if(F.col("route") == routes.index(name) + 1)
    log = per_event.agg(
        F.coalesce(F.sum("stored"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("events"), routed("reject").alias("rejected"),
        routed(FOLLOW).alias("_follows"), routed(UNFOLLOW).alias("_unfollows"), routed(TWEET).alias("_tweets"))
    follow, changed = F.col("_follow"), F.col("_changed")
    changes = g.edge_changes.agg(
        F.count_if(follow).alias("_live_follows"), F.count_if(follow & ~changed).alias("repeat_follows"),
        F.count_if(~follow & changed).alias("_applied"),
        F.count_if(follow & changed & (F.col("follower_id") == F.col("followed_id"))).alias("self_follows"))
    authored = g.tweet_lives.filter(F.col("al_from").isNotNull()).agg(F.count(F.lit(1)).alias("_authored"))
    parts = [
        log.crossJoin(changes).crossJoin(authored).select(
            "rows", "events", (F.col("rows") - F.col("events")).alias("copies"), "rejected",
            (F.col("_follows") - F.col("_live_follows")).alias("dropped_follows"), "repeat_follows",
            (F.col("_unfollows") - F.col("_applied")).alias("absent_unfollows"), "self_follows",
            (F.col("_tweets") - F.col("_authored")).alias("orphan_tweets")),
        g.blocked_deletes.agg(F.count(F.lit(1)).alias("blocked_deletes")),
        ev.late_events(g.log).agg(F.count(F.lit(1)).alias("late_events")),
        ev.duplicate_ids(g.log).agg(F.count_if(F.col("code") == "tweet").alias("repeated_tweet_ids")),
    ]
    return reduce(DataFrame.unionByName, (p.unpivot([], p.columns, "audit", "n") for p in parts))
