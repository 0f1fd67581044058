"""Jobs over the rebuilt graph. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.operators import audit, calendar, frames, lookups, reach
from reachgraph.operators import events as ev
from reachgraph.operators.graph import EventGraph
from reachgraph.sources.tables import (read_audience_requests, read_event_log,
                                       read_report_frames)
from reachgraph.session import scratch_path


def graph_of(spark: SparkSession, data_dir: str) -> EventGraph:
    return EventGraph(read_event_log(spark, data_dir))


# -- events ------------------------------------------------------------------
def route_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The route of each event; rejected ones are also stored, with all their fields. ``strict`` fails on the first of them."""
    log = read_event_log(spark, data_dir)
    ev.rejected_events(log).write.parquet(scratch_path(spark, "quarantine"))
    return ev.route_events(log, strict)


def tweet_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tweet_events(read_event_log(spark, data_dir))


def normalize_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.normalize_retweets(ev.distinct_events(read_event_log(spark, data_dir)))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.order_events(read_event_log(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_counts(read_event_log(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_events(read_event_log(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_ids(read_event_log(spark, data_dir))


# -- graph tables --------------------------------------------------------------
def view_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view of the log. The tables of the graph are stored side by side, each made from those before it."""
    log = read_event_log(spark, data_dir)
    g = EventGraph(log)
    root = scratch_path(spark, "graph")
    ev.rejected_events(log).write.parquet(f"{root}/rejected")
    for name, table in {"user_history": "lives", "follow_history": "intervals", "tweets": "registry",
                        "tweeted": "authorship", "views": "view_log"}.items():
        kept = g.keep(table, f"{root}/{name}")
        if table == "authorship":
            g.tweet_times = kept.select("seq", "tweet_id", "user_id", "ts")  # only tweets of live authors have views
    return g.view_log


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).lives


def user_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).user_registry


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).follow_history


def accepted_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).accepted_follows


def tweet_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).registry


def authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).authorship.select("seq", "user_id", "tweet_id", "ts")


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_of(spark, data_dir).blocked_deletes


def tweet_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.tweet_viewers(graph_of(spark, data_dir))


def tweet_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.tweet_audience_sizes(graph_of(spark, data_dir))


def followers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.followers_of(graph_of(spark, data_dir),
                                read_audience_requests(spark, data_dir))


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.edge_list(graph_of(spark, data_dir))


def follows_at(spark: SparkSession, data_dir: str, s: int | None = None) -> DataFrame:
    return lookups.follows_at(graph_of(spark, data_dir), s)


def users_alive_at(spark: SparkSession, data_dir: str, s: int | None = None) -> DataFrame:
    return lookups.users_alive_at(graph_of(spark, data_dir), s)


def followers_of_hot(spark: SparkSession, data_dir: str, min_share: float = 0.002) -> DataFrame:
    """The audiences of celebrity accounts."""
    return lookups.followers_of_hot(graph_of(spark, data_dir), min_share)


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.follower_counts(graph_of(spark, data_dir))


def follow_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.follow_degree_distribution(graph_of(spark, data_dir))


# -- audits ----------------------------------------------------------------------
def dropped_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.dropped_follows(graph_of(spark, data_dir))


def orphan_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_tweets(graph_of(spark, data_dir))


def ignored_edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ignored_edge_events(graph_of(spark, data_dir))


def self_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.self_follows(graph_of(spark, data_dir))


def log_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.log_health_audit(graph_of(spark, data_dir))


# -- reach -------------------------------------------------------------------
def message_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.message_reach(graph_of(spark, data_dir))


def message_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.message_impressions(graph_of(spark, data_dir))


def tweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.tweet_reach(graph_of(spark, data_dir))


def author_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.author_audience(graph_of(spark, data_dir))


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each message reached the same people."""
    return reach.reach_frequency(graph_of(spark, data_dir))


def viewer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.viewer_exposure(graph_of(spark, data_dir))


def network_reach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.network_reach_total(graph_of(spark, data_dir))


def top_messages_by_reach(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reach.top_messages_by_reach(graph_of(spark, data_dir), k)


def retweet_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.retweet_amplification(graph_of(spark, data_dir))


def approx_message_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_message_reach(graph_of(spark, data_dir))


# -- halves and the additivity error -----------------------------------------
def time_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.time_midpoint(graph_of(spark, data_dir))


def boundary_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.boundary_tweets(graph_of(spark, data_dir))


def boundary_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.boundary_cut(graph_of(spark, data_dir))


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.split_frames(graph_of(spark, data_dir))


def reach_by_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.reach_by_frame(graph_of(spark, data_dir))


def summed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.summed_reach(graph_of(spark, data_dir))


def additivity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.additivity_error(graph_of(spark, data_dir))


def mean_additivity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.mean_additivity_error(graph_of(spark, data_dir))


def reach_error_by_frame_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.reach_error_by_frame_count(graph_of(spark, data_dir))


# -- calendar and report windows ---------------------------------------------------
def reach_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.reach_by_period(graph_of(spark, data_dir), "day")


def reach_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.reach_by_period(graph_of(spark, data_dir), "hour")


def reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.reach_rollup(graph_of(spark, data_dir))


def daily_additivity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.daily_additivity_error(graph_of(spark, data_dir))


def reach_by_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.reach_by_report_frame(graph_of(spark, data_dir),
                                          read_report_frames(spark, data_dir))


def report_frame_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.report_frame_error(graph_of(spark, data_dir),
                                       read_report_frames(spark, data_dir))
