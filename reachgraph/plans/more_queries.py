"""Multi-pass jobs: incremental merge, refuse-not-detach replay, sketches, generation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.operators import calendar, generate, replay
from reachgraph.operators.events import distinct_events, is_accepted
from reachgraph.operators.graph import EventGraph
from reachgraph.session import scratch_path
from reachgraph.sources.publish import event_chunks, write_chunks
from reachgraph.sources.tables import read_event_log, read_report_frames


def _middle_seq(log: DataFrame) -> int:
    row = log.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return 0 if row.lo is None else row.lo + (row.hi - row.lo) // 2


def incremental_graph_merge(spark: SparkSession, data_dir: str, c: int | None = None) -> DataFrame:
    """Saves graph state at cut c (default: the middle seq), merges the rest, stores all merged tables, returns follows."""
    log = read_event_log(spark, data_dir)
    cut = _middle_seq(log) if c is None else c
    state = scratch_path(spark, "graph_state")
    replay.save_graph_state(log, cut, state)
    for name, table in replay.merge_after_cut(spark, log, cut, state).items():
        table.write.parquet(f"{state}/merged/{name}", compression="zstd")
    return spark.read.parquet(f"{state}/merged/follow_history")


def skip_blocked_deletes_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_skipping_blocked_deletes(read_event_log(spark, data_dir)).view_log


def daily_reach_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one HLL sketch per message and day, then answers week frames from them."""
    g = EventGraph(read_event_log(spark, data_dir))
    path = scratch_path(spark, "daily_sketches")
    calendar.daily_sketches(g).write.mode("overwrite").parquet(os.path.join(path, "sketches"))
    calendar.tweet_days(g).write.mode("overwrite").parquet(os.path.join(path, "days"))
    sketches = spark.read.parquet(os.path.join(path, "sketches"))
    days = spark.read.parquet(os.path.join(path, "days"))
    weeks = read_report_frames(spark, data_dir).filter(F.col("kind") == "week")
    return calendar.merge_day_sketches(sketches, days, weeks)


def _user_count(spark: SparkSession, data_dir: str) -> int:
    """How many users the stored log adds; generated logs are sized from it."""
    users = distinct_events(read_event_log(spark, data_dir)).filter(is_accepted("user"))
    return users.select("id").distinct().count()


def synthetic_log_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated log with as many users as the stored one, written as ordered chunks."""
    log = generate.synthetic_log(spark, _user_count(spark, data_dir))
    path = scratch_path(spark, "generated_log")
    log.write.mode("overwrite").parquet(os.path.join(path, "events"))
    stored = spark.read.parquet(os.path.join(path, "events"))
    write_chunks(event_chunks(stored), os.path.join(path, "chunks"), compression="gzip")
    return stored


def generate_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    users = generate.generate_users(spark, _user_count(spark, data_dir))
    return generate.generate_follows(users)


def generate_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    users = generate.generate_users(spark, _user_count(spark, data_dir))
    return generate.generate_tweets(users)
