"""Stored tables, order and daily reach of whole jobs."""

import glob
import os

from pyspark.sql import functions as F

from logs import EDGE_LOG, log_df
from reachgraph.operators import audit, events
from reachgraph.operators.graph import EventGraph
from reachgraph.plans import io_queries, more_queries, stream_queries
from reachgraph.session import work_root
from reachgraph.sources import publish
from reachgraph.sources.tables import read_event_log


def newest(spark, name):
    return max(glob.glob(f"{work_root(spark)}/{name}-*"), key=os.path.getmtime)


def test_positions_follow_the_order_in_even_slices(spark):
    # Made-up times: one far off, many missing, many equal.
    times = [10 ** 17, *[None] * 40, *[5] * 40, *range(20)]
    rows = [(i, "user", i, t, f"n{i}", None, None, None, None, None) for i, t in enumerate(times)]
    got = events.order_events(log_df(spark, rows), slices=5).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[3] is None, r[3] or 0, r[2]))
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [r.id for r in got] == [r[2] for r in expected]
    slices = [spark.read.parquet(f).count() for f in glob.glob(newest(spark, "ordered") + "/*.parquet")]
    assert max(slices) < len(rows) / 2


def test_published_files_are_in_order(spark, tmp_path):
    publish.publish_records(publish.event_records(log_df(spark, EDGE_LOG)), str(tmp_path / "topic"), partitions=3)
    seqs = []
    for path in sorted(glob.glob(str(tmp_path / "topic" / "*" / "*.json"))):
        with open(path, encoding="utf-8") as lines:
            seqs += [int(line.split('"seq":')[1].split(",")[0]) for line in lines]
    assert seqs == sorted(r[0] for r in EDGE_LOG)


def test_audit_counts_equal_the_listed_rows(spark, data_root):
    g = EventGraph(read_event_log(spark, f"{data_root}/odd"))
    got = {r.audit: r.n for r in audit.log_health_audit(g).collect()}
    ignored = audit.ignored_edge_events(g)
    distinct = events.distinct_events(g.log).count()
    assert got == {
        "rows": g.log.count(), "events": distinct, "copies": g.log.count() - distinct,
        "rejected": events.rejected_events(g.log).count(), "dropped_follows": audit.dropped_follows(g).count(),
        "orphan_tweets": audit.orphan_tweets(g).count(), "blocked_deletes": g.blocked_deletes.count(),
        "late_events": events.late_events(g.log).count(), "self_follows": audit.self_follows(g).count(),
        "repeat_follows": ignored.filter("kind = 'repeat_follow'").count(),
        "absent_unfollows": ignored.filter("kind = 'absent_unfollow'").count(),
        "repeated_tweet_ids": events.duplicate_ids(g.log).filter("code = 'tweet'").count()}


def test_ingest_stores_rejected_lines_and_counts(spark, tmp_path):
    # Made-up lines: a whole event, one cut off and a blank one.
    lines = [("spool/x0001.dat", 1, '{"seq": 1, "code": "user"}'), ("spool/x0001.dat", 2, '{"seq": 2, "co'), ("spool/x0001.dat", 3, " ")]
    spark.createDataFrame(lines, "path string, line_no long, value string").write.parquet(str(tmp_path / "chunk_lines.parquet"))
    found = io_queries.event_file_ingest(spark, str(tmp_path))
    path = newest(spark, "ingest")
    counts = spark.read.json(f"{path}/counts").first()
    assert [r.seq for r in found.collect()] == [1]
    assert [(r.line_no, r.raw) for r in spark.read.parquet(f"{path}/quarantine").collect()] == [(2, '{"seq": 2, "co')]
    assert (counts["read"], counts.skipped, counts.rejected) == (3, 1, 1)


def test_merge_stores_every_table(spark, data_root):
    log = read_event_log(spark, f"{data_root}/sf0.001")
    got = more_queries.incremental_graph_merge(spark, f"{data_root}/sf0.001")
    full = EventGraph(log)
    path = newest(spark, "graph_state") + "/merged"
    for name, table in {"follow_history": full.follow_history, "user_history": full.lives,
                        "tweet_registry": full.registry, "views": full.view_log}.items():
        stored = spark.read.parquet(f"{path}/{name}").select(*table.columns)
        assert sorted(stored.collect(), key=repr) == sorted(table.collect(), key=repr), name
    assert got.count() == full.follow_history.count()


def test_streamed_daily_reach_has_every_day(spark, data_root):
    got = {(r.msg, r.day): r.reach for r in stream_queries.stream_daily_reach(spark, f"{data_root}/sf0.001").collect()}
    views = spark.read.parquet(newest(spark, "graph_stream") + "/state/message_views")
    expected = views.groupBy("msg", F.date_trunc("day", F.timestamp_micros("ts")).alias("day")).agg(
        F.countDistinct("viewer_id").alias("reach"))
    assert got and got == {(r.msg, r.day): r.reach for r in expected.collect()}


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "x y"), ("a", 2, "x")], "path string, line_no long, value string")
    lines.repartition(2).write.parquet(f"{tmp_path}/chunk_lines.parquet")
    assert {(r.word, r.n) for r in stream_queries.stream_word_counts(spark, str(tmp_path)).collect()} == {("x", 2), ("y", 1)}
