"""Tables that several parts of a job need are made once, with the same results.

All logs here are made up for the tests.
"""

from pyspark.sql import functions as F

from logs import EDGE_LOG, ev, log_df
from reachgraph.operators import audit
from reachgraph.operators.graph import EventGraph
from reachgraph.schema import EVENT_COLUMNS, RECORD_SCHEMA
from reachgraph.streaming.graph_stream import GraphStream, classify_records

# Copies, events without a field they need, unknown kinds and users, and one time that runs backwards.
ODD_LOG = [*EDGE_LOG, EDGE_LOG[2], EDGE_LOG[4], ev(22, "follow", 906, 22, follower_id=77, followed_id=78),
           ev(23, "follow", 907, 23, follower_id=1), ev(24, None, 1, 24), ev(25, "unfollow", 908, 25, follower_id=77, followed_id=1),
           ev(26, "retweet", 10, 3, msg="x", user_id=2), ev(27, "tweet", 17, None, msg="x", user_id=1)]


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_audit_joins_follows_to_lives_once(spark):
    g = EventGraph(log_df(spark, ODD_LOG))
    counts = audit.log_health_audit(g)
    assert "_ld_user" not in plan(counts)
    assert {r.audit: r.n for r in counts.collect()} == {
        "rows": 29, "events": 27, "copies": 2, "rejected": 3, "dropped_follows": 2, "repeat_follows": 1,
        "absent_unfollows": 1, "self_follows": 1, "orphan_tweets": 1, "blocked_deletes": 1, "late_events": 1,
        "repeated_tweet_ids": 1}


def test_audit_of_an_empty_log_has_zeros(spark):
    counts = audit.log_health_audit(EventGraph(log_df(spark, []))).collect()
    assert len(counts) == 12 and {r.n for r in counts} == {0}


def records_of(spark, rows):
    """The events as topic records in the order given; a text stands for itself, as a broken payload."""
    log = log_df(spark, [r for r in rows if not isinstance(r, str)])
    texts = iter(r[0] for r in log.select(F.to_json(F.struct(*EVENT_COLUMNS))).collect())
    return spark.createDataFrame([(i, "events", 0, None, bytearray((r if isinstance(r, str) else next(texts)).encode()), None)
                                  for i, r in enumerate(rows)], RECORD_SCHEMA)


def test_records_are_decoded_only_where_their_events_count(spark):
    """Twice: to find the greatest seq of each slice of the topic, and to compare each record with those before it."""
    rows = [EDGE_LOG[0], '{"seq": 99', '{"code": "user"}', ev(5, "user", 2, 5, "b"), ev(4, "user", 3, 4, "c"),
            ev(9, "tweet", 1, 9), ev(6, "what", 1, 6), ev(7, "user", 4, 7, "d")]
    found = classify_records(records_of(spark, rows), None)
    assert plan(found).count("parseJson") == 4  # a decoding names the parser twice
    assert [r.reason for r in found.orderBy("record_offset").collect()] == [
        None, "malformed", "no_seq", None, "late", "missing_field", "unknown_code", None]
