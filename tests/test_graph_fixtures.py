"""Known answers on two hand-built logs."""

from pyspark.sql import functions as F

from logs import EDGE_LOG, log_df
from reachgraph.operators import audit
from reachgraph.operators.graph import EventGraph


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_edge_log_lives_and_intervals(spark):
    g = EventGraph(log_df(spark, EDGE_LOG))
    assert rows(g.lives.filter("user_id = 3"), "name", "valid_from", "valid_to") == [
        ("d", 14, 15), ("e", 16, 19), ("f", 20, None)]
    assert rows(g.follow_history, "follower_id", "followed_id", "valid_from", "valid_to") == [
        (2, 1, 6, 9), (2, 2, 11, None), (3, 1, 17, 19)]
    assert rows(g.blocked_deletes, "user_id", "seq") == [(3, 19)]


def test_edge_log_views(spark):
    g = EventGraph(log_df(spark, EDGE_LOG))
    got = {}
    for r in g.view_log.collect():
        got.setdefault(r.tweet_id, []).append(r.viewer_id)
    assert {k: sorted(v) for k, v in got.items()} == {
        10: [1], 11: [1, 2], 12: [1], 13: [2, 2], 15: [1, 3], 16: [1]}
