"""Incremental merge, refuse-not-detach replay, sketches and generators."""

import os

import pytest

from logs import EDGE_LOG, log_df
from model import replay as model_replay
from reachgraph.operators import generate, replay
from reachgraph.operators.graph import EventGraph
from test_graph_model import random_log


@pytest.mark.parametrize("seed", range(4))
def test_skip_blocked_replay_matches_model(spark, seed):
    rows = random_log(seed, n=120, users=5)
    expected = sorted(model_replay(rows, skip_blocked=True)["views"])
    g = replay.replay_skipping_blocked_deletes(log_df(spark, rows))
    assert sorted(tuple(r) for r in g.view_log.collect()) == expected


def test_skip_blocked_replay_on_edge_log(spark):
    g = replay.replay_skipping_blocked_deletes(log_df(spark, EDGE_LOG))
    # The delete at 19 is refused, so user 3 keeps following 1 and sees tweet 16.
    viewers = sorted(r.viewer_id for r in g.view_log.filter("tweet_id = 16").collect())
    assert viewers == [1, 3]


def test_only_events_around_deleted_users_are_replayed_again(spark):
    """User 3 follows 1 only, so what 2 does matters only where it touches 1 or 3."""
    log = log_df(spark, EDGE_LOG)
    users = spark.createDataFrame([(3,)], "user_id long")
    around = {r.seq for r in replay._concerning(log, users, None).collect()}
    everyone = {r[0] for r in EDGE_LOG if r[1] in ("user", "del_user")}
    assert around == everyone | {17} | {r[0] for r in EDGE_LOG if r[1] == "tweet" and r[8] == 1}


@pytest.mark.parametrize("cut", [0, 5, 9, 15, 19, 30])
def test_incremental_merge_equals_rebuild(spark, tmp_path, cut):
    log = log_df(spark, EDGE_LOG)
    state = str(tmp_path / f"state{cut}")
    replay.save_graph_state(log, cut, state)
    merged = replay.merge_after_cut(spark, log, cut, state)
    full = EventGraph(log)
    assert sorted(tuple(r) for r in merged["follow_history"].collect()) == sorted(
        tuple(r) for r in full.follow_history.collect())
    assert sorted(tuple(r) for r in merged["views"].collect()) == sorted(
        tuple(r) for r in full.view_log.collect())
    assert sorted(tuple(r) for r in merged["user_history"].collect()) == sorted(
        tuple(r) for r in full.lives.collect())


@pytest.mark.parametrize("seed", range(3))
def test_incremental_merge_random(spark, tmp_path, seed):
    rows = random_log(seed + 10)
    log = log_df(spark, rows)
    cut = sorted(r[0] for r in rows)[len(rows) // 2]
    state = str(tmp_path / "state")
    replay.save_graph_state(log, cut, state)
    merged = replay.merge_after_cut(spark, log, cut, state)
    assert sorted(tuple(r) for r in merged["follow_history"].collect()) == sorted(
        tuple(r) for r in EventGraph(log).follow_history.collect())


def test_views_are_listed_without_comparing_texts(spark):
    g = EventGraph(log_df(spark, EDGE_LOG))
    assert g.view_log.count() == g.views.count()
    g = EventGraph(log_df(spark, EDGE_LOG))
    assert g.view_log.columns == ["viewer_id", "tweet_id", "ts", "seq", "via"]
    assert "tweet_index" not in vars(g)  # it is stored as soon as it is asked for


def test_generator_distribution(spark):
    users = generate.generate_users(spark, 3000, seed=3)
    follows = generate.generate_follows(users, seed=3)
    per_user = follows.groupBy("followed_id").count()
    mean = follows.count() / 3000
    # Truncated Normal(40, 40) with negatives giving none has mean about 46.6 minus
    # the skipped self-follows; allow a few percent.
    assert 42 < mean < 50
    assert follows.filter("follower_id = followed_id").count() == 0
    assert per_user.agg({"count": "max"}).first()[0] < 3000
    tweets = generate.generate_tweets(users, seed=3)
    assert tweets.count() == 12000
    assert tweets.select("msg").distinct().count() == 50
