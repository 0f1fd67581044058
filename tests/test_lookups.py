"""Lookups and audience figures against values that plain Python takes from the event-at-a-time model."""

from collections import Counter

import pytest

from logs import log_df
from model import replay
from reachgraph.operators import events
from reachgraph.operators.graph import EventGraph
from test_graph_model import random_log


@pytest.fixture(scope="module")
def log(spark):
    rows = random_log(21, n=260, users=14)
    return rows, replay(rows), EventGraph(log_df(spark, rows), min_share=0.05, piece_rows=3)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    assert rows_of(df) == sorted(want, key=repr)


def test_registries_keep_the_first(log):
    rows, model, g = log
    first, pairs = {}, {}
    for user, name, start, _ in sorted(model["lives"], key=lambda life: life[2]):
        first.setdefault(user, (name, start))
    for a, b, start, _ in sorted(model["intervals"], key=lambda i: i[2]):
        pairs.setdefault((a, b), start)
    same(g.user_registry, [(u, *found) for u, found in first.items()])
    same(g.accepted_follows, [(*pair, start) for pair, start in pairs.items()])
    renamed = events.normalize_retweets(log_df(g.log.sparkSession, rows))
    assert Counter(r.code for r in renamed.collect()) == Counter("tweet" if r[1] == "retweet" else r[1] for r in rows)
