"""Follow steps against plain Python on random logs."""

from collections import Counter

import pytest

from logs import log_df
from reachgraph.operators import neighbours
from reachgraph.operators.graph import EventGraph
from test_influence import LOGS, last_graph


@pytest.fixture(params=sorted(LOGS))
def graph(spark, request):
    rows = LOGS[request.param]
    return last_graph(rows), EventGraph(log_df(spark, rows), min_share=0.05, piece_rows=3)


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_potential_reach(graph, steps):
    followers, g = graph
    circles = {u: {u} for u in followers}
    for _ in range(steps):
        circles = {u: circle.union(*(followers[v] for v in circle)) for u, circle in circles.items()}
    got = {r.user_id: r for r in neighbours.potential_reach(g, steps).collect()}
    assert got.keys() == followers.keys()
    for u, r in got.items():
        assert r.audience == len(followers[u]) + 1
        assert abs(r.potential_estimate - len(circles[u])) <= max(2, 0.08 * len(circles[u]))


def test_suggested_follows(graph):
    followers, g = graph
    follows = {u: {v for v in followers if u in followers[v]} for u in followers}
    want = set()
    for u in followers:
        common = Counter(c for a in follows[u] for c in follows[a] if c != u and c not in follows[u])
        want |= {(u, rank, c, n) for rank, (c, n) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    assert want and {tuple(r) for r in neighbours.suggested_follows(g, k=3).collect()} == want
