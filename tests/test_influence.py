"""Influence and joint audiences against plain Python on random logs."""

import pytest

from logs import ev, log_df
from model import replay
from reachgraph.operators import influence
from reachgraph.operators.graph import EventGraph
from reachgraph.session import stored
from test_graph_model import random_log


def last_graph(rows):
    """Live users, and the followers of each at the end of the log, without self-follows."""
    model = replay(rows)
    live = {user for user, _, _, end in model["lives"] if end is None}
    followers = {user: set() for user in live}
    for follower, followed, _, end in model["intervals"]:
        if end is None and follower != followed:
            followers[followed].add(follower)
    return followers


def exact_ranks(followers):
    following = {u: sum(u in f for f in followers.values()) for u in followers}
    ranks = dict.fromkeys(followers, 1 / len(followers))
    for _ in range(2000):
        lost = sum(ranks[u] for u in ranks if not following[u])
        ranks = {u: (0.15 + 0.85 * lost) / len(ranks) + 0.85 * sum(ranks[v] / following[v] for v in followers[u]) for u in ranks}
    return ranks


def greedy(followers, k):
    covered, out = set(), []
    while len(out) < k:
        gain, user = max(((len((f | {u}) - covered), -u) for u, f in followers.items()), default=(0, 0))
        if not gain:
            break
        covered |= followers[-user] | {-user}
        out.append((len(out) + 1, -user, len(followers[-user]) + 1, gain, len(covered)))
    return out


def chain_log(n):
    """Made-up users who each follow the next, a ring at the end, and one account that many follow."""
    users = [ev(i, "user", i, i, f"n{i}") for i in range(1, n + 1)]
    pairs = [(i, i + 1) for i in range(1, n)] + [(n, n - 2)] + [(i, 5) for i in range(6, n)]
    return users + [ev(n + i, "follow", 900 + i, i, follower_id=a, followed_id=b) for i, (a, b) in enumerate(pairs, 1)]


LOGS = {"random": random_log(1, n=400, users=25), "chain": chain_log(30)}


@pytest.mark.parametrize("name", sorted(LOGS))
def test_ranks_are_within_the_stated_error(spark, name):
    want = exact_ranks(last_graph(LOGS[name]))
    g = EventGraph(log_df(spark, LOGS[name]), min_share=0.05, piece_rows=3)
    got = {r.user_id: r["rank"] for r in influence.influence_rank(g).collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[u] - want[u]) <= 0.001 * want[u] for u in want)


def test_few_rounds_suffice_where_terms_shrink_alike(spark, monkeypatch):
    names = []
    monkeypatch.setattr(influence, "stored", lambda df, name: names.append(name) or stored(df, name))
    influence.influence_rank(EventGraph(log_df(spark, LOGS["random"])))
    assert names.count("influence") <= 6  # the start and five times four rounds


@pytest.mark.parametrize("name,first", [("random", 1), ("chain", 256)])
def test_chosen_accounts_equal_plain_greedy(spark, name, first):
    got = influence.reach_maximizing_accounts(EventGraph(log_df(spark, LOGS[name])), k=6, first=first)
    assert [tuple(r) for r in got.orderBy("step").collect()] == greedy(last_graph(LOGS[name]), 6)


def test_a_log_without_users(spark):
    g = EventGraph(log_df(spark, []))
    assert influence.influence_rank(g).count() == 0
    assert influence.reach_maximizing_accounts(g).count() == 0
