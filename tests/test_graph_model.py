"""The set-based graph against the event-at-a-time model, on random and odd logs."""

import os
import random

import pyarrow.parquet as pq
import pytest

from logs import ev, log_df
from model import  replay
from reachgraph.operators import audit
from reachgraph.operators.graph import EventGraph


def random_log(seed, n=90, users=7):
    """A made-up log over few ids so that deletes, repeats and returns collide."""
    rnd = random.Random(seed)
    out = []
    seq = 0
    texts = ["a", "b", "b ", "B", "café, \"q\""]
    for _ in range(n):
        seq += rnd.randint(1, 3)
        kind = rnd.choices(["user", "del_user", "follow", "unfollow", "tweet", "retweet", "junk"],
                           [12, 4, 30, 10, 20, 6, 3])[0]
        u = rnd.randint(1, users)
        v = rnd.randint(1, users)
        if kind == "user":
            out.append(ev(seq, "user", u, seq, rnd.choice(["n1", "n2", None])))
        elif kind == "del_user":
            out.append(ev(seq, "del_user", u, seq))
        elif kind in ("follow", "unfollow"):
            out.append(ev(seq, kind, 1000 + seq, seq, follower_id=u,
                          followed_id=v if rnd.random() > 0.05 else None))
        elif kind in ("tweet", "retweet"):
            tid = rnd.randint(500, 540)
            out.append(ev(seq, kind, tid, seq, msg=rnd.choice(texts), user_id=u,
                          original_user_id=v if kind == "retweet" else None))
        else:
            out.append(ev(seq, rnd.choice(["Follow", None, "tweet​"]), u, seq))
        if rnd.random() < 0.05:
            out.append(out[-1])
    return out


def test_views_are_dealt_out_by_their_number(spark):
    """Few follows and tweets can give many views, so these set the number of tasks."""
    rows = random_log(5)
    g = EventGraph(log_df(spark, rows), piece_rows=5, piece_views=5)
    assert g.view_tasks > 4
    assert sorted(tuple(r) for r in g.view_log.collect()) == sorted(replay(rows)["views"])


def test_texts_are_dealt_out_by_their_number_and_length(spark):
    """Made-up log: 30 tweets of one text, which needs several sub-keys, and 30 texts of their own."""
    rows = [ev(1, "user", 1, 1, "a")]
    rows += [ev(2 * i, "tweet", 2 * i, 1000 - i, msg="same", user_id=1) for i in range(1, 31)]
    rows += [ev(2 * i + 1, "tweet", 2 * i + 1, 1000 - i, msg=f"{i}" * 50, user_id=1) for i in range(1, 31)]
    log = log_df(spark, rows)
    g = EventGraph(log, piece_rows=5, task_rows=5)
    assert g.registry.rdd.getNumPartitions() >= 60 / 5 and g.messages.rdd.getNumPartitions() >= 60 / 5
    ids = {r[2]: min(i[2] for i in rows if i[7] == r[7]) for r in rows[1:]}
    assert {r.tweet_id: r.msg_id for r in g.tweet_index.collect()} == ids
    few, long = EventGraph(log), EventGraph(log, piece_rows=60, piece_text=200, task_rows=60)
    assert few.tweet_tasks is None and long.tweet_tasks >= 8
