"""Growth, moving windows, cascades and summaries against plain Python on random logs."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from logs import ev, log_df
from model import replay
from reachgraph.operators import cascades, summaries
from reachgraph.operators.graph import EventGraph
from test_graph_model import random_log

DAY = 86_400_000_000


def dated(rows):
    """The log with made-up times: three events a day, some late, some without a time."""
    return [(*r[:3], None if r[0] % 11 == 0 and r[1] not in ("tweet", "retweet") else (r[0] // 3 - (r[0] % 7 == 0) * 4) * DAY + 5, *r[4:]) for r in rows]


@pytest.fixture(scope="module", params=[2, 12])
def log(request, spark):
    rows = dated(random_log(request.param, n=300, users=10))
    return rows, replay(rows), EventGraph(log_df(spark, rows))


def date(number):
    return None if number is None else datetime(1970, 1, 1) + timedelta(days=number)


def days_of(model):
    """The viewers and number of views of each message on each day with a tweet."""
    out = defaultdict(dict)
    for msg, ts, _, _ in model["registry"].values():
        out[msg].setdefault(ts // DAY, [])
    for viewer, tweet, *_ in model["views"]:
        msg, ts, _, _ = model["registry"][tweet]
        out[msg][ts // DAY].append(viewer)
    return out


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_overlap_and_delay(log, spark, tmp_path):
    """Few viewers, so the summaries are exact."""
    summaries.daily_audiences(log[2]).write.parquet(str(tmp_path / "audiences"))
    got = rows_of(summaries.audience_overlap(spark.read.parquet(str(tmp_path / "audiences"))))
    want = [(msg, date(a), date(b), len(set(days[a]) & set(days[b]))) for msg, days in days_of(log[1]).items() for a in days for b in days if a < b]
    assert got == sorted(want, key=repr)

    _, model, g = log
    message = lambda tweet: model["registry"][tweet][0]
    start, first = {}, defaultdict(dict)
    for r in {r[0]: r for r in log[0]}.values():
        if r[1] in ("tweet", "retweet"):
            start[message(r[2])] = min(r[3], start.get(message(r[2]), r[3]))
    for viewer, tweet, ts, *_ in model["views"]:
        first[message(tweet)][viewer] = min(ts, first[message(tweet)].get(viewer, ts))
    rows = summaries.exposure_delay(g).collect()
    assert {r.msg: r.viewers for r in rows} == {msg: len(seen) for msg, seen in first.items()}
    for r in rows:
        delays = [ts - start[r.msg] for ts in first[r.msg].values()]
        for got_delay, share in ((r.median_delay, 0.5), (r.p90_delay, 0.9)):
            assert sum(d < got_delay for d in delays) <= (share + 0.02) * len(delays)
            assert sum(d <= got_delay for d in delays) >= (share - 0.02) * len(delays)


def expected_cascades(rows, model):
    text = {seq: model["registry"][e["id"]][0] for seq, e in model["events"].items()
            if e["code"] in ("tweet", "retweet") and e["id"] in model["registry"] and e["user_id"] is not None and e["msg"] is not None}
    author = {seq: model["events"][seq]["user_id"] for seq in text}
    views = {(viewer, seq) for viewer, _, _, seq, _ in model["views"]}
    parent = {seq: max((s for s in text if s < seq and text[s] == text[seq] and author[s] != author[seq] and (author[seq], s) in views), default=None)
              for seq in text if model["events"][seq]["code"] == "retweet"}
    out = []
    for seq in parent:
        root, depth = seq, 0
        while parent.get(root) is not None:
            root, depth = parent[root], depth + 1
        out.append((seq, author[seq], parent[seq], root, depth))
    return sorted(out, key=repr)


def test_retweet_cascades(log):
    assert rows_of(cascades.retweet_cascades(log[2])) == expected_cascades(log[0], log[1])


def test_a_long_chain_of_retweets(spark):
    """Made-up users who each follow the one before and pass on the same text."""
    n = 21
    rows = [ev(i, "user", i, i, f"n{i}") for i in range(1, n + 1)]
    rows += [ev(n + i, "follow", 900 + i, i, follower_id=i + 1, followed_id=i) for i in range(1, n)]
    rows += [ev(2 * n + i, "tweet" if i == 1 else "retweet", 5000 + i, i, msg="pass it on", user_id=i) for i in range(1, n + 1)]
    got = rows_of(cascades.retweet_cascades(EventGraph(log_df(spark, rows))))
    assert got == expected_cascades(rows, replay(rows)) and max(r[4] for r in got) == n - 1
