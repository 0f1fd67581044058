"""An event-at-a-time model of the graph rules, used as the independent check.

It applies events one by one in seq order, the way a mutable graph store
would, and records what the set-based Spark operators must reproduce.
"""

from __future__ import annotations

from collections import defaultdict


def _kind(code):
    return "tweet" if code == "retweet" else code


def _accepted(e):
    k = _kind(e["code"])
    if k == "user":
        return e["id"] is not None and e["name"] is not None
    if k == "del_user":
        return e["id"] is not None
    if k in ("follow", "unfollow"):
        return e["follower_id"] is not None and e["followed_id"] is not None
    if k == "tweet":
        return all(e[f] is not None for f in ("id", "user_id", "msg", "ts"))
    return False


FIELDS = ["seq", "code", "id", "ts", "name", "follower_id", "followed_id", "msg", "user_id",
          "original_user_id"]


def replay(rows, skip_blocked=False):
    """rows: tuples in FIELDS order (copies allowed). Returns a dict of tables."""
    events = {}
    for r in rows:
        events.setdefault(r[0], dict(zip(FIELDS, r)))
    live = {}            # user id -> (name, life start)
    lives = []           # [user_id, name, from, to]
    open_life = {}       # user id -> index in lives
    edges = {}           # (a, b) -> index in intervals
    followers = defaultdict(set)    # b -> {a with (a, b) in edges}
    following = defaultdict(set)    # a -> {b with (a, b) in edges}
    intervals = []       # [a, b, from, to]
    views = []           # (viewer, tweet, ts, seq, via)
    registry = {}
    authorship = []
    blocked = []
    dropped = []
    ignored = []
    life_views = defaultdict(int)   # (user, life start) -> views as viewer
    for seq in sorted(events):
        e = events[seq]
        if not _accepted(e):
            continue
        k = _kind(e["code"])
        if k == "user":
            uid = e["id"]
            if uid not in live:
                live[uid] = (e["name"], seq)
                open_life[uid] = len(lives)
                lives.append([uid, e["name"], seq, None])
        elif k == "del_user":
            uid = e["id"]
            if uid in live:
                touching = sorted({(a, uid) for a in followers[uid]}
                                  | {(uid, b) for b in following[uid]})
                has_view = life_views[(uid, live[uid][1])] > 0
                if touching or has_view:
                    blocked.append((uid, seq))
                    if skip_blocked:
                        continue
                for p in touching:
                    intervals[edges.pop(p)][3] = seq
                    followers[p[1]].discard(p[0])
                    following[p[0]].discard(p[1])
                lives[open_life.pop(uid)][3] = seq
                del live[uid]
        elif k == "follow":
            a, b = e["follower_id"], e["followed_id"]
            if a in live and b in live:
                if (a, b) in edges:
                    ignored.append((seq, "repeat_follow"))
                else:
                    edges[(a, b)] = len(intervals)
                    intervals.append([a, b, seq, None])
                    followers[b].add(a)
                    following[a].add(b)
            else:
                reason = ("both_unknown" if a not in live and b not in live
                          else "follower_unknown" if a not in live else "followed_unknown")
                dropped.append((seq, reason))
        elif k == "unfollow":
            p = (e["follower_id"], e["followed_id"])
            if p in edges:
                intervals[edges.pop(p)][3] = seq
                followers[p[1]].discard(p[0])
                following[p[0]].discard(p[1])
            else:
                ignored.append((seq, "absent_unfollow"))
        elif k == "tweet":
            tid, uid = e["id"], e["user_id"]
            registry.setdefault(tid, (e["msg"], e["ts"], uid, seq))
            if uid in live:
                authorship.append((seq, uid, tid, e["ts"]))
                views.append((uid, tid, e["ts"], seq, "author"))
                life_views[(uid, live[uid][1])] += 1
                for a in sorted(followers[uid]):
                    views.append((a, tid, e["ts"], seq, "follow"))
                    life_views[(a, live[a][1])] += 1
    return {"lives": [tuple(x) for x in lives], "intervals": [tuple(x) for x in intervals],
            "views": views, "registry": registry, "authorship": authorship,
            "blocked": blocked, "dropped": dropped, "ignored": ignored, "events": events}


def message_metrics(result):
    """msg -> (reach, impressions) over the first texts of tweet ids."""
    reg = result["registry"]
    out = {msg: (set(), 0) for (msg, _, _, _) in reg.values()}
    for viewer, tid, _, _, _ in result["views"]:
        msg = reg[tid][0]
        seen, n = out[msg]
        seen.add(viewer)
        out[msg] = (seen, n + 1)
    return {m: (len(s), n) for m, (s, n) in out.items()}


def halves(result):
    """msg -> (reach, impressions, reach_1, imp_1, reach_2, imp_2) with the midpoint cut."""
    reg = result["registry"]
    if not reg:
        return {}
    ts = [t for (_, t, _, _) in reg.values()]
    lo, hi = min(ts), max(ts)
    cut = lo + (hi - lo) // 2
    out = {msg: [set(), 0, set(), 0, set(), 0] for (msg, _, _, _) in reg.values()}
    for viewer, tid, _, _, _ in result["views"]:
        msg, first_ts = reg[tid][0], reg[tid][1]
        row = out[msg]
        row[0].add(viewer)
        row[1] += 1
        f = 2 if first_ts <= cut else 4
        row[f].add(viewer)
        row[f + 1] += 1
    return {m: (len(r[0]), r[1], len(r[2]), r[3], len(r[4]), r[5]) for m, r in out.items()}
