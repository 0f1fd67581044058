"""The follower graph as it stood at every point of the log, without a loop.

Events apply one at a time in seq order, yet each rule below is a set-based
step that Spark runs in parallel:

* **User lives.** Per user id, an add or delete changes state only when it
  differs from the previous one (the id starts deleted), because the state
  after an event depends on that event alone. Each remaining add opens a
  life and the next remaining event (a delete) closes it.
* **Follow intervals.** Each follow or unfollow is joined to the lives of
  both users that contain it; events naming a user who is not live drop out.
  Per (pair, follower's life, followed's life) the same change rule gives
  the intervals, which also end when either life ends. Keeping the lives in
  the key stops a follow made after a user returns from looking like a
  repeat of one made before the delete.
* **Views.** A tweet joins the intervals in force at its seq whose followed
  side is the author; the author's own life counts as one more of them.

Every join is an equi-join on a user id plus a range test on seq, so
Catalyst can pick sort-merge or hash joins, and hot ids are spread by
``spread_join``. Windows are partitioned by a user id or a pair, never
global.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.operators.events import accepted, applied_kind, distinct_events, is_accepted
from reachgraph.operators.joins import (DEFAULT_MIN_SHARE, PIECE_ROWS, deal, hot_keys,
                                        live_at, spread_join, sub_keys)
from reachgraph.schema import DEL_USER, FOLLOW, RETWEET, TWEET, UNFOLLOW, USER
from reachgraph.session import stored

# Views that a task takes, by the most that follows and tweets can give. About two fifths come about.
PIECE_VIEWS = 2_000_000
# A follow takes about as much work as so many views, also when nobody tweets.
VIEWS_PER_FOLLOW = 8
# Bytes of text that a task compares.
PIECE_TEXT = 64_000_000
# Follows are short rows, and each counts for both of its users: a task takes so many pieces of them.
PIECES_PER_TASK = 4


class EventGraph:
    """Lazily built graph tables of one event log.

    Each attribute is a DataFrame; little runs until an action asks for it (the
    search for hot keys, and storing the tweets with their message ids), and a query pays only for the tables it uses. ``salted=False`` turns off
    the explicit spreading of hot user ids (adaptive skew handling remains).
    """

    def __init__(self, log: DataFrame, salted: bool = True,
                 min_share: float = DEFAULT_MIN_SHARE, piece_rows: int = PIECE_ROWS,
                 piece_views: int = PIECE_VIEWS, piece_text: int = PIECE_TEXT,
                 task_rows: int = PIECE_ROWS):
        self.log = log
        self.salted = salted
        self.min_share = min_share
        self.piece_rows = piece_rows
        self.piece_views = piece_views
        self.piece_text = piece_text
        self.task_rows = task_rows

    def keep(self, name: str, path: str, mode: str = "error") -> DataFrame:
        """Writes the table ``name`` to ``path``; tables made from it start there from now on."""
        table = getattr(self, name)
        table.write.mode(mode).parquet(path, compression="zstd")
        stored = table.sparkSession.read.schema(table.schema).parquet(path)
        setattr(self, name, stored)
        return stored

    # -- inputs -----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """One row per seq."""
        return distinct_events(self.log)

    @cached_property
    def _hot(self) -> dict:
        """Hot user ids and hot message hashes, found in one pass over the raw log.

        Exact copies barely change the counts, so the log is not deduplicated
        for this; only the choice of keys to spread depends on it, never a result.
        """
        if not self.salted:
            return {}
        kind = applied_kind()
        one = lambda fits: F.coalesce(fits, F.lit(False)).cast("long")
        item = lambda group, key, follows=F.lit(0), tweets=F.lit(0), text=F.lit(0): F.struct(
            F.lit(group).alias("g"), key.alias("k"), follows.cast("long").alias("follows"),
            tweets.cast("long").alias("tweets"), text.cast("long").alias("text"))
        keys = self.log.filter(kind.isin(FOLLOW, UNFOLLOW, TWEET)).select(F.explode(F.array(
            item("user", F.col("followed_id"), follows=one(kind == FOLLOW)),
            item("user", F.col("follower_id")),
            item("user", F.col("user_id"), tweets=one(kind == TWEET)),
            item("msg", F.when(F.col("msg").isNotNull(), F.xxhash64("msg")), text=F.octet_length("msg")))).alias("x"))
        per_key = (keys.filter("x.k is not null").groupBy("x.g", "x.k")
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum("x.follows").alias("follows"),
                        F.sum("x.tweets").alias("tweets"), F.sum("x.text").alias("text")))
        # At most every follower sees every tweet of an account, and its author does.
        views = F.col("tweets") * (F.col("follows") + 1) + F.col("follows") * VIEWS_PER_FOLLOW
        views = F.when(F.col("g") == "user", F.ceil(views * self.piece_rows / self.piece_views))
        # Long texts count as several rows.
        rows = F.greatest("rows", F.ceil(F.col("text") * (self.piece_rows / self.piece_text)))
        weight = lambda group, key, rows: F.struct(group.alias("g"), key.alias("k"), rows.cast("double").alias("rows"))
        weights = per_key.select(F.explode(F.array(
            weight(F.col("g"), F.col("k"), rows), weight(F.lit("views"), F.col("k"), views),
            weight(F.concat(F.lit("all "), "g"), F.lit(0).cast("long"), rows * (self.piece_rows / self.task_rows)),
            weight(F.lit("all views"), F.lit(0).cast("long"), views))).alias("x")).filter("x.rows > 0")
        return hot_keys(weights.select("x.g", "x.k", "x.rows"), "k", self.min_share, self.piece_rows,
                        group="g", rows="rows")

    @cached_property
    def view_tasks(self) -> int:
        """How many tasks the views need, so that each has about ``piece_views`` of them at most."""
        return max([self.log.sparkSession.sparkContext.defaultParallelism, *self._hot.get("all views", {})])

    @cached_property
    def tweet_tasks(self) -> int | None:
        """How many tasks the tweets need, by their number and the length of their texts; None for few."""
        return max(self._hot.get("all msg", {}), default=None)

    @cached_property
    def follow_tasks(self) -> int | None:
        """How many tasks the follows need; None for few."""
        pieces = max(self._hot.get("all user", {}), default=None)
        return pieces and pieces // PIECES_PER_TASK

    @cached_property
    def hot(self) -> dict[int, list] | None:
        """User ids that carry a large share of follows or tweets."""
        return self._hot.get("user") if self.salted else None

    # -- users ------------------------------------------------------------
    @cached_property
    def user_changes(self) -> DataFrame:
        """Accepted user and del_user events with a flag for state changes."""
        ud = accepted(self.log, USER, DEL_USER).select(
            F.col("id").alias("user_id"), "seq", "name",
            (applied_kind() == USER).alias("_add"))
        w = Window.partitionBy("user_id").orderBy("seq")
        return ud.withColumn("_changed", F.col("_add") != F.coalesce(
            F.lag("_add").over(w), F.lit(False)))

    @cached_property
    def lives(self) -> DataFrame:
        """user_id, name, valid_from, valid_to: one row per life of a user."""
        w = Window.partitionBy("user_id").orderBy("seq")
        return (self.user_changes.filter("_changed")
                .withColumn("valid_to", F.lead("seq").over(w))
                .filter("_add")
                .select("user_id", "name", F.col("seq").alias("valid_from"), "valid_to"))

    @cached_property
    def user_registry(self) -> DataFrame:
        """user_id, name, first_seq: first accepted addition of every id."""
        return (accepted(self.log, USER)
                .groupBy(F.col("id").alias("user_id"))
                .agg(F.min_by(F.struct("name", "seq"), "seq").alias("_first"))
                .select("user_id", F.col("_first.name").alias("name"),
                        F.col("_first.seq").alias("first_seq")))

    def _attach_life(self, df: DataFrame, key: str, prefix: str) -> DataFrame:
        """Left-joins the life of user ``key`` that contains each row's seq."""
        life = self.lives.select(F.col("user_id").alias(f"_{prefix}_user"),
                                 F.col("valid_from").alias(f"{prefix}_from"),
                                 F.col("valid_to").alias(f"{prefix}_to"))
        cond = (lambda l, r: live_at(F.col("seq"), F.col(f"{prefix}_from"),
                                     F.col(f"{prefix}_to")))
        joined = spread_join(df, key, life, f"_{prefix}_user", cond, self.hot,
                             how="left", spread_by=["seq"], tasks=self.follow_tasks)
        return joined.drop(f"_{prefix}_user")

    # -- follows ----------------------------------------------------------
    @cached_property
    def edge_events(self) -> DataFrame:
        """Accepted follow and unfollow events with both users' lives (or nulls)."""
        ee = accepted(self.log, FOLLOW, UNFOLLOW, tasks=self.follow_tasks).select(
            "seq", "code", "follower_id", "followed_id",
            (F.col("code") == FOLLOW).alias("_follow"))
        ee = self._attach_life(ee, "follower_id", "lf")
        return self._attach_life(ee, "followed_id", "ld")

    @cached_property
    def edge_changes(self) -> DataFrame:
        """Edge events between live users, flagged when they change the pair."""
        ok = self.edge_events.filter(F.col("lf_from").isNotNull() & F.col("ld_from").isNotNull())
        w = Window.partitionBy("follower_id", "followed_id", "lf_from", "ld_from").orderBy("seq")
        return deal(ok, self.follow_tasks, "follower_id", "followed_id").withColumn("_changed", F.col("_follow") != F.coalesce(
            F.lag("_follow").over(w), F.lit(False)))

    @cached_property
    def intervals(self) -> DataFrame:
        """Follow intervals with the lives they belong to (lf_from, ld_from)."""
        w = Window.partitionBy("follower_id", "followed_id", "lf_from", "ld_from").orderBy("seq")
        return (self.edge_changes.filter("_changed")
                .withColumn("_next", F.lead("seq").over(w))
                .filter("_follow")
                .select("follower_id", "followed_id", F.col("seq").alias("valid_from"),
                        F.least("_next", "lf_to", "ld_to").alias("valid_to"),
                        "lf_from", "ld_from"))

    @cached_property
    def follow_history(self) -> DataFrame:
        return self.intervals.select("follower_id", "followed_id", "valid_from", "valid_to")

    @cached_property
    def accepted_follows(self) -> DataFrame:
        """Insert-only edges: each pair ever accepted, with its first accepting seq."""
        return (self.edge_events
                .filter(F.col("_follow") & F.col("lf_from").isNotNull()
                        & F.col("ld_from").isNotNull())
                .groupBy("follower_id", "followed_id").agg(F.min("seq").alias("seq")))

    # -- tweets -----------------------------------------------------------
    @cached_property
    def tweet_times(self) -> DataFrame:
        """seq, tweet_id, user_id and ts of accepted tweet events, for which no text is read."""
        return accepted(self.log, TWEET, tasks=self.tweet_tasks).select(
            "seq", F.col("id").alias("tweet_id"), "user_id", "ts")

    @cached_property
    def tweets(self) -> DataFrame:
        """Accepted tweet events with their id's message id, first time and seq."""
        tw = accepted(self.log, TWEET, tasks=self.tweet_tasks).select(
            "seq", F.col("id").alias("tweet_id"), "user_id", "ts", "msg", "code")
        first = self.tweet_index.select("tweet_id", "msg_id", F.col("ts").alias("first_ts"),
                                        "first_seq")
        return deal(tw, self.tweet_tasks, "tweet_id").join(deal(first, self.tweet_tasks, "tweet_id"), "tweet_id")

    @cached_property
    def registry(self) -> DataFrame:
        """tweet_id, msg, ts, user_id, first_seq: the first event of every id."""
        # The first event of an id is the same with or without copies, so texts are shuffled once.
        tw = self.log.filter(F.col("code").isin(TWEET, RETWEET)).filter(is_accepted(TWEET)).select(
            F.col("id").alias("tweet_id"), "seq", "msg", "ts", "user_id")
        return (deal(tw, self.tweet_tasks, "tweet_id").groupBy("tweet_id")
                .agg(F.min_by(F.struct("msg", "ts", "user_id", "seq"), "seq").alias("_f"))
                .select("tweet_id", F.col("_f.msg").alias("msg"), F.col("_f.ts").alias("ts"),
                        F.col("_f.user_id").alias("user_id"),
                        F.col("_f.seq").alias("first_seq")))

    @cached_property
    def messages(self) -> DataFrame:
        """msg, msg_id: one row per distinct first text.

        A message's id is the least tweet id carrying it, so later stages
        group and shuffle a number instead of the text.
        """
        return deal(self.tweet_index.filter(F.col("tweet_id") == F.col("msg_id")).select("msg", "msg_id"),
                    self.tweet_tasks, "msg_id")

    def by_message(self, counts: DataFrame) -> DataFrame:
        """``counts``, which have a msg_id, dealt out like ``messages``: else a join would gather the texts in fewer tasks."""
        return deal(counts, self.tweet_tasks, "msg_id")

    @cached_property
    def tweet_index(self) -> DataFrame:
        """The registry with each tweet's message id; popular texts are spread.

        Reports need it for their texts and for their views, so it is stored: that
        takes a fraction of what it takes to shuffle all texts again.
        """
        hot = self._hot.get("msg", {})
        reg = self.registry.withColumn("_mh", F.xxhash64("msg"))
        reg = reg.withColumn("_salt", F.pmod(F.xxhash64("tweet_id"), sub_keys("_mh", hot)).cast("int"))
        # Equal texts meet by their hash, so each is shuffled once and no task has more than its share.
        same_text = Window.partitionBy("_mh", "_salt", "msg")
        index = stored(deal(reg, self.tweet_tasks, "_mh", "_salt")
                       .withColumn("msg_id", F.min("tweet_id").over(same_text)).drop("_salt"), "tweets")
        if not hot:
            return index.drop("_mh")
        # A popular text has one least id for each sub-key; there are few, and the least of them is the message's.
        popular = F.col("_mh").isin([value for values in hot.values() for value in values])
        least = index.filter(popular & (F.col("tweet_id") == F.col("msg_id"))).select(
            "msg_id", F.min("msg_id").over(Window.partitionBy("msg")).alias("_least"))
        return stored(index.join(F.broadcast(least), "msg_id", "left")
                      .withColumn("msg_id", F.coalesce("_least", "msg_id")).drop("_least", "_mh"), "tweet-index")

    @cached_property
    def tweet_lives(self) -> DataFrame:
        """seq, tweet_id and user_id of accepted tweets with the author's life (al_from), if any."""
        tweets = accepted(self.log, TWEET, tasks=self.tweet_tasks)
        return self._attach_life(tweets.select("seq", F.col("id").alias("tweet_id"), "user_id"), "user_id", "al")

    @cached_property
    def authored(self) -> DataFrame:
        """Tweet events left-joined to the author's life at their seq (al_from)."""
        return self._attach_life(self.tweets, "user_id", "al")

    @cached_property
    def authorship(self) -> DataFrame:
        """Tweet events whose author is live: the tweeted edges, without texts."""
        return self.authored.filter(F.col("al_from").isNotNull()).drop("msg")

    # -- views ------------------------------------------------------------
    @cached_property
    def views(self) -> DataFrame:
        """One row per view, with the message and the viewer's life.

        Columns: viewer_id, tweet_id, ts, seq, via, viewer_life, author_id,
        msg_id, first_ts, code.
        """
        return self._seen(self.tweets.select("seq", "tweet_id", "user_id", "ts", "msg_id", "first_ts", "code"))

    def _seen(self, tweets: DataFrame) -> DataFrame:
        """One row per tweet event and viewer, with the other columns of ``tweets``."""
        columns = ["follower_id", "followed_id", F.col("valid_from").alias("_iv_from"),
                   F.col("valid_to").alias("_iv_to"), "lf_from"]
        # Authors see their own tweets while they live, as if they followed themselves once more.
        own = self.lives.select(F.col("user_id").alias("follower_id"), F.col("user_id").alias("followed_id"),
                                "valid_from", "valid_to", F.col("valid_from").alias("lf_from"))
        iv = (self.intervals.select(*columns, F.lit("follow").alias("via"))
              .unionByName(own.select(*columns, F.lit("author").alias("via"))))
        cond = lambda l, r: live_at(F.col("seq"), F.col("_iv_from"), F.col("_iv_to"))
        seen = spread_join(iv, "followed_id", tweets, "user_id", cond, self._hot.get("views"),
                           spread_by=["follower_id", "_iv_from"], tasks=self.view_tasks)
        more = [c for c in tweets.columns if c not in ("seq", "tweet_id", "user_id", "ts")]
        return seen.select(F.col("follower_id").alias("viewer_id"), "tweet_id", "ts", "seq", "via",
                           F.col("lf_from").alias("viewer_life"), F.col("user_id").alias("author_id"), *more)

    def views_by_viewer(self, key: str, *columns, times: int = 1) -> DataFrame:
        """``key``, viewer_id and ``columns`` of all views, dealt out by key and viewer.

        What is then counted for each viewer of a key needs no further shuffle, and
        no task holds more than its share, however many views there are. ``times``
        asks for so many times more tasks, for counts that keep several rows a view.
        """
        return (self.views.select(key, "viewer_id", *columns)
                .repartition(self.view_tasks * times, key, "viewer_id"))

    @cached_property
    def view_log(self) -> DataFrame:
        """Every view, without its message: texts are neither compared nor stored for it."""
        return self._seen(self.tweet_times).select("viewer_id", "tweet_id", "ts", "seq", "via")

    # -- deletes ----------------------------------------------------------
    @cached_property
    def blocked_deletes(self) -> DataFrame:
        """user_id, seq: deletes of users that still had an edge at that moment."""
        ended = self.lives.filter(F.col("valid_to").isNotNull())
        cut_edges = (self.intervals.filter(F.col("valid_to").isNotNull())
                     .select(F.explode(F.array("follower_id", "followed_id")).alias("user_id"),
                             "valid_to").distinct())
        # A view exists once a follow has met one tweet; no need to list them all.
        tweeted = self.tweet_lives.filter(F.col("al_from").isNotNull())
        cond = lambda l, r: live_at(F.col("seq"), F.col("valid_from"), F.col("valid_to"))
        watched = spread_join(self.intervals, "followed_id", tweeted.select("seq", "user_id"), "user_id",
                              cond, self.hot, how="left_semi", spread_by=["follower_id", "valid_from"])
        seen = (tweeted.select("user_id", F.col("al_from").alias("valid_from"))
                .unionByName(watched.select(F.col("follower_id").alias("user_id"),
                                            F.col("lf_from").alias("valid_from"))))
        by_edge = ended.join(cut_edges, ["user_id", "valid_to"], "left_semi")
        by_view = ended.join(seen, ["user_id", "valid_from"], "left_semi")
        return (by_edge.unionByName(by_view).select("user_id", F.col("valid_to").alias("seq"))
                .distinct())
