"""Synthetic event logs at scale, built as Spark jobs.

Users, then follows, then tweets, with one logical clock running through
all three. Random draws come from ``xxhash64(seed, tag, id, ...)``, so a
row's values do not depend on how the job is partitioned or retried.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Syllables that names are assembled from (our own list).
SYLLABLES = ["an", "bel", "cor", "da", "el", "fen", "gor", "ha", "is", "jo", "ka", "lin",
             "mar", "no", "ol", "pe", "qua", "ri", "sa", "tor", "ul", "va", "wen", "xi",
             "ya", "zo"]

# Text of generated tweets: this prefix followed by the author id modulo the
# number of distinct messages.
MESSAGE_PREFIX = "Today at the harbour, part "

_TWO_TO_53 = float(2 ** 53)


def uniform(seed: int, tag: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, a tag and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_TO_53)


def normal(seed: int, tag: str, mean: float, dev: float, *cols: Column) -> Column:
    """A Normal(mean, dev) draw by the Box-Muller transform."""
    u1 = F.greatest(uniform(seed, tag + ":1", *cols), F.lit(1e-300))
    u2 = uniform(seed, tag + ":2", *cols)
    z = F.sqrt(F.log(u1) * -2.0) * F.cos(u2 * (2 * math.pi))
    return F.lit(mean) + F.lit(dev) * z


def _name(seed: int, id_col: Column) -> Column:
    syl = F.array(*[F.lit(s) for s in SYLLABLES])
    n = len(SYLLABLES)
    pick = lambda tag: F.element_at(syl, (F.floor(uniform(seed, tag, id_col) * n) + 1).cast("int"))
    first = F.initcap(F.concat(pick("f1"), pick("f2")))
    last = F.initcap(F.concat(pick("l1"), pick("l2"), pick("l3")))
    return F.concat_ws(" ", first, last)


def generate_users(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    """Users 0..n-1 with invented names; ts = id."""
    return spark.range(n).select(F.col("id"), F.lit("user").alias("code"),
                                 F.col("id").alias("ts"), _name(seed, F.col("id")).alias("name"))


def generate_follows(users: DataFrame, mean: float = 40.0, dev: float = 40.0,
                     seed: int = 7) -> DataFrame:
    """Follow events: each user draws min(trunc(Normal(mean, dev)), n) followers.

    Followers are drawn uniformly with replacement from users 0..n-1;
    a negative draw gives none, and self-follows are skipped after drawing.
    Columns: followed_id, k (draw number), follower_id.
    """
    n = users.agg(F.count(F.lit(1)).alias("_n"))
    per_user = users.select(F.col("id").alias("followed_id")).crossJoin(F.broadcast(n))
    count = F.least(normal(seed, "followers", mean, dev, F.col("followed_id")).cast("long"),
                    F.col("_n"))
    drawn = (per_user.withColumn("_k", count).filter(F.col("_k") > 0)
             .select("followed_id", "_n", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("k")))
    follower = F.floor(uniform(seed, "follower", F.col("followed_id"), F.col("k")) * F.col("_n"))
    return (drawn.select("followed_id", "k", follower.cast("long").alias("follower_id"))
            .filter(F.col("follower_id") != F.col("followed_id")))


def generate_tweets(users: DataFrame, per_user: int = 4, messages: int = 50,
                    seed: int = 7) -> DataFrame:
    """Tweet events: per_user * n tweets by uniformly random authors.

    Columns: id (tweet id), user_id, msg.
    """
    n = users.agg(F.count(F.lit(1)).alias("_n"))
    spark = users.sparkSession
    t = users.count() * per_user
    author = F.floor(uniform(seed, "author", F.col("id")) * F.col("_n")).cast("long")
    return (spark.range(t).crossJoin(F.broadcast(n))
            .select("id", author.alias("user_id"))
            .withColumn("msg", F.concat(F.lit(MESSAGE_PREFIX),
                                        F.pmod(F.col("user_id"), F.lit(messages)).cast("string"))))


def synthetic_log(spark: SparkSession, n_users: int, mean: float = 40.0, dev: float = 40.0,
                  per_user: int = 4, messages: int = 50, seed: int = 7) -> DataFrame:
    """The whole log in the event schema: users, then follows, then tweets.

    seq and ts share one counter: users take 0..n-1, follows the next block
    in (followed_id, k) order, tweets the block after that.
    """
    users = generate_users(spark, n_users, seed)
    follows = generate_follows(users, mean, dev, seed)
    tweets = generate_tweets(users, per_user, messages, seed)
    from reachgraph.operators.ordering import with_positions
    numbered = with_positions(follows, [F.col("followed_id"), F.col("k")],
                              name="_pos", start=0)
    n_follows = numbered.agg(F.count(F.lit(1)).alias("_f"))
    follow_events = numbered.select(
        (F.col("_pos") + n_users).alias("seq"), F.lit("follow").alias("code"),
        F.col("_pos").alias("id"), "follower_id", "followed_id")
    tweet_events = (tweets.crossJoin(F.broadcast(n_follows))
                    .select((F.col("id") + n_users + F.col("_f")).alias("seq"),
                            F.lit("tweet").alias("code"), "id", "msg", "user_id"))
    user_events = users.select(F.col("id").alias("seq"), "code", "id", "name")
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    out = (empty.unionByName(user_events, allowMissingColumns=True)
           .unionByName(follow_events, allowMissingColumns=True)
           .unionByName(tweet_events, allowMissingColumns=True))
    return out.withColumn("ts", F.col("seq")).select(*EVENT_COLUMNS)
