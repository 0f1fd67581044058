"""How messages spread: which tweet each retweeter had seen before passing it on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.operators.graph import EventGraph
from reachgraph.schema import RETWEET
from reachgraph.session import stored


def retweet_parents(g: EventGraph) -> DataFrame:
    """seq, user_id, parent_seq: the latest earlier tweet of the same text, by someone else, that the retweeter viewed."""
    retweets = g.tweets.filter(F.col("code") == RETWEET).select("msg_id", "user_id", "seq")
    seen = (g.views.filter("viewer_id != author_id").select("msg_id", F.col("viewer_id").alias("user_id"), F.col("seq").alias("viewed"))
            .join(retweets.select("msg_id", "user_id").distinct(), ["msg_id", "user_id"], "left_semi"))
    both = (retweets.withColumn("viewed", F.lit(None).cast("long"))
            .unionByName(seen.withColumn("seq", F.lit(None).cast("long"))))
    # Views and retweets of one person and text in order; no event is both.
    earlier = (Window.partitionBy("msg_id", "user_id").orderBy(F.coalesce("seq", "viewed"))
               .rowsBetween(Window.unboundedPreceding, -1))
    return (both.withColumn("parent_seq", F.max("viewed").over(earlier)).filter("seq is not null")
            .select("seq", "user_id", "parent_seq"))


def retweet_cascades(g: EventGraph) -> DataFrame:
    """seq, user_id, parent_seq, root_seq, depth for every accepted retweet event.

    Following parents leads to the root, the event where the chain began. Each round
    lets every retweet jump over the path that its goal has covered by then, so
    rounds grow with the logarithm of the longest chain.
    """
    parents = stored(retweet_parents(g), "retweet-parents")
    paths = parents.select("seq", F.coalesce("parent_seq", "seq").alias("root_seq"),
                           F.when(F.col("parent_seq").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    moved = 1
    while moved:
        onward = paths.filter("depth > 0").select(F.col("seq").alias("goal"), F.col("root_seq").alias("next"), F.col("depth").alias("further"))
        paths = stored(paths.join(onward, F.col("root_seq") == F.col("goal"), "left")
                       .select("seq", F.coalesce("next", "root_seq").alias("root_seq"),
                               (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "retweet-paths")
        moved = paths.filter("moved").limit(1).count()
    return parents.join(paths, "seq").select("seq", "user_id", "parent_seq", "root_seq", "depth")
