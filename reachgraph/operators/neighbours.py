"""Who is within a few follow steps: how far a message can travel, and whom to follow next.

Both work on the follows in force at the end of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.operators.graph import EventGraph
from reachgraph.operators.influence import follow_edges
from reachgraph.operators.joins import spread_join
from reachgraph.operators.lookups import users_alive_at
from reachgraph.session import stored


def potential_reach(g: EventGraph, steps: int = 2, lg_k: int = 12) -> DataFrame:
    """user_id, audience, potential_estimate: people whom a tweet can reach if followers pass it on.

    The audience is the user and all followers, counted exactly; the estimate covers
    all within ``steps`` follow steps. People are kept as one sketch for each
    account, and an account's next sketch merges those of its followers. So a step
    moves a few KB at most for each follow, however many people stand behind it.
    With 2^12 registers the usual error is 1.6 %; small circles are nearly exact.
    """
    user = F.col("user_id")
    links = stored(follow_edges(g).unionByName(
        users_alive_at(g).select(user.alias("follower_id"), user.alias("followed_id"))), "links")
    circles = links.groupBy(F.col("followed_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("audience"), F.hll_sketch_agg("follower_id", lg_k).alias("people"))
    audience = circles = stored(circles, "circles")
    for _ in range(steps - 1):
        known = circles.select(user.alias("member"), "people")
        passed = spread_join(links, "follower_id", known, "member", None, g.hot, spread_by=["followed_id"])
        circles = stored(passed.groupBy(F.col("followed_id").alias("user_id"))
                         .agg(F.hll_union_agg("people").alias("people")), "circles")
    estimate = circles.select("user_id", F.hll_sketch_estimate("people").alias("estimate"))
    return audience.select("user_id", "audience").join(estimate, "user_id").select(
        "user_id", "audience", F.greatest("audience", "estimate").alias("potential_estimate"))


def suggested_follows(g: EventGraph, k: int = 10) -> DataFrame:
    """user_id, rank, suggested_id, common: the ``k`` accounts that most of those a user follows follow, too.

    ``common`` counts these. Accounts that the user follows already are left out in
    the same aggregate that counts, so pairs are shuffled once, summed up before.
    Ties go to the least id; users without a candidate have no row.
    """
    edges = stored(follow_edges(g), "follow-edges")
    onward = edges.select(F.col("follower_id").alias("between"), F.col("followed_id").alias("suggested_id"))
    paths = spread_join(edges, "followed_id", onward, "between", None, g.hot, spread_by=["follower_id"])
    candidates = (paths.filter("follower_id != suggested_id")
                  .select(F.col("follower_id").alias("user_id"), "suggested_id", F.lit(1).alias("path"))
                  .unionByName(edges.select(F.col("follower_id").alias("user_id"), F.col("followed_id").alias("suggested_id"),
                                            F.lit(None).cast("int").alias("path")))
                  .groupBy("user_id", "suggested_id")
                  .agg(F.count("path").alias("common"), F.count(F.lit(1)).alias("rows")).filter("common = rows"))
    order = Window.partitionBy("user_id").orderBy(F.desc("common"), "suggested_id")
    return (candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "suggested_id", "common"))
