"""Which accounts matter most: influence through followers, and the best joint audience.

Both work on the follows in force at the end of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.graph import EventGraph
from reachgraph.operators.joins import spread_join
from reachgraph.operators.lookups import follows_at, users_alive_at
from reachgraph.session import stored

DAMPING = 0.85
ROUNDS = 4  # between two stored states


def follow_edges(g: EventGraph) -> DataFrame:
    """follower_id, followed_id: follows in force between two different users."""
    return follows_at(g).filter("follower_id != followed_id").select("follower_id", "followed_id")


def influence_rank(g: EventGraph, error: float = 0.001) -> DataFrame:
    """user_id, rank: the influence of every live user; ranks add up to 1.

    A user's rank is a base share, equal for all, plus 0.85 times what its
    followers pass on: each splits its rank evenly among those it follows. What
    users who follow nobody would pass on goes to everybody alike, so it only
    raises the base. Ranks are therefore proportional to the solution y of
    ``y = 1 + 0.85 * passed on``, which is summed up here round by round: every
    user starts with 1 and each round passes on only what the last one added.

    What is still to come is estimated: terms soon shrink alike, so with t and u the last
    two, S the sum before them and q the share that all users together keep from t to u,
    ``x = S + t + u / (1 - q)``. Before its last step x misses the equation by
    ``(u - q t) / (1 - q)``. If that is at most ``m (1 + t)`` for every user, x is within
    ``2 m`` times y of y, as all that is passed on is positive and shrinks. Rounds end once
    this proves every rank to be within ``error`` of the exact one. Where terms don't
    shrink alike, rounds go on until they are small; each takes off 15 % at least.
    """
    edges = stored(follow_edges(g), "follows")
    share = edges.groupBy("follower_id").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("weight"))
    edges = stored(edges.join(share, "follower_id"), "weighted-follows")

    def passed_on(term: DataFrame) -> DataFrame:
        given = spread_join(edges, "follower_id", term, "user_id", None, g.hot, spread_by=["followed_id"])
        return (given.groupBy("followed_id").agg(F.sum(F.col("term") * F.col("weight")).alias("term"))
                .withColumnRenamed("followed_id", "user_id"))

    one = F.lit(1.0)
    ranks = stored(users_alive_at(g).select("user_id", one.alias("total"), one.alias("last")), "influence")
    while True:
        terms = [ranks.select("user_id", F.col("last").alias("term"))]
        for _ in range(ROUNDS):
            terms.append(passed_on(terms[-1]))
        rows = ranks.select("user_id", F.col("total").alias("term"), F.lit(0).alias("round"))
        for place, term in enumerate(terms[1:], 1):
            rows = rows.unionByName(term.withColumn("round", F.lit(place)))
        of_round = lambda place: F.sum(F.when(F.col("round") == place, F.col("term")).otherwise(0.0))
        ranks = stored(rows.groupBy("user_id").agg(F.sum("term").alias("total"), of_round(ROUNDS - 1).alias("before"),
                                                   of_round(ROUNDS).alias("last")), "influence")
        before, last = ranks.agg(F.sum("before"), F.sum("last")).first()
        kept = last / before if before else 0.0
        missed = F.abs(F.col("last") - kept * F.col("before")) / (1 - kept) / (1 + F.col("before"))
        most = ranks.agg(F.max(missed)).first()[0] or 0.0
        if 4 * most <= error * (1 - 2 * most):
            break
    ranks = ranks.select("user_id", (F.col("total") + F.col("last") * (kept / (1 - kept))).alias("total"))
    whole = ranks.agg(F.sum("total").alias("whole"))
    return ranks.crossJoin(F.broadcast(whole)).select("user_id", (F.col("total") / F.col("whole")).alias("rank"))


def reach_maximizing_accounts(g: EventGraph, k: int = 10, first: int = 256) -> DataFrame:
    """step, user_id, audience, added, covered: accounts chosen one by one for the most new people.

    An account's audience is the user and all followers. What an account would
    add can only fall as others are chosen, so its last known figure is a limit.
    Each step counts again for the ``first`` accounts by that limit; only accounts
    whose limit reaches the best new figure can still win or tie, and those are
    all counted. Ties go to the least user_id. Audiences and covered people stay in
    tables; one row per step reaches the driver.
    """
    spark = g.log.sparkSession
    live = users_alive_at(g).select("user_id")
    audience = stored(live.select(F.col("user_id").alias("account"), F.col("user_id").alias("person")).unionByName(
        follow_edges(g).select(F.col("followed_id").alias("account"), F.col("follower_id").alias("person"))), "audiences")
    size = F.count(F.lit(1))
    limits = stored(audience.groupBy("account").agg(size.alias("audience"), size.alias("added")), "limits")
    covered, chosen = audience.select("person").limit(0), []

    def counted(accounts: DataFrame) -> DataFrame:
        people = (audience.join(accounts.select("account"), "account", "left_semi").join(covered, "person", "left_anti")
                  .groupBy("account").agg(F.count(F.lit(1)).alias("now")))
        return accounts.join(people, "account", "left").select("account", "audience", F.coalesce("now", F.lit(0)).alias("added"))

    order = [F.desc("added"), F.asc("account")]
    while len(chosen) < k:
        likely = counted(limits.orderBy(*order).limit(first)).agg(F.max("added")).first()[0]
        least = max(likely or 0, 1)
        rivals = stored(counted(limits.filter(F.col("added") >= least)), "rivals")
        best = rivals.orderBy(*order).first()
        if best is None or best.added == 0:
            break
        chosen.append((len(chosen) + 1, best.account, best.audience, best.added, best.added + (chosen[-1][4] if chosen else 0)))
        limits = stored(limits.filter(F.col("added") < least).unionByName(rivals.filter(F.col("account") != best.account)), "limits")
        covered = covered.unionByName(stored(audience.filter(F.col("account") == best.account).select("person"), "covered"))
    return spark.createDataFrame(chosen, "step int, user_id long, audience long, added long, covered long")
