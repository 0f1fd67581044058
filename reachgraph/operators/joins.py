"""Joins keyed by a user id that stay balanced when one id is hot.

One account can be the followed side of a large share of all follows, so a
plain hash join on user id sends that share to a single task. ``hot_keys``
finds ids that hold at least ``min_share`` of the rows and more than one task
should take; there can be at most ``1 / min_share`` of them, so the list travels
with the plan as literal sets. ``spread_join`` then spreads the rows of a hot id
over salted sub-keys on the large side, as many as its rows ask for, and copies
the matching small-side rows once per sub-key. Cold ids keep a single sub-key
and join as usual. Adaptive skew handling stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.001
# Rows of one key that a task takes; a key with more is spread.
PIECE_ROWS = 250_000


def hot_keys(keys: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE,
             piece_rows: int = PIECE_ROWS, group: str | None = None, rows: str | None = None) -> dict:
    """Values of ``key`` to spread, by the number of sub-keys that each needs.

    They hold at least ``min_share`` of the rows of their group and ``piece_rows``
    or more. Returns {group value: {sub-keys: [key values]}}, with the group None
    without ``group``. Sub-keys are a power of two, so there are few such sets.
    There are at most ``1 / min_share`` hot values per group, so the lists are
    small by construction and safe to bring to the driver and ship with the
    plan. A row of ``keys`` counts once, or as many times as its column ``rows`` says. Counting is a partial aggregate, so a hot value never meets one task.
    """
    g = F.col(group) if group else F.lit(None).cast("string")
    per_key = (keys.filter(F.col(key).isNotNull()).groupBy(g.alias("_group"), F.col(key))
               .agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_rows")))
    total = per_key.groupBy("_group").agg(F.sum("_rows").alias("_total"))
    hot = (per_key.join(F.broadcast(total), "_group")
           .filter((F.col("_rows") >= F.col("_total") * F.lit(min_share)) & (F.col("_rows") >= piece_rows))
           .select("_group", key, "_rows"))
    out: dict = {}
    for group_value, value, rows in hot.collect():
        fan = 2 ** max(1, (int(-(-rows // piece_rows)) - 1).bit_length())
        out.setdefault(group_value, {}).setdefault(fan, []).append(value)
    return out


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt out to ``tasks`` by ``keys``, if that is more than Spark would take anyway.

    What then groups or joins by ``keys`` needs no further shuffle, and the share of
    a task doesn't grow with the table.
    """
    more = tasks and tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if more else df


def sub_keys(key: str, hot: dict[int, list] | None) -> Column:
    """Over how many sub-keys the rows of each value of ``key`` are spread (see ``hot_keys``)."""
    fan = F.lit(1)
    for count, values in (hot or {}).items():
        fan = F.when(F.col(key).isin(values), F.lit(count)).otherwise(fan)
    return fan


def spread_join(large: DataFrame, large_key: str, small: DataFrame, small_key: str,
                condition, hot: dict[int, list] | None, how: str = "inner",
                spread_by: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """large JOIN small ON large_key = small_key AND condition, hot keys salted.

    ``condition`` is a function of (large, small) DataFrames returning a
    Column, or None. ``hot`` has the key values to spread by their
    number of sub-keys (see ``hot_keys``). ``spread_by`` are large-side columns hashed to pick a
    row's sub-key (default: all of them). ``how`` is 'inner', 'left'
    (rows of ``large`` are kept) or 'left_semi'. Spark sizes tasks by what they read;
    ``tasks`` asks for more of them where the join makes many more rows than that.
    """
    if not hot:
        large, small = deal(large, tasks, large_key), deal(small, tasks, small_key)
        cond = large[large_key] == small[small_key]
        if condition is not None:
            cond = cond & condition(large, small)
        return large.join(small, cond, how)
    cols = spread_by or large.columns
    big = deal(large.withColumn("_salt", F.pmod(F.xxhash64(*cols), sub_keys(large_key, hot)).cast("int")),
               tasks, large_key, "_salt")
    little = deal(small.withColumn("_salt_r", F.explode(F.sequence(F.lit(0), sub_keys(small_key, hot) - 1))),
                  tasks, small_key, "_salt_r")
    cond = (big[large_key] == little[small_key]) & (big["_salt"] == little["_salt_r"])
    if condition is not None:
        cond = cond & condition(big, little)
    return big.join(little, cond, how).drop("_salt", "_salt_r")


def live_at(seq: Column, valid_from: Column, valid_to: Column) -> Column:
    """True when seq lies in [valid_from, valid_to), open-ended when valid_to is null."""
    return (valid_from <= seq) & (valid_to.isNull() | (seq < valid_to))
