"""Order-dependent operators that stay distributed.

A log has a total order, but a window with no PARTITION BY would pull every
row into one task. These helpers cut the order into slices, do the per-row
work inside each slice, and carry what crosses a border through a summary
table with one row per slice, which is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.session import scratch_path

# Rows per bucket. A bucket is sorted inside one task (with spill), and the
# summary table holds one row per bucket.
BUCKET_ROWS = 1_000_000


def _with_bucket(df: DataFrame, key: str, bucket_rows: int) -> DataFrame:
    """Adds _bucket: equal-width slices of a numeric key that numbers the rows."""
    stats = df.agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"),
                   F.count(F.lit(1)).alias("_n"))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(bucket_rows)))
    width = (F.col("_hi") - F.col("_lo")).cast("double") + 1.0
    slot = F.floor((F.col(key) - F.col("_lo")).cast("double") * n_buckets / width)
    bucket = F.when(F.col(key).isNull(), n_buckets).otherwise(F.least(slot, n_buckets - 1))
    return (df.crossJoin(F.broadcast(stats))
            .withColumn("_bucket", bucket.cast("long"))
            .drop("_lo", "_hi", "_n"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   start: int = 1, slices: int | None = None, unique: list[str] | None = None) -> DataFrame:
    """Numbers rows start, start+1, ... in the total order ``order``.

    Spark samples the whole sort key to cut slices of about equal size, so neither
    a far-off value nor many equal or null ones fill one task. The sorted slices
    are stored in the work folder: their borders must not move between counting
    and numbering. ``slices`` sets their number; Spark decides without it. Rows that
    are equal in the ``unique`` columns, all of them in ``order``, are copies that count
    once; as they meet in one slice, leaving them out takes no further shuffle.
    """
    ranged = df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order)
    if unique:
        ranged = ranged.dropDuplicates(unique)
    path = scratch_path(df.sparkSession, "ordered")
    # The identifier holds the slice above bit 33 and the place in the slice below.
    (ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
     .write.parquet(path))
    stored = df.sparkSession.read.parquet(path).withColumn("_slice", F.shiftright("_place", 33))
    sizes = stored.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (stored.join(F.broadcast(offsets), "_slice")
            .withColumn(name, (F.col("_offset") + inside + start).cast("long"))
            .drop("_slice", "_offset", "_place"))


def with_prior_max(df: DataFrame, key: str, value: str, name: str,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Adds ``name`` = greatest ``value`` among rows with a smaller ``key``.

    Rows must have distinct, non-null keys. The first row gets null.
    """
    b = _with_bucket(df, key, bucket_rows)
    tops = b.groupBy("_bucket").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_bucket", F.max("_top").over(before).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    # The carried value joins last, so that it isn't sorted along with the rows.
    return (b.withColumn("_inside", F.max(value).over(inside)).join(F.broadcast(carried), "_bucket")
            .withColumn(name, F.greatest("_carry", "_inside"))
            .drop("_bucket", "_carry", "_inside"))
