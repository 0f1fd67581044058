"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but
no source is repeated more than a set number of epochs. What a capped source
cannot use goes to the others by weight, until no source is above its cap.

A target then becomes repetitions of documents: each document as many times as
the whole part of target / size says, and once more for a seeded random part
of the documents whose words make up the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgraph.llm import corpus

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 10  # a source's documents are ordered within 2^10 slices of the hash range


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the cycle's weights dealt to the sources by name, null last.

    The numbering sorts one row per source, not the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().select("source", F.get(weights, place).alias("weight"))


def fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size, weight).

    The level is the target for each unit of weight. Each round sets it so that
    the sources below their cap share what the capped ones leave, and ends when
    no further source reaches its cap. Without room for ``total`` every source
    stops at its cap; a source without words or weight gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    level, capped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(full).alias("capped"), F.sum(F.when(full, cap)).alias("used"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["capped"] == capped or not row["open"]:
            break
        capped, level = row["capped"], (total - (row["used"] or 0.0)) / row["open"]
    if not row["open"]:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def measured(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``_mix_size`` in words and ``_mix_draw``, a seeded hash that orders its source."""
    return docs.withColumns({"_mix_size": word_count(F.col("text")),
                             "_mix_draw": F.xxhash64(F.lit(seed), "doc_id", "text")})


def plan(sized: DataFrame, cycle: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """One row per source: its target, whole repetitions and where the extra repetition ends.

    ``sized`` has ``source``, ``_mix_size`` and ``_mix_draw``. The extra
    repetition goes to documents in order of their draw until their words reach
    the remainder. Slice totals say in which slice that happens, so only that
    slice of each source is put in order.
    """
    sources = (sized.groupBy("source").agg(F.sum("_mix_size").alias("source_size"))
               .join(cycled_weights(sized, cycle).withColumnRenamed("source", "_name"),
                     F.col("source").eqNullSafe(F.col("_name"))).drop("_name"))
    sources = corpus.store(sources, "mix-sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (fill(sources, total, epochs).withColumn("whole", F.floor(rate + F.lit(1e-9)))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    slices = (sized.groupBy("source", slice_of().alias("slice")).agg(F.sum("_mix_size").alias("words"))
              .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("slice"))))
    last = (sources.select("source", "rest").filter("rest > 0").alias("s")
            .join(slices.alias("t"), F.expr("s.source <=> t.source and t.upto >= s.rest and t.upto - t.words < s.rest"))
            .select("s.source", "s.rest", "slice", (F.col("upto") - F.col("words")).alias("before")))
    in_order = Window.partitionBy("source").orderBy("_mix_draw")
    edge = (sized.select("source", slice_of().alias("slice"), "_mix_size", "_mix_draw").alias("d")
            .join(last.alias("l"), F.expr("d.source <=> l.source and d.slice = l.slice"))
            .select("l.source", "l.slice", "rest", "before", "_mix_size", "_mix_draw")
            .withColumn("upto", F.col("before") + F.sum("_mix_size").over(in_order))
            .groupBy("source", "slice")
            .agg(F.max(F.when(F.col("upto") - F.col("_mix_size") / 2 <= F.col("rest"), F.col("_mix_draw"))).alias("edge")))
    return (sources.alias("s").join(edge.alias("e"), F.expr("s.source <=> e.source"), "left")
            .select(F.col("s.source").alias("_mix_source"), F.col("source_size").alias("_mix_source_size"),
                    F.col("target").alias("_mix_target"), F.col("whole").alias("_mix_whole"),
                    F.col("slice").alias("_mix_slice"), F.col("edge").alias("_mix_edge")))


def slice_of() -> Column:
    return F.shiftright("_mix_draw", 64 - SLICE_BITS)


def with_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` joined to its source's plan, with ``_mix_copies``, the times each row is taken."""
    extra = F.coalesce((slice_of() < F.col("_mix_slice"))
                       | ((slice_of() == F.col("_mix_slice")) & (F.col("_mix_draw") <= F.col("_mix_edge"))), F.lit(False))
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_copies", F.col("_mix_whole") + extra.cast("long")))


@corpus.keeps_own
def mix(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0,
        seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as the targets ask, with ``repetition`` from 1.

    Needs ``doc_id``, ``source`` and ``text``. Null sources are one source, null
    texts have no words. Rows with equal id and text are taken alike. The draw
    depends on the seed, the id and the text only, so reruns agree. An own
    column named ``repetition`` is replaced; an empty table gives an empty mix.
    """
    sized = measured(docs, seed)
    targets = corpus.store(plan(corpus.store(sized.select("source", "_mix_size", "_mix_draw"), "mix-sizes"),
                                cycle, share, epochs), "mix-targets")
    return (with_copies(sized, targets).filter("_mix_copies > 0")
            .select(*[c for c in docs.columns if c != "repetition"],
                    F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int"))).alias("repetition")))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 150 % mix with weights 3, 1, 2 and at most two epochs takes of each document."""
    docs = corpus.read(spark, data_dir, "documents")
    sized = corpus.store(measured(docs).select("doc_id", "source", "_mix_size", "_mix_draw"), "mix-sizes")
    targets = corpus.store(plan(sized, (3, 1, 2), 1.5, 2.0), "mix-targets")
    return with_copies(sized, targets).select(
        "doc_id", F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"), (F.col("_mix_copies") * F.col("_mix_size")).alias("taken"),
        "source", F.col("_mix_copies").alias("copies"))
