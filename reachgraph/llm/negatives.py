"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every positive of an anchor asks for the best negatives that score well below it,
so the windows of an anchor's positives overlap. Their upper limits cut all scores
into slots that don't. Each pair of a block of anchors with a block of rows keeps
the best few negatives of each slot, these are merged over all blocks, and the list
of an anchor, slot after slot in falling order, answers each window with the part
that begins at its own limit.

Both sides are dealt into blocks of bounded size and every pair of blocks is scored
by one task, so memory doesn't grow with the table. Scores are inner products of
whole numbers and therefore exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.llm import corpus

BLOCK = 8192  # rows, or anchors, of a block
CHUNK = 512  # anchors that a task scores at once


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null if any is missing or not finite."""
    unusable = F.exists(embedding, lambda x: x.isNull() | ~F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(~unusable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is faster, and exact while sums stay below 2^53."""
    if left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) < 2 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row; ties go to the smaller column."""
    kept = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(kept, -k, axis=1)[:, -k] if kept.shape[1] > k else kept.min(axis=1, initial=0)
    row, column = np.nonzero(allowed & (kept >= least[:, None]))
    order = np.lexsort((column, -kept[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def scored(rows: DataFrame, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """What ``pick(anchors, rows, scores)`` finds in each pair of blocks; rows come in order of ``vec_id``."""
    down, across = (max(1, -(-df.count() // BLOCK)) for df in (rows, anchors))

    def work(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:  # such a side may come without columns
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        others = others.sort_values("vec_id", ignore_index=True)
        width = max(len(v) for side in (some, others) for v in side["vector"])
        right = matrix(others["vector"], width)
        parts = [some.iloc[at:at + CHUNK].reset_index(drop=True) for at in range(0, len(some), CHUNK)]
        return pd.concat([pick(part, others, products(matrix(part["vector"], width), right)) for part in parts])

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        # Both sides need keys of one type: Spark hashes equal numbers of different types to different tasks.
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    return (dealt(anchors, "across", across, "down", down).groupBy("down", "across")
            .cogroup(dealt(rows, "down", down, "across", across).groupBy("down", "across")).applyInPandas(work, schema))


def same_label(k: int) -> Callable:
    def pick(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        labels, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
        allowed = (anchors["label"].to_numpy()[:, None] == labels) & (anchors["vec_id"].to_numpy()[:, None] != ids)
        row, column = best(scores, allowed, k)
        return pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[row], "vec_id": ids[column], "score": scores[row, column]})
    return pick


def other_labels(k: int) -> Callable:
    """The ``k`` best of each slot: a slot reaches from its limit down to the next one."""
    def pick(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy()
        other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        lowest = np.iinfo(np.int64).min
        slots = max(len(limits) for limits in anchors["limits"])
        limits = np.array([[*limits, *[lowest] * (slots + 1 - len(limits))] for limits in anchors["limits"]])
        found = []
        for slot in range(slots):
            row, column = best(scores, other & (scores <= limits[:, slot, None]) & (scores > limits[:, slot + 1, None]), k)
            found.append(pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[row], "slot": slot,
                                       "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(found)
    return pick


def first(df: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return df.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The hardest allowed negatives of each positive of each anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers
    (see ``whole_numbers``) whose inner products stay within 2^56; ``anchor`` marks the
    anchors. The positives of an anchor are the rows of its label that score best
    with it, its negatives the best rows of other labels that score between ``low``
    and ``high`` percent of the positive. Ties go to the smaller ``vec_id``, and fewer
    rows are returned where there are fewer. Rows with a null in any of the three
    columns take no part; of rows that share a ``vec_id`` only the one with the greatest
    label and vector does. Shorter vectors count as filled up with zeros. Further
    columns play no part; an empty table gives an empty result.
    """
    usable = vectors.filter("vec_id is not null and label is not null and vector is not null")
    rows = corpus.store(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct("label", "vector")).alias("row"))
                        .select("vec_id", "row.*"), "vectors")
    anchors = rows.filter(anchor)
    found = scored(rows, anchors, same_label(positives), "anchor_id long, vec_id long, score long")
    chosen = corpus.store(first(found, positives, "anchor_id").withColumn(
        "limit", F.expr(f"({high} * score - pmod({high} * score, 100)) div 100")), "positives")

    limits = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("limit"), asc=False).alias("limits"))
    limited = corpus.store(anchors.join(limits, "vec_id"), "limited-anchors")
    found = scored(rows, limited, other_labels(negatives), "anchor_id long, slot int, vec_id long, score long")
    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))))
    listed = first(found, negatives, "anchor_id", "slot").groupBy("anchor_id").agg(falling.alias("listed"))
    window = F.slice(F.filter("listed", lambda row: row["negative_score"] <= F.col("limit")), 1, negatives)
    return (chosen.join(listed, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                                    F.posexplode(window).alias("place", "negative"))
            .filter(F.col("negative.negative_score") * 100 >= F.col("positive_score") * low)
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id", "positive_score", "negative.negative_score"))
