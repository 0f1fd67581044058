"""Near-duplicate texts through ProbMinHash sketches, banding and verification.

Texts are sets of five-word shingles. Every shingle sends arrivals to the
registers of its text's sketch, at exponential intervals, and the first arrival
keeps the register. A shingle stops when its next arrival comes later than all
that the registers hold, so long texts cost little more than one arrival for
each shingle. The weight of a shingle is the rate of its arrivals, and two
sketches agree in a register with the probability Jaccard similarity of their
texts. Each text has a sketch in which all shingles weigh the same, as in the
comparison of whole texts. Where shingles are repeated, a second one gives these
more weight; it brings together texts that share their main matter and differ in
what they say once.

Sketches that agree in a whole band meet in a bucket. In a small bucket every
text is compared with every other. In a large one a few texts, drawn at random,
first ask all others, which joins most of a large class at a cost linear in its
size. Texts of one class need no further comparison. Those that share a large
bucket but no class are then compared too, so no pair of a bucket is left out:
they gather around one text of the bucket, in blocks of bounded size, and each pair
of blocks is compared inside one task, which returns only the links it finds.
Sketches rule out most pairs and all shingles decide on the rest.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.components import components
from reachgraph.llm.exact_copies import located
from reachgraph.llm.ragged import BASE, batches, scramble, shingles, words_of

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 127  # a prime, so that every step size visits all registers
BANDS, ROWS = 25, 5
ALL_ASK = 8  # texts of a bucket that are all compared with each other
ASKERS = 2  # texts that ask all others of a larger bucket
ANSWERS = 4  # closest texts with which the askers of large buckets are compared
BLOCK = 1024  # texts of a crowd that a task compares with as many others
BITS = 4  # of each register that are kept to compare sketches
#: Registers in which similar texts may differ: four standard errors above what is expected at SIMILARITY.
DIFFER = (1 - SIMILARITY) * (1 - 2.0 ** -BITS)
MOST_DIFFER = int(REGISTERS * DIFFER + 4 * (REGISTERS * DIFFER * (1 - DIFFER)) ** 0.5)

SKETCH = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType()))])


def distinct_shingles(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, their texts, and how often they occur there."""
    _, first, count = np.unique(hashes ^ scramble(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return hashes[first], owner[first], count


def sketch(shingle: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that holds each register: one row per text, 0 where a text has no shingles."""
    stride = (shingle >> np.uint64(40)) % np.uint64(REGISTERS - 1) + np.uint64(1)
    register = (shingle >> np.uint64(8)) % np.uint64(REGISTERS)
    arrival = np.zeros(len(shingle))
    earliest = np.full(texts * REGISTERS, np.inf)
    holder = np.zeros(texts * REGISTERS, dtype=np.uint64)
    for visit, salt in enumerate(np.arange(1, REGISTERS + 1, dtype=np.uint64) * BASE):
        draw = scramble(shingle + salt)
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        arrival = arrival - np.log(uniform) * (REGISTERS / (REGISTERS - visit)) / weight
        latest = earliest.reshape(texts, REGISTERS).max(axis=1)
        live = np.flatnonzero(arrival < latest[text])
        if not len(live):
            break
        shingle, text, weight, arrival = shingle[live], text[live], weight[live], arrival[live]
        stride, register = stride[live], (register[live] + stride[live]) % np.uint64(REGISTERS)
        at = text * REGISTERS + register.astype(np.int64)
        np.minimum.at(earliest, at, arrival)
        won = earliest[at] == arrival
        holder[at[won]] = shingle[won]
    return holder.reshape(texts, REGISTERS)


def band_keys(held: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(held), 1))
    for row in range(ROWS):
        keys = scramble(keys * BASE + held[:, row * BANDS:(row + 1) * BANDS])
    return keys.view(np.int64)


@F.pandas_udf(SKETCH)
def sketched(texts: pd.Series) -> pd.DataFrame:
    """Band keys of the sketches, and the low bits of all registers of the even one, 64 to a number; null for texts without words."""
    bands, bits = [], []
    for batch in batches(texts):
        shingle, owner, count = distinct_shingles(*shingles(words_of(batch), SHINGLE, len(batch)))
        held = sketch(shingle, owner, np.ones(len(shingle)), len(batch))
        keys = list(band_keys(held))
        repeating, place = np.unique(owner[count > 1]), np.zeros(len(batch), dtype=np.int64)
        if len(repeating):
            place[repeating] = np.arange(len(repeating))
            own = np.isin(owner, repeating)
            weighted = sketch(shingle[own], place[owner[own]], 1 + np.log(count[own]), len(repeating))
            for text, more in zip(repeating, band_keys(weighted), strict=True):
                keys[text] = np.unique(np.concatenate([keys[text], more]))
        filled = np.bincount(owner, minlength=len(batch)) > 0
        bands += [k if f else None for k, f in zip(keys, filled, strict=True)]
        low = held[:, None, :] >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1)
        packed = np.packbits(np.pad(low.astype(np.uint8), ((0, 0), (0, 0), (0, -REGISTERS % 64))), axis=2)
        bits += [b if f else None for b, f in zip(packed.reshape(len(batch), -1).view(np.int64), filled, strict=True)]
    return pd.DataFrame({"bands": pd.Series(bands, dtype=object), "bits": pd.Series(bits, dtype=object)})


def differing(left: str, right: str) -> Column:
    """The number of registers in which two sketches differ."""
    parts = -(-REGISTERS // 64)
    changed = [reduce(Column.bitwiseOR, [F.get(left, F.lit(bit * parts + part)).bitwiseXOR(F.get(right, F.lit(bit * parts + part)))
                                         for bit in range(BITS)]) for part in range(parts)]
    return reduce(Column.__add__, map(F.bit_count, changed))


@F.pandas_udf(T.DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of distinct shingles that two whole texts have in common."""
    out = []
    both = (text for pair in zip(left, right, strict=True) for text in pair)
    pending: list[bytes] = []
    for batch in batches(both):
        pending += batch
        even = len(pending) // 2 * 2
        if not even:
            continue
        hashes, owner = shingles(words_of(pending[:even]), SHINGLE, even)
        pair = (owner // 2).astype(np.uint64)
        sets = np.unique(hashes ^ scramble(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        _, count = np.unique(hashes[sets] ^ scramble(pair[sets] + np.uint64(1)), return_counts=True)
        sizes = np.bincount(owner[sets] // 2, minlength=even // 2)
        joined, at = np.unique(hashes[sets] ^ scramble(pair[sets] + np.uint64(1)), return_index=True)
        union = np.bincount(owner[sets][at] // 2, minlength=even // 2)
        out.append((sizes - union) / np.maximum(union, 1))
        pending = pending[even:]
    return pd.Series(np.concatenate([*out, np.empty(0)]))


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``node``, ``key``, the row to ``keep``, ``rows`` and the sketch.

    Copies meet here, before anything is compared, so a text that fills a third
    of the corpus is one node like any other. Numbers are given as the table is
    written and are fixed from then on.
    """
    one = (docs.select(text_key(F.col("text")).alias("key"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), "_at").alias("keep"),
                       sketched(F.coalesce("text", F.lit(""))).alias("sketch"))
           .groupBy("key").agg(F.max("keep").alias("keep"), F.count("*").alias("rows"), F.first("sketch").alias("sketch")))
    return corpus.store(one.select(F.monotonically_increasing_id().alias("node"), "key", "keep", "rows", "sketch.*"), "texts")


def side(column: str, node: str, df: DataFrame) -> DataFrame:
    return df.select(F.col("node").alias(node), F.col(column).alias(f"{column}_{node}"))


def alike(likely: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of ``likely`` (``node``, ``by``) whose whole texts are similar."""
    wanted = likely.select("node").unionByName(likely.select(F.col("by").alias("node"))).distinct()
    bodies = corpus.store(texts.select("node", F.col("keep._at").alias("_at")).join(wanted, "node", "left_semi")
                          .join(docs.select("_at", "text"), "_at").select("node", "text"), "likely-texts")
    return corpus.store(likely.select("node", "by").join(side("text", "node", bodies), "node").join(side("text", "by", bodies), "by")
                        .filter(jaccard("text_node", "text_by") >= SIMILARITY).select("node", "by"), "alike")


def asked(held: DataFrame, texts: DataFrame) -> DataFrame:
    """Likely pairs of small buckets, all of them, and of large ones those with an asker."""
    # The askers of a bucket: all of a small one, else the first in each of a few random parts.
    draw = F.xxhash64("bucket", "node")
    part = F.when(F.col("small"), F.col("node")).otherwise(F.pmod(draw, F.lit(ASKERS)))
    asking = held.groupBy("bucket", part.alias("part")).agg(F.min_by("node", draw).alias("by")).drop("part")
    pairs = (held.join(asking, "bucket").filter("node < by or (node > by and not small)")
             .groupBy("node", "by").agg(F.max("small").alias("small")))
    closest = Window.partitionBy("node", "small").orderBy("apart", "by")
    return corpus.store(
        pairs.join(side("bits", "by", texts), "by").join(side("bits", "node", texts), "node")
        .withColumn("apart", differing("bits_node", "bits_by")).filter(F.col("apart") <= MOST_DIFFER)
        .select("node", "by", "small", "apart").withColumn("place", F.row_number().over(closest))
        .filter(F.col("small") | (F.col("place") <= ANSWERS)), "asked")


def crowds(held: DataFrame, joined: DataFrame) -> DataFrame:
    """Texts that share a large bucket but not all a class: ``centre``, ``node``, ``root`` and the ``size`` of the crowd.

    A bucket gathers around its text with the least hash, so the many buckets that
    the same texts share have few centres between them.
    """
    large = held.filter("not small")
    centres = large.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("centre"))
    rooted = (large.join(centres, "bucket").select("centre", "node").distinct().join(joined, "node", "left")
              .select("centre", "node", F.coalesce("root", "node").alias("root")))
    mixed = (rooted.groupBy("centre").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
             .filter("low < high").select("centre", "size"))
    return corpus.store(rooted.join(mixed, "centre"), "crowds")


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingle_sets(texts: pd.Series) -> pd.Series:
    """The distinct shingles of each text in ascending order."""
    out: list[np.ndarray] = []
    for batch in batches(texts):
        shingle, owner, _ = distinct_shingles(*shingles(words_of(batch), SHINGLE, len(batch)))
        order = np.lexsort((shingle.view(np.int64), owner))
        out += np.split(shingle.view(np.int64)[order], np.searchsorted(owner[order], np.arange(1, len(batch))))
    return pd.Series(out, dtype=object)


def links_between(pair: pd.DataFrame) -> pd.DataFrame:
    """One link for every two classes with similar texts in two blocks of a crowd."""
    left, right = (pair[pair["part"] == pair[side].iloc[0]].reset_index(drop=True) for side in ("low", "high"))
    bits = [np.stack(block["bits"].to_list()).view(np.uint64).reshape(len(block), BITS, -1) for block in (left, right)]
    sizes = right["shingles"].map(len).to_numpy()
    roots, nodes = right["root"].to_numpy(), right["node"].to_numpy()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for one, (node, root, own) in enumerate(zip(left["node"], left["root"], left["shingles"], strict=True)):
        apart = np.bitwise_count(np.bitwise_or.reduce(bits[0][one] ^ bits[1], axis=1)).sum(axis=1)
        likely = np.flatnonzero((roots != root) & (apart <= MOST_DIFFER) & (np.minimum(sizes, len(own)) >= SIMILARITY * np.maximum(sizes, len(own))))
        if not len(likely):
            continue
        others = np.concatenate([right["shingles"][i] for i in likely])
        at = np.minimum(np.searchsorted(own, others), len(own) - 1)
        starts = np.cumsum(sizes[likely]) - sizes[likely]
        shared = np.add.reduceat(own[at] == others, starts, dtype=np.int64)
        for i in likely[shared >= SIMILARITY * (len(own) + sizes[likely] - shared)]:
            found.setdefault((min(root, roots[i]), max(root, roots[i])), (node, nodes[i]))
    return pd.DataFrame(list(found.values()), columns=["node", "by"], dtype=np.int64)


def open_links(crowd: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the classes of each crowd; every pair of its texts is judged."""
    sets = corpus.store(texts.join(crowd.select("node").distinct(), "node", "left_semi").select("node", "bits", F.col("keep._at").alias("_at"))
                        .join(docs.select("_at", "text"), "_at").select("node", "bits", shingle_sets("text").alias("shingles")), "crowd-sets")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (crowd.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("centre", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "root"))
    return corpus.store(dealt.join(sets, "node").groupBy("centre", "low", "high").applyInPandas(links_between, "node long, by long"), "open-links")


def similar_texts(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every text that is similar to another one, directly or through others."""
    banded = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    held = corpus.store(banded.join(sizes, "bucket").select("bucket", "node", (F.col("size") <= ALL_ASK).alias("small")), "buckets")
    joined = components(alike(asked(held, texts), texts, docs))
    links = open_links(crowds(held, joined), texts, docs)
    return components(links.unionByName(joined.select("node", F.col("root").alias("by"))))


def classes(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``texts`` with the row to keep and the number of rows of their class."""
    joined = corpus.store(texts.select("node", "key", "keep", "rows").join(similar_texts(texts, docs), "node", "left")
                          .withColumn("root", F.coalesce("root", "node")), "classes")
    whole = joined.groupBy("root").agg(F.max("keep").alias("class_keep"), F.sum("rows").alias("class_rows"))
    return joined.join(whole, "root")


def find_near_copies(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of each row of ``docs``.

    Needs ``doc_id`` and ``text``; the result has one row per row, with
    ``class_id``, the ``doc_id`` of the row that stays for the whole class,
    ``class_size`` and ``kept``. Two texts are linked if they share 0.8 or more of their distinct
    five-word shingles, whatever their case; links join classes. A text of fewer than
    five words is one shingle. Texts without words, null and empty ones too,
    are like none but their exact copies. The largest ``doc_id`` stays, null below all, of
    repeated ids the row stored last. Further columns play no part.
    """
    docs = located(docs)
    found = classes(distinct_texts(docs), docs)
    return (docs.select("doc_id", "_at", text_key(F.col("text")).alias("key")).join(found, "key")
            .select("doc_id", F.col("class_keep.doc_id").alias("class_id"), F.col("class_rows").alias("class_size"),
                    (F.col("_at") == F.col("class_keep._at")).alias("kept")))


@corpus.keeps_own
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, and its own columns only."""
    addressed = located(docs)
    stay = classes(distinct_texts(addressed), addressed).select(F.col("class_keep._at").alias("_at")).distinct()
    return addressed.join(stay, "_at", "left_semi").select(*docs.columns)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return find_near_copies(corpus.read(spark, data_dir, "documents"))
