"""Near-duplicates by SimHash fingerprints that meet under Golay codewords.

A fingerprint has 64 bits, one for each majority among the hashed three-word
shingles of a text. To find all fingerprints that differ in two bits or fewer
without comparing them all, each is cut into three segments. Two differing bits
leave at least one segment untouched, and the segment after it has at most two
errors. That one is decoded with the binary Golay code: every 23-bit word lies
within three bits of a codeword, so two words at most two bits apart have a word
between them, and its codeword is within four bits of both. A word has one or
six codewords that near. The untouched segment and the number of such a codeword
make the keys under which fingerprints are joined, and whole fingerprints are
then compared.

Buckets with many fingerprints, as thousands of edited copies of one text make
them, are not compared pair by pair. Two fingerprints differ in two bits or
fewer exactly if some word is within one bit of both. So each fingerprint of a
crowded bucket is listed under the 65 words around it, and those that share a
word are linked to the least of them. No link is lost, and the work grows with
the number of fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.components import components
from reachgraph.operators.joins import hot_keys, spread_join

SHINGLE = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWDED = 16  # fingerprints of a bucket that are compared with each other

LENGTH, CHECKS = 23, 11  # bits of a Golay word, and those of them that are check bits
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None) -> int:
    """The fingerprint of a whole text as an unsigned number; 0 for texts without words.

    Words are parted by ASCII white space and A-Z is folded. Repeated shingles
    count each time. A text of fewer than three words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(len(words) - SHINGLE + 1, 1)]
    spans = zip(starts.tolist(), (ends[min(SHINGLE, len(words)) - 1:] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype=">u8", count=len(starts))
    ones = sum(np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
               for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


@F.pandas_udf(T.LongType())
def fingerprinted(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(text) for text in texts], dtype=np.uint64).view(np.int64))


def syndromes(words: np.ndarray) -> np.ndarray:
    """What is left of each word after division by the generator: 0 for codewords."""
    left = words.copy()
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - CHECKS), 0)
    return left


def near_errors() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that lead to it: one or six, padded with -1."""
    patterns = np.array([sum(1 << bit for bit in bits) for weight in range(5) for bits in combinations(range(LENGTH), weight)])
    table = np.full((1 << CHECKS, 6), -1)
    filled = np.zeros(1 << CHECKS, dtype=int)
    for pattern, syndrome in zip(patterns, syndromes(patterns), strict=True):
        table[syndrome, filled[syndrome]] = pattern
        filled[syndrome] += 1
    return table


def bucket_keys(prints: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint: fingerprints up to two bits apart have one in common."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    keys = []
    for whole, exact in enumerate(parts):
        decoded = parts[(whole + 1) % len(parts)]
        pattern = errors[syndromes(decoded)]
        codeword = (decoded[:, None] ^ pattern) >> CHECKS
        key = (whole << 22 | exact[:, None]) << (LENGTH - CHECKS) | codeword
        keys.append(np.where(pattern < 0, -1, key))
    return [row[row >= 0] for row in np.concatenate(keys, axis=1)]


def keyed():
    errors = near_errors()

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(prints: pd.Series) -> pd.Series:
        return pd.Series(bucket_keys(prints.to_numpy(np.int64).view(np.uint64), errors), dtype=object)
    return keys


def linked(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all of ``prints`` (distinct ``print``) which differ in two bits or fewer."""
    keys = corpus.store(prints.select("print", F.explode(keyed()("print")).alias("key")), "print-keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = corpus.store(keys.join(sizes, "key"), "print-buckets")

    small = shared.filter(F.col("size") <= CROWDED)
    pairs = (small.select("key", F.col("print").alias("a")).join(small.select("key", F.col("print").alias("b")), "key")
             .filter("a < b and bit_count(a ^ b) <= 2").select("a", "b"))

    around = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), bit)) for bit in range(64)])
    meeting = Window.partitionBy("word")
    stars = (shared.filter(F.col("size") > CROWDED).select("print").distinct().select("print", F.explode(around).alias("word"))
             .select(F.min("print").over(meeting).alias("a"), F.col("print").alias("b")).filter("a < b"))
    return corpus.store(pairs.unionByName(stars).distinct(), "print-links")


def find_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of each row of ``docs``.

    Needs ``doc_id`` and ``text``; further columns play no part. Texts are linked
    if their fingerprints differ in two bits or fewer, and links join components.
    ``component_id`` is the least ``doc_id`` of the component, null only if no row
    of it has one. Texts without words, null ones too, have the fingerprint 0, which
    is linked like any other. Repeated rows each have their row in the result, and
    an empty table gives an empty one.
    """
    rows = corpus.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprinted("text").alias("print")), "prints")
    prints = corpus.store(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-prints")
    joined = components(linked(prints))
    rooted = prints.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(least, "root").select(F.col("print").alias("_print"), "component_id")
    hot = hot_keys(rows, "print").get(None)
    return spread_join(rows, "print", found, "_print", None, hot, spread_by=["doc_id"]).select("doc_id", "print", "component_id")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups that they form."""
    found = find_similar(corpus.read(spark, data_dir, "documents"))
    return found.select("doc_id", hex_digits(F.col("print")).alias("fingerprint"), "component_id")
