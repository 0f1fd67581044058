"""Bloom filters of bounded size, built by the cluster from a column of keys.

A filter is an array of 64-bit words. Spark sets the bits, one row for each
word that has any, so what reaches the driver is the filter and never the keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bloom:
    words: np.ndarray
    hashes: int

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether all bits are set for keys with these two hashes (int64)."""
        found = np.ones(len(first), dtype=bool)
        for i in range(self.hashes):
            at = (first.view(np.uint64) + np.uint64(i) * second.view(np.uint64)) & np.uint64(len(self.words) * 64 - 1)
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found


def hashes_of(key: Column, seed: int = 0) -> tuple[Column, Column]:
    """The two hashes that a filter with this seed uses."""
    return F.xxhash64(F.lit(2 * seed), key), F.xxhash64(F.lit(2 * seed + 1), key)


def bits_for(keys: int, rate: float) -> tuple[int, int]:
    """Bits (a power of two, 64 at least) and hashes for a false positive rate of ``rate`` at most."""
    need = max(64.0, -max(keys, 1) * math.log(rate) / math.log(2) ** 2)
    return 1 << math.ceil(math.log2(need)), max(1, round(-math.log2(rate)))


def build(hashed: DataFrame, bits: int, hashes: int) -> Bloom:
    """The filter of the rows of ``hashed``, whose first two columns are the hashes."""
    first, second = (F.col(c) for c in hashed.columns[:2])
    # Wrap-around arithmetic as in Bloom.has: the low bits are those of the sum modulo 2^64.
    low = bits - 1
    at = F.explode(F.array(*[(first.bitwiseAND(low) + i * second.bitwiseAND(low)).bitwiseAND(low) for i in range(hashes)]))
    rows = (hashed.select(at.alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(63).cast("int"))).alias("bits")))
    found = rows.toPandas()
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return Bloom(words, hashes)
