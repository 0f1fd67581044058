"""Benchmark questions in the corpus, also when their names and numbers were changed.

Names, numbers and units are replaced by typed placeholders, so a question that
was dressed up anew has the same template as the original. Windows of template
words are joined by hash. Within a window the replaced words must repeat in the
same pattern on both sides: where the question names one person twice, the
document has to name one person twice as well.

A capital alone doesn't tell a name: sentences begin with one, and a copy may be
in capitals or in lower case throughout. So each window is joined under several
templates, from its plain words to one with every capitalised word replaced, and
one that both sides have is enough.

A window made mostly of placeholders says little, as many sums look alike. It
counts only if it is the whole question, however long, and has a few other words.

A Bloom filter of fixed size with the benchmark's windows travels to the
documents, so only windows that can match are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.bloom import Bloom, build
from reachgraph.llm.exact_copies import located
from reachgraph.llm.ragged import BASE, Words, batches, scramble, words_of

WINDOW = 13  # words; a shorter question is one window
LITERAL = 0.5  # the share of a window that must not be placeholders, unless it is a whole question
FEW = 4  # words of a whole question that must not be placeholders; its plain words always count
FILTER_BITS, FILTER_HASHES = 1 << 24, 2

#: Words that are a unit when a number stands before them.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "mg", "g", "kg", "grams",
         "pounds", "tons", "ml", "l", "litres", "liters", "gallons", "s", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "percent", "dollars", "euros", "cents", "degrees")
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def templates(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Four readings of the words, each as the hash of every word or its placeholder, and which words were replaced.

    They replace nothing, numbers and units, also names within a sentence, and
    names wherever they stand; each replaces all that the one before does. A name
    is a word of two or more letters of which only the first is a capital.
    """
    data, start, end = words.data, words.start, words.end
    digits = np.cumsum(np.append(0, (data >= 48) & (data <= 57)))
    number = digits[end] - digits[start] == end - start
    stops = np.cumsum(np.append(0, np.isin(data, list(b".!?:\n"))))
    before = np.append(0, end[:-1]) if len(end) else end
    opens = stops[start] > stops[before]
    upper = (data >= 65) & (data <= 90)
    upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    capitals = np.cumsum(np.append(0, upper))
    capital = upper[start] & (capitals[end] - capitals[start] == 1) & (end - start > 1 + (data[start] == 0xC3))
    hashes = words.hash
    after_number = np.append(False, number[:-1] & (words.text[1:] == words.text[:-1])) if len(end) else number
    unit = after_number & np.isin(hashes, words_of([" ".join(UNITS).encode()]).hash)
    out = [(hashes, np.zeros(len(hashes), dtype=bool))]
    for name in (np.zeros(len(hashes), dtype=bool), capital & ~opens, capital):
        kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0)).astype(np.uint64)
        out.append((np.where(kind > 0, scramble(kind), hashes), kind > 0))
    return out


def pattern(values: Iterable[int]) -> int:
    """A number for how ``values`` repeat: equal for (a, b, a) and (x, y, x)."""
    order: dict[int, int] = {}
    code = 1
    for value in values:
        code = (code * 1000003 + order.setdefault(value, len(order)) + 1) % (1 << 62)
    return code


def windows(texts: list[bytes], lengths: list[int], known: Bloom | None = None) -> list[list[tuple[int, int, int, int, bool]]]:
    """For each text (position, length, template hash, pattern, sparse) of its windows, or of those that ``known`` may have.

    A window has one entry for each of its templates that differ. Sparse ones are mostly placeholders.
    """
    words = words_of(texts)
    hashes = words.hash
    begins = np.searchsorted(words.text, np.arange(len(texts)))
    # Differences of a running sum of code * BASE^position, brought to position 0.
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes), BASE, dtype=np.uint64)))
    back = powers[::-1] * np.uint64(pow(int(BASE), -len(hashes), 1 << 64))
    whole = {length: np.flatnonzero(words.text[: max(len(hashes) - length + 1, 0)] == words.text[length - 1:]) for length in lengths}
    out: list[list[tuple[int, int, int, int, bool]]] = [[] for _ in texts]
    narrower = np.zeros(len(hashes) + 1, dtype=np.int64)
    for step, (codes, replaced) in enumerate(templates(words)):
        held = np.cumsum(np.append(0, replaced))
        sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1]))
        for length, at in whole.items():
            if step:
                count = held[at + length] - held[at]
                at = at[(count > narrower[at + length] - narrower[at]) & (length - count >= min(LITERAL * length, FEW))]
            joined = scramble((sums[at + length] - sums[at]) * back[at] + np.uint64(length))
            if known is not None:
                sure = known.has(joined.view(np.int64), scramble(joined + BASE).view(np.int64))
                at, joined = at[sure], joined[sure]
            for i, h in zip(at.tolist(), joined.view(np.int64).tolist(), strict=True):
                slots = hashes[i:i + length][replaced[i:i + length]].tolist() if held[i + length] > held[i] else ()
                text = words.text[i]
                out[text].append((int(i - begins[text]), length, h, pattern(slots), len(slots) > (1 - LITERAL) * length))
        narrower = held
    return out


def window_column(lengths: list[int], known: Bloom | None = None):
    """``windows`` as a function of a text column."""
    @F.pandas_udf("array<struct<at:int,length:int,hash:bigint,slots:bigint,sparse:boolean>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("at", "length", "hash", "slots", "sparse"), w, strict=True)) for w in text]
                          for batch in batches(texts) for text in windows(batch, lengths, known)], dtype=object)
    return found


@F.pandas_udf(T.BooleanType())
def mostly_slots(texts: pd.Series, lengths: pd.Series) -> pd.Series:
    """Whether a question as a whole is mostly placeholders."""
    return pd.Series([any(sparse for *_, sparse in windows([text.encode("utf-8", "replace")], [length])[0])
                      for text, length in zip(texts, lengths, strict=True)], dtype=bool)


def second_hash(first: np.ndarray) -> np.ndarray:
    return scramble(first.view(np.uint64) + BASE).view(np.int64)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a row of ``docs`` and a benchmark question that it holds a window of.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. The
    result has ``doc_id``, ``item_id``, ``windows``, the ``first_word`` and ``last_word`` of
    the document that match, and ``share``, how much of the question the matches span.
    Documents without a match have no row. Null and empty texts match nothing; repeated
    rows are reported each for itself, repeated questions once per ``item_id``.
    """
    return _leaks(located(docs), benchmark).drop("_at")


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"), words.alias("words")).filter("words > 0")
    whole = items.filter(F.col("words") > WINDOW).filter(mostly_slots("text", "words")).select("words")
    lengths = sorted(r[0] for r in items.select(F.least("words", F.lit(WINDOW))).union(whole).distinct().collect())
    own = F.filter(window_column(lengths)("text"), lambda w: w["length"] == F.when(w["sparse"], F.col("words")).otherwise(
        F.least("words", F.lit(WINDOW))))
    wanted = corpus.store(items.select("item_id", "words", F.explode(own).alias("w")).select("item_id", "words", "w.*").drop("sparse").distinct(),
                          "benchmark-windows")

    @F.pandas_udf("bigint")
    def second(first: pd.Series) -> pd.Series:
        return pd.Series(second_hash(first.to_numpy(dtype=np.int64)))
    known = build(wanted.select("hash", second("hash")), FILTER_BITS, FILTER_HASHES)
    found = (docs.select("doc_id", "_at", F.explode(window_column(lengths, known)("text")).alias("w"))
             .select("doc_id", "_at", F.col("w.at").alias("place"), "w.length", "w.hash", "w.slots"))
    return (found.join(wanted, ["hash", "length", "slots"])
            .groupBy("doc_id", "_at", "item_id")
            .agg(F.count_distinct("place").alias("windows"), F.min("place").cast("long").alias("first_word"),
                 (F.max(F.col("place") + F.col("length")) - 1).cast("long").alias("last_word"),
                 ((F.max(F.col("at") + F.col("length")) - F.min("at")) / F.max("words")).alias("share")))


@corpus.keeps_own
def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark question, and its own columns only."""
    addressed = located(docs)
    leaks = corpus.store(_leaks(addressed, benchmark).select("_at").distinct(), "leaks")
    return addressed.join(leaks, "_at", "left_anti").select(*docs.columns)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, and which ones."""
    return find_leaks(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "benchmark"))
