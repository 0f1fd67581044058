"""Text quality from words and how they look: naive Bayes features for a support vector machine.

The features are the runs of one to three words that a text has. Junk also shows
in the form of a text: tables torn apart, symbols glued to words, shouting, one
word over and over. So each word is reduced to its shape as well, the kinds of
its outer characters and whether it repeats the word before, and runs of one to
three shapes are features too. Each feature is scaled by the log ratio of how
often good and bad texts have it, and a linear model with hinge loss is fitted
by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.ragged import BASE, batches, scramble, words_of

SHAPES, WORDS = 1 << 14, 1 << 20  # features of each kind, shapes first
FEATURES = SHAPES + WORDS
LONGEST_RUN = 3
SAMPLE = 6000  # labelled texts that the model is fitted on, at most
THRESHOLD = 0.3  # texts that score less are rejected


def runs(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and hash of the runs of each length up to ``LONGEST_RUN``."""
    run = np.zeros(len(codes), dtype=np.uint64)
    for length in range(LONGEST_RUN):
        ends = np.arange(length, len(codes))
        ends = ends[text[ends] == text[ends - length]]
        run[ends] = scramble((run[ends - 1] if length else np.uint64(0)) * BASE + codes[ends] + np.uint64(1))
        yield text[ends], run[ends]


def shapes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shape of each word, and its text."""
    codes = np.arange(256)
    kind = codes.copy()
    kind[(codes >= 128) | ((codes >= 97) & (codes <= 122))] = ord("a")
    kind[(codes >= 65) & (codes <= 90)] = ord("A")
    kind[(codes >= 48) & (codes <= 57)] = ord("0")
    words = words_of(texts, only_spaces_part=True)
    hashes, start, last = words.hash, words.start, words.end - 1
    again = np.zeros(len(hashes), dtype=np.uint64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    shape = again
    for at in (start, np.minimum(start + 1, last), np.maximum(last - 1, start), last):
        shape = shape * np.uint64(256) + kind[words.data[at]].astype(np.uint64)
    return shape, words.text


def run_features(texts: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: parallel arrays of text and feature.

    ``known`` marks the features that are wanted; all are if it isn't given.
    """
    seen = np.zeros(len(texts) * SHAPES, dtype=bool)
    for text, run in runs(*shapes_of(texts)):
        seen[text * SHAPES + (run % np.uint64(SHAPES)).astype(np.int64)] = True
    shapes = np.flatnonzero(seen)
    found = [shapes // SHAPES * FEATURES + shapes % SHAPES]
    words = words_of(texts)
    for text, run in runs(words.hash, words.text):
        feature = (run % np.uint64(WORDS)).astype(np.int64) + SHAPES
        wanted = slice(None) if known is None else known[feature]
        found.append(text[wanted] * FEATURES + feature[wanted])
    both = np.unique(np.concatenate(found))
    return both // FEATURES, both % FEATURES


@dataclass(frozen=True)
class Model:
    """``score`` is a probability: a logistic curve over the sum of the weights of a text's features.

    Few features have a weight, so only these travel to the tasks.
    """
    features: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    @cached_property
    def table(self) -> np.ndarray:
        """The weight of every feature."""
        table = np.zeros(FEATURES)
        table[self.features] = self.weights
        return table

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, feature = run_features(texts, self.table != 0)
        margin = np.bincount(text, weights=self.table[feature], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def log_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often good texts have each feature, as a log of shares of its kind; 0 for what no text has."""
    counts = np.zeros((2, FEATURES), dtype=np.int32)
    for feature, is_good in zip(features, good, strict=True):
        counts[0 if is_good else 1, feature] += 1
    ratio = np.zeros(FEATURES)
    for first, end in ((0, SHAPES), (SHAPES, FEATURES)):
        at = first + np.flatnonzero(counts[0][first:end] + counts[1][first:end])
        one, two = (side[at] + 1.0 for side in counts)
        ratio[at] = np.log(one / one.sum()) - np.log(two / two.sum())
    return ratio


def fit(features: list[np.ndarray], good: np.ndarray, cost: float = 0.1, passes: int = 20) -> Model:
    """Hinge-loss model of feature lists; without both classes in them every text scores their share of good ones."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.empty(0, np.int32), np.empty(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    ratio = log_ratios(features, good)
    sign = np.where(good, 1.0, -1.0)
    size = np.array([ratio[f] @ ratio[f] + 1 for f in features])  # the constant 1 stands for the bias
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(features))
    order = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(features)):
            values = ratio[features[i]]
            slack = sign[i] * (weights[features[i]] @ values + bias) - 1
            new = min(max(dual[i] - slack / size[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[features[i]] += step * values
                bias += step
                moved, dual[i] = max(moved, abs(new - dual[i])), new
        if moved < 1e-4 * cost:
            break
    weights *= ratio
    slope, offset = calibrated(np.array([weights[f].sum() + bias for f in features]), good)
    known = np.flatnonzero(weights).astype(np.int32)
    return Model(known, weights[known], float(bias), slope, offset)


def calibrated(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    n = good.sum()
    wanted = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x, curve = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (wanted - p) - 1e-6 * curve)
        curve = curve + np.clip(step, -2, 2)
    return float(curve[0]), float(curve[1])


@F.pandas_udf(T.BinaryType())
def features_of(texts: pd.Series) -> pd.Series:
    """The features of each text, packed, as all of the sample meet on the driver: see ``unpacked``."""
    out: list[bytes] = []
    for batch in batches(texts):
        text, feature = run_features(batch)
        for own in np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, len(batch)))):
            out.append(zlib.compress(np.diff(own, prepend=np.int32(0)).tobytes(), 1))
    return pd.Series(out, dtype=object)


def unpacked(features: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(features), dtype=np.int32), dtype=np.int32)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels`` (doc_id, quality 1 or 0), fitted on up to ``SAMPLE`` of them, drawn by hash.

    The bound makes the sample small enough to send to every task and to fit in
    one place. Labels without a value or a document are passed over.
    """
    drawn = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", features_of(F.coalesce("text", F.lit(""))).alias("features"))
            .toPandas().sort_values("doc_id", kind="stable"))
    if not len(rows):
        return Model(np.empty(0, np.int32), np.empty(0), 0.0, 0.0, 0.0)
    return fit([unpacked(f) for f in rows["features"]], rows["quality"].to_numpy() == 1)


def scorer(model: Model):
    """A function of a text column that gives the probability of good quality."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *(
            model.score(batch) for batch in batches(texts))]))
    return score


def fold(doc_id: Column, parts: int) -> Column:
    """The part, from 0, to which a document belongs when labels are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the fit.

    Null text is empty and gets a score like any other text without words.
    """
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels")
    model = train(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return (docs.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
                        scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score below ``THRESHOLD``; all columns stay as they are.

    With no label for any document there is nothing to judge by and all rows stay.
    """
    return docs.filter(scorer(train(docs, labels))(F.col("text")) >= THRESHOLD)
