"""Toxic text from confirmed examples and unlabelled text only.

Text without a label isn't harmless text: a share of it, the class prior, is
toxic. The risk of calling unlabelled text toxic is therefore corrected by the
part that the toxic share explains, and that difference is kept from falling
below zero, where a flexible model would only memorise its examples.

The features of a text are the words it has and the beginnings of these words,
as insults in many languages come inflected or as part of a compound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.llm import corpus
from reachgraph.llm.quality import fold
from reachgraph.llm.ragged import batches, words_of

FEATURES = 1 << 20
BEGINNINGS = (5, 6, 7, 8)  # bytes
CONFIRMED, UNLABELLED = 3000, 6000  # texts that the model is fitted on, at most
KEPT = 4000  # features with a weight, at most
CLEAR = 4.5  # standard errors; of a million features few pass by chance
SUPPORT = 5  # toxic texts that a feature needs
DENSE = 100  # one word in so many makes a feature dense
THRESHOLD = 0.3


def word_features(texts: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as parallel arrays of text and feature.

    What makes up a hundredth of the words counts once more, as a dense feature.
    ``known`` marks the features that are wanted; all are if it isn't given.
    """
    words = words_of(texts)
    text, feature = [words.text], [words.hash]
    for length in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > length)
        text.append(words.text[longer])
        feature.append(words.span(words.start[longer], words.start[longer] + length) + np.uint64(length))
    both = np.concatenate(text) * FEATURES + (np.concatenate(feature) % np.uint64(FEATURES // 2)).astype(np.int64)
    if known is not None:
        both = both[known[both % FEATURES] | known[both % FEATURES + FEATURES // 2]]
    both, count = np.unique(both, return_counts=True)
    dense = both[count * DENSE >= np.bincount(words.text, minlength=len(texts))[both // FEATURES]] + FEATURES // 2
    both = np.sort(np.concatenate([both, dense]))
    if known is not None:
        both = both[known[both % FEATURES]]
    return both // FEATURES, both % FEATURES


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def features_of(texts: pd.Series) -> pd.Series:
    out: list[np.ndarray] = []
    for batch in batches(texts):
        text, feature = word_features(batch)
        out += np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, len(batch))))
    return pd.Series(out, dtype=object)


@dataclass(frozen=True)
class Model:
    feature: np.ndarray  # ascending
    weight: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        known = np.zeros(FEATURES, dtype=bool)
        known[self.feature] = True
        text, feature = word_features(texts, known)
        return logistic(np.bincount(text, self.weight[np.searchsorted(self.feature, feature)], len(texts)) + self.bias)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The features that toxic texts have more often than chance explains, the clearest first if there are many."""
    one, two = (np.bincount(np.concatenate([*side, np.empty(0, np.int64)]).astype(np.int64), minlength=FEATURES)
                for side in (toxic, unlabelled))
    share = (one + two + 1) / (len(toxic) + len(unlabelled) + 2)
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled)))
    clear = (one / len(toxic) - two / len(unlabelled)) / error
    best = np.argsort(-clear, kind="stable")[:KEPT]
    return np.sort(best[(clear[best] >= CLEAR) & (one[best] >= SUPPORT)])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-3) -> Model:
    """Minimise the non-negative risk by full-batch gradient steps with per-weight rates.

    Without toxic examples, or without other text, every text scores ``prior``.
    """
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return Model(np.empty(0, np.int64), np.empty(0), bias)
    kept = telling(toxic, unlabelled)
    place = np.full(FEATURES, -1)
    place[kept] = np.arange(len(kept))
    sides = []
    for side in (toxic, unlabelled):
        text = np.repeat(np.arange(len(side)), [len(f) for f in side])
        at = place[np.concatenate(side).astype(np.int64)]
        sides.append((text[at >= 0], at[at >= 0], len(side)))
    weight = np.append(np.zeros(len(kept)), bias)
    mean, square = np.zeros_like(weight), np.zeros_like(weight)

    def pull(side: tuple, force: np.ndarray) -> np.ndarray:
        text, at, size = side
        return np.append(np.bincount(at, force[text], len(kept)), force.sum()) / size

    for step in range(1, steps + 1):
        p, u = (logistic(np.bincount(text, weight[at], size) + weight[-1]) for text, at, size in sides)
        # Logistic loss: -log(p) for toxic, -log(1 - p) for harmless.
        harmless = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        correction = pull(sides[1], u) - prior * pull(sides[0], p)
        if harmless >= 0:
            gradient = prior * pull(sides[0], p - 1) + correction
        else:
            gradient = -correction  # back to where the corrected risk is not below zero
        gradient[:-1] += decay * weight[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(kept, weight[:-1], float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """A model from the toxic rows of ``labels`` (doc_id, toxic) and unlabelled ``docs``.

    Up to ``CONFIRMED`` toxic and ``UNLABELLED`` other texts are drawn by hash. The
    class prior is the toxic share of ``labels`` unless given.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        count, toxic = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
        prior = (toxic + 1) / (count + 2)
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = (known.filter("toxic = 1").select("doc_id").orderBy(*by_hash).limit(CONFIRMED).withColumn("confirmed", F.lit(True))
             .unionByName(docs.select("doc_id").filter("doc_id is not null").distinct().orderBy(*by_hash).limit(UNLABELLED)
                          .withColumn("confirmed", F.lit(False))))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "confirmed", features_of(F.coalesce("text", F.lit(""))).alias("features"))
            .toPandas().sort_values("doc_id", kind="stable"))
    return fit([f for f, c in zip(rows["features"], rows["confirmed"], strict=True) if c],
               [f for f, c in zip(rows["features"], rows["confirmed"], strict=True) if not c], prior)


def scorer(model: Model):
    """A function of a text column that gives the probability of toxic text."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *(model.score(batch) for batch in batches(texts))]))
    return score


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of the fit.

    Null text is empty and gets the score of a text without telling words.
    """
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels")
    learnt = fold(F.col("doc_id"), 4) != 2
    model = train(docs.filter(learnt), labels.filter(learnt))
    return (docs.select("doc_id", F.coalesce(~learnt, F.lit(False)).alias("held_out"), scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
