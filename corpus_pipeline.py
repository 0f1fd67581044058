"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept and writes its own result, so a
run that breaks off has whole tables up to that point, and no stage works on a
plan that reaches back to the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.llm import corpus, decontaminate, exact_copies, mixing, near_copies, quality


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_rejected(docs, corpus.read(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontaminate.drop_leaks(docs, corpus.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated until each source has its share; ``repetition`` counts from 1."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_version),
    ("decontamination", keep_unleaked),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``."""
    docs = corpus.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.store(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
