"""Own columns of a table come through, also those named like an operator's working columns."""

import pytest
from pyspark.sql import functions as F

from reachgraph.llm import decontaminate, exact_copies, mixing, near_copies, url_rules

OWN = ["_at", "_keys", "_rule", "_mix_size", "_mix_draw", "_copy_keep", "own_at"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; every own column holds its name and the row's id."""
    rows = spark.range(6).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), "id").alias("text"),
                                 F.lit("s").alias("source"), F.concat(F.lit("https://a.org/"), "id").alias("url"))
    return rows.withColumns({c: F.concat_ws(" ", F.lit(c), "doc_id") for c in OWN})


@pytest.mark.parametrize("operator", [
    exact_copies.drop_copies, near_copies.drop_near_copies, mixing.mix,
    lambda docs: decontaminate.drop_leaks(docs, docs.sparkSession.createDataFrame([], "item_id long, text string")),
    lambda docs: url_rules.judge_urls(docs, url_rules.listed_rules(docs.sparkSession))])
def test_own_columns_stay(docs, operator):
    out = operator(docs)
    assert [c for c in out.columns if c in docs.columns] == docs.columns
    rows = out.collect()
    assert {r.doc_id for r in rows} == set(range(6))
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in OWN)


def test_crowded_texts_are_spread(spark, monkeypatch):
    """With a third of all rows in one text, and a digest under which it meets others."""
    monkeypatch.setattr(exact_copies, "PIECE_ROWS", 10)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "Same")
                                   .when(F.col("id") % 3 == 1, "Text").otherwise(F.col("id").cast("string")).alias("text"))
    groups = spark.createDataFrame([("a", 100), ("b", 11), ("c", 10)], "digest string, rows long")
    assert exact_copies.crowded(groups) == {16: ["a"], 2: ["b"]}
    for digest in (exact_copies.sha256, lambda text: F.length(text).cast("string")):
        found = exact_copies.find_copies(docs, digest).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
            (i, *((i, 1) if i % 3 == 2 else (297 + i % 3, 100)), i % 3 == 2 or i >= 297) for i in range(300)]
