"""The manifest against a tree that plain Python builds by sorting."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from reachgraph.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The top, and for each node the siblings before and after it on each level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    proofs[leaf].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], {}).setdefault(row[0], set()).add(leaf_of(row))
    repeated = {(lang, i) for lang in langs for i in langs[lang] if i is None or sum(r[2] == lang and r[0] == i for r in rows) > 1}
    hashed = lambda leaf: (h := xxhash.xxh64_intdigest(leaf, 42)) - (h >> 63 << 64)
    trees, order = [], sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        own = sorted(i for i in langs[lang] if (lang, i) not in repeated)
        loose = {leaf for i in langs[lang] if (lang, i) in repeated for leaf in langs[lang][i]}
        leaves = [next(iter(langs[lang][i])) for i in own] + sorted(loose, key=hashed)
        trees.append((leaves, *tree(leaves)))
    root, upper = tree([top for _, top, _ in trees])
    return {(lang, leaf): (top, root, proof + up) for lang, (leaves, top, proofs), up in zip(order, trees, upper, strict=True)
            for leaf, proof in zip(leaves, proofs, strict=True)}


@pytest.mark.parametrize("ids", [range(100), [-(2 ** 63), -5, 0, 63, 64, 10 ** 6, 2 ** 63 - 1]])
def test_manifest_equals_a_sorted_tree(spark, ids):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", None]), rng.choice(["en", "en", "en", "é", "z"]), i % 7, f"Text {i}", "x", 1) for i in ids]
    rows += [(1000, "a", None, None, None, "x", 1), (None, "a", "en", 1, "", "x", 1), (None, "b", "en", 1, "", "x", 1),
             (7, "a", "en", 1, "other", "x", 1), (7, "a", "en", 1, "another", "x", 1), (8, "a", "fr", 1, "same", "x", 1), (8, "a", "fr", 1, "same", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    altered = docs.withColumn("received", manifest.leaf_digest(text=F.concat("text", F.lit("!"))))
    got = (manifest.prove(altered, carry=("received",)).withColumn("back", manifest.folded(F.col("leaf"), F.col("proof")))
           .withColumn("forged", manifest.folded(F.col("received"), F.col("proof"))).collect())
    want = expected(rows)
    assert len(got) == len(rows)
    by_leaf = {leaf: value for (_, leaf), value in want.items()}
    for r in got:
        assert (r.subroot, r.root, [tuple(step) for step in r.proof]) == by_leaf[r.leaf]
        assert r.back == r.root and (r.forged != r.root or r.received == r.leaf)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 4, "text", "x", 1)], DOCS)
    only = manifest.prove(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert manifest.prove(docs.limit(0)).count() == 0
