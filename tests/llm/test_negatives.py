"""Hard negatives against a plain search through all rows."""

import random

import pytest
from pyspark.sql import functions as F

from reachgraph.llm import negatives

ROWS = "vec_id long, label int, vector array<long>, slot string, score long"


def expected(rows, is_anchor, low, high):
    out = []
    for anchor, label, vector in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows)
        for down, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and low * -down <= 100 * -s <= high * -down][:3]
            out += [(anchor, positive, rank, i, -down, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_mining_equals_a_full_search(spark, monkeypatch, seed):
    monkeypatch.setattr(negatives, "BLOCK", 40)  # several blocks on both sides
    monkeypatch.setattr(negatives, "CHUNK", 7)
    rng = random.Random(seed)
    rows = [(i, rng.randrange(3), [rng.randrange(-1, 5) for _ in range(rng.choice((3, 4)))]) for i in range(150)]
    odd = [(None, 1, [1, 1]), (900, None, [1, 1]), (902, 1, None), (3, -1, [9, 9, 9])]  # the last repeats an id with a lesser label
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], ROWS).repartition(4)
    got = negatives.mine(table, F.col("vec_id") % 2 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 2 == 0, 50, 95)
    assert negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_blocks_meet_when_each_has_its_own_task(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 40)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small tables would else share one task
    try:
        rng = random.Random(7)
        rows = [(i, rng.randrange(3), [rng.randrange(-1, 5) for _ in range(4)]) for i in range(150)]
        got = negatives.mine(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS), F.col("vec_id") % 2 == 0)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 2 == 0, 50, 95)
    finally:
        spark.conf.set(setting, before)


def test_large_numbers_stay_exact(spark):
    big = 2 ** 28 - 1
    rows = [(1, 0, [big, 1]), (2, 0, [big, 0]), (3, 1, [big - 2 ** 24, 1]), (4, 1, [big - 2 ** 24, 2])]
    got = negatives.mine(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS), F.col("vec_id") == 1, high=99)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i == 1, 50, 99)


def test_unusable_components(spark):
    rows = [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, None), (6, [])]
    got = spark.createDataFrame(rows, "i long, e array<float>").select("i", negatives.whole_numbers(F.col("e"), 256).alias("v"))
    assert {r.i: r.v for r in got.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
