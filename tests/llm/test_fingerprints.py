"""Fingerprints and their groups against plain Python."""

import random
import re

import pytest
import xxhash

from reachgraph.llm import fingerprints
from reachgraph.llm.components import components


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "One two", "ONE two Three", "a b a b a b a b", "É x\x1cy z É w", "x y z w " * 40_000])
def test_fingerprint(text):
    assert fingerprints.fingerprint(text) == plain_fingerprint(text)


def least_of_groups(prints):
    """The least print of each group, by comparing all with all."""
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    return group


@pytest.mark.parametrize("crowded", [2, 16])
def test_links_equal_brute_force(spark, monkeypatch, crowded):
    """Prints up to six bits from a few centres, so that groups are chains of links."""
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    rng = random.Random(crowded)
    prints = {0}
    for centre in [rng.getrandbits(64) for _ in range(12)]:
        for _ in range(30):
            value = centre
            for _ in range(rng.randrange(7)):
                value ^= 1 << rng.choice((rng.randrange(64), rng.randrange(6), 63))
            prints.add(value)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = fingerprints.linked(spark.createDataFrame([(p,) for p in signed], "print long"))
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links.collect())
    got = {p: p for p in signed} | {r.node: r.root for r in components(links).collect()}
    want = least_of_groups(prints)
    assert len(set(got.values())) == len(set(want.values()))
    assert all(got[a - (a >> 63 << 64)] == got[want[a] - (want[a] >> 63 << 64)] for a in prints)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (None, text, "x"), (9, None, "x"), (8, " ", "x"), (7, "alone", "x"), (7, "alone", "x")]
    got = fingerprints.find_similar(spark.createDataFrame(rows, "doc_id long, text string, print string"))
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=repr) == sorted(
        [(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (7, 7)], key=repr)
    assert fingerprints.find_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
