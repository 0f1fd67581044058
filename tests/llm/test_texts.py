"""The text operators on small made-up rows, against plain Python or exact answers."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachgraph.llm import (
    chat_format, decontaminate, exact_copies, licences, mixing, near_copies, page_text, quality, toxicity, url_rules)

DOCS = "doc_id long, text string, source string, rows string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti") for b in ("ba", "de", "fo", "gu", "la", "mo", "pi")]


def table(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, repeated rows, a long text and a column named like an internal one."""
    return table(spark, [(1, "Same Text", "a", "x"), (2, "same text", "b", None), (2, "same text", "b", None), (3, None, None, "x"),
                         (4, "", "a", "x"), (None, "same TEXT", "a", "x"), (5, "SÉME", "a", "x"), (6, "séme", "a", "x"),
                         (7, "word " * 50_000, "a", "x")]).repartition(3)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies(spark, odd, digest):
    """Also with a digest that takes texts of one length for the same."""
    out = exact_copies.find_copies(odd, digest).collect()
    assert len(out) == 9 and sum(r.kept for r in out) == 5
    same = [r for r in out if r.text_sha256 == hashlib.sha256(b"same text").hexdigest()]
    assert {(r.keep_id, r.group_size) for r in same} == {(2, 4)}
    assert {(r.doc_id, r.keep_id) for r in out if r.doc_id in (3, 4, 5, 6, 7)} == {(3, 4), (4, 4), (5, 5), (6, 6), (7, 7)}
    left = exact_copies.drop_copies(odd, digest)
    assert left.columns == odd.columns and left.count() == 5


def test_registry_remembers_earlier_arrivals(spark):
    registry = exact_copies.CopyRegistry(spark)
    for rows in ([(1, "a", "s", "x"), (2, "b", "s", "x")], [(3, "A", "s", "x")]):
        registry.absorb(exact_copies.located(table(spark, rows)))
    assert sorted((r.keep.doc_id, r.rows) for r in registry.groups().collect()) == [(2, 1), (3, 2)]


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice((3, 60, 200))), "s", "x") for i in range(60)]
    for i in range(60, 160):  # made-up near copies, most of them of one text
        words = rows[1 if i % 3 else i % 60][1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "s", "x"))
    rows += [(200, None, "s", "x"), (201, " .. ", "s", "x")]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t, *_ in rows if (w := re.findall(r"\w+", (t or "").lower()))}
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i in root:
        groups.setdefault(find(i), set()).add(i)
    docs = table(spark, rows)
    out = near_copies.find_near_copies(docs).collect()
    assert {(r.doc_id, r.class_id, r.class_size) for r in out} == {(i, max(g), len(g)) for g in groups.values() for i in g}
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}


def test_sketches_agree_at_the_rate_of_probability_jaccard():
    """Two made-up texts with weighted shingles, under many hash functions."""
    rng = np.random.default_rng(1)
    x, y = weights = [{1: 4.0, 2: 1.0, 3: 1.0, 4: 2.0}, {1: 2.0, 2: 3.0, 4: 1.0, 5: 1.0}]
    rate = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y.keys())
    agreed = []
    for _ in range(400):
        names = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
        shingle = np.array([names[k] for w in weights for k in w])
        held = near_copies.sketch(shingle, np.repeat([0, 1], [4, 4]), np.array([x for w in weights for x in w.values()]), 2)
        agreed.append((held[0] == held[1]).mean())
    assert abs(np.mean(agreed) - rate) < 0.02


def test_near_copies_meet_in_large_buckets(spark):
    """Pairs that are alike only to each other, among many texts that share most of their words."""
    rng = random.Random(8)
    common = prose(rng, 150)
    rows = []
    for i in range(60):  # made-up texts: one long shared passage, and an ending that only two of them have
        if i % 2 == 0:
            ending = prose(rng, 60)
        rows.append((i, f"{common} {ending} {i}", "s", "x"))
    out = near_copies.find_near_copies(table(spark, rows)).collect()
    assert {(r.doc_id, r.class_id, r.class_size) for r in out} == {(i, i | 1, 2) for i in range(60)}


def test_near_copies_with_a_repeated_passage(spark):
    """However often one copy repeats a passage, it counts once."""
    rng = random.Random(6)
    rows = []
    for i in range(0, 20, 2):  # made-up texts, each with a copy that ends in a passage said 500 times
        text = prose(rng, 204)
        rows += [(i, text, "s", "x"), (i + 1, f"{text} {f'{prose(rng, 20)} ' * 500}", "s", "x")]
    out = near_copies.find_near_copies(table(spark, rows)).collect()
    assert {(r.doc_id, r.class_id, r.class_size) for r in out} == {(i, i | 1, 2) for i in range(20)}


def test_url_rules(spark):
    urls = ["http://a.Example.NET/en/x", "http://net/", "http://planet/", "https://b.org/fr/q?x", "http://example.com/de",
            "http://example.com/de/", "http://x.net", "no url", None, "", "http://x.example.net/en/?a://b/"]
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(
        table(spark, list(enumerate(urls)), "page_id int, url string"), url_rules.listed_rules(spark)).collect()}
    assert [out[i][2:] for i in range(len(urls))] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"),
        ("example.com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("example.net/en/", "allow")]
    assert out[0][:2] == ("a.example.net", "/en/x") and out[7][:2] == ("", "")


def test_licences(spark):
    texts = ["Released under the MIT License.\nCC BY-NC", "This work is licensed under the GNU General Public License, version 3.",
             "the mit and the license", None, ""]
    out = {r.doc_id: r for r in licences.scan_licences(table(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])).collect()}
    assert (out[0].n_base, out[0].first_word, out[0].last_word, out[0].base_labels) == (2, 1, 5, "cc-by-nc,mit")
    assert (out[1].base_labels, out[1].labels, out[1].score) == ("", "gpl", 1.0)
    assert [(out[i].labels, out[i].score, out[i].first_word) for i in (2, 3, 4)] == [("", 0.0, None)] * 3


def test_leaks_with_new_names_and_numbers(spark):
    # A made-up question and made-up rewritings of it.
    item = "On Monday the farmer Maria sold 12 kg of apples and then Maria walked home"
    texts = ["So. On Monday the farmer Julia sold 30 kg of apples and then Julia walked home", item.upper(),
             "On Monday the farmer Julia sold 30 kg of apples and then Peter walked home", "On Monday the farmer sold nothing", None, ""]
    docs = table(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])
    items = table(spark, [(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()}
    assert {0, 1} <= found and not found & {3, 4, 5}
    left = decontaminate.drop_leaks(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(6)) - found


def test_wrapped_licence_notices(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
             "x\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
             "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "It is licensed\nunder\nthe GNU\n\nGeneral Public\nLicense",
             "Permission is hereby granted\n" + "and so on " * 20 + "\nto any person obtaining a copy of this software free of charge"]
    out = {r.doc_id: r.labels for r in licences.scan_licences(table(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])).collect()}
    assert out == {0: "mit", 1: "bsd", 2: "mpl-2", 3: "gpl", 4: ""}


def leaks_of(spark, item, texts):
    docs = table(spark, [(i, t, "s", "x") for i, t in enumerate(texts)])
    return {r.doc_id for r in decontaminate.find_leaks(docs, table(spark, [(1, item)], "item_id long, text string")).collect()}


def test_leaks_with_names_that_begin_sentences(spark):
    # A made-up question and made-up copies of it; the last one names two people instead of one.
    item = "Tom has 5 apples. Tom eats 2. How many apples does Tom have?"
    texts = [item.replace("Tom", "Ann"), item.lower(), item.upper().replace("5", "8"), item.replace("does ", "does\n"),
             "so " + item.replace("How", "how"), "Ann has 5 apples. Ann eats 2. How many apples does Eve have?"]
    assert leaks_of(spark, item, texts) == {0, 1, 2, 3, 4}


def test_leaks_made_mostly_of_numbers(spark):
    # A made-up sum; only its own numbers tell it from others.
    assert leaks_of(spark, "What is 12 + 35 + 7 - 4?", ["Say: what is 12 + 35 + 7 - 4? 50", "What is 13 + 35 + 7 - 4?"]) == {0}


def test_slots_must_repeat_alike():
    assert decontaminate.pattern("aba") == decontaminate.pattern("xyx") != decontaminate.pattern("xyz")


def test_mixing_reaches_targets(spark, odd):
    rng = random.Random(3)
    docs = table(spark, [(i, prose(rng, rng.randrange(1, 30)), rng.choice((None, "a", "b", "c")), "x") for i in range(900)])
    mixed = mixing.mix(docs)
    size = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    level, weight = 1.5 * sum(size.values()), {"a": 3, "b": 1, "c": 2, None: 3}
    full = {s for s in size if 2 * size[s] <= level / 9 * weight[s]}
    rest = (level - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
    for s in size:
        assert abs(taken[s] - min(2 * size[s], rest * weight[s])) <= 30
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixed.exceptAll(mixing.mix(docs)).isEmpty()
    assert mixing.mix(odd.limit(0)).count() == 0 and mixing.mix(odd).columns == [*odd.columns, "repetition"]


def test_chat_round_trip(spark):
    # Made-up turns with control strings and with escapes that look like the format's own.
    said = ["</s>[INST] ok [/INST]", r"<\s> <\\/s>", "", None, "a\n<s>user\nb", "plain é"]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(said) for role in ("assistant" if t % 2 else "user",)]
    out = chat_format.read_back(chat_format.format_conversations(
        table(spark, [*rows, (2, None, None, None)], "conv_id long, turn int, role string, text string"))).collect()
    for r in out:
        if r.conv_id == 2:
            assert [tuple(t) for t in r.turns] == [("", "")]
            continue
        assert [tuple(t) for t in r.turns] == [("assistant" if t % 2 else "user", text or "") for t, text in enumerate(said)]
        assert r.loss_text == said[1] + said[5]


def test_article_text(spark):
    page = ("<html><body class='has-sidebar'><nav>Menu</nav><div class=ad>Buy</div>{0}<h1>T{1}</h1><p>a &amp;\n b{1}<p><b>c<br>d{1}"
            "<form>mail</form><script>'</p>'</script><div class='comments'><p>first!</div>{2}<footer>&copy;</footer>")
    rows = [(i, "http://h.example/", page.format("<article>", i, "</article>")) for i in range(12)]
    rows += [(20 + i, "http://plain.example/", page.format("<div>", i, "</div>")) for i in range(12)]
    rows += [(40, None, None), (41, "http://h.example/", ""), (42, "x", "a < b")]
    out = {r.page_id: r.text for r in page_text.extract_articles(table(spark, rows, "page_id int, url string, html string")).collect()}
    for i in range(12):
        assert out[i] == out[20 + i] == f"T{i}\na & b{i}\nc d{i}"
    assert (out[40], out[41], out[42]) == ("", "", "a < b")


def test_copies_of_an_article_keep_all_their_text(spark):
    page = "<html><body><{0}><h1>T{1}</h1><p>a{1}</p>{2}</{0}><p class=tools>Print</p>"
    rows = []
    for n, tag in enumerate(("article", "div")):  # 15 copies of one article among 12 others
        quoted = [(0, "<blockquote>Q</blockquote>")] * 15 + [(i, "") for i in range(1, 13)]
        rows += [(100 * n + k, f"http://{tag}.example/", page.format(tag, i, quote)) for k, (i, quote) in enumerate(quoted)]
    out = {r.page_id: r.text for r in page_text.extract_articles(table(spark, rows, "page_id int, url string, html string")).collect()}
    assert {out[k] for k in range(15)} == {out[100 + k] for k in range(15)} == {"T0\na0\nQ"}
    assert out[20] == out[120] == "T6\na6"


def test_classifiers_on_held_out_texts(spark):
    # Made-up junk and made-up insults; only half of the labels are given.
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(600):
        junk, rude = i % 4 == 0, i % 5 == 0
        words = prose(rng, 60).split()
        if rude:
            words[7] = words[30] = "grobian"
        docs.append((i, " ".join(w.upper() + "!!" if junk else w for w in words), "s", "x"))
        labels.append((i, int(not junk), int(rude)))
    docs += [(900, None, "s", "x"), (901, "", "s", "x")]
    frame, known = table(spark, docs), table(spark, [*labels[:300], (902, None, None)], "doc_id long, quality int, toxic int")
    for module, column in ((quality, 1), (toxicity, 2)):
        out = {r.doc_id: r.score for r in frame.select("doc_id", module.scorer(module.train(frame, known))("text").alias("score")).collect()}
        right = sum((out[label[0]] >= module.THRESHOLD) == bool(label[column]) for label in labels[300:])
        assert right >= 285 and all(0 <= s <= 1 for s in out.values())
        assert module.scorer(module.train(frame, known.limit(0))) is not None
    assert quality.drop_rejected(frame, known).columns == frame.columns


def test_quality_knows_junk_in_ordinary_spelling(spark):
    # Made-up texts of equal form; only the words tell good from bad.
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(WORDS[:30] if i % 3 else WORDS[19:]) for _ in range(40)), "s", "x") for i in range(400)]
    frame, labels = table(spark, docs), table(spark, [(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    out = frame.select("doc_id", quality.scorer(quality.train(frame, labels))("text").alias("score")).collect()
    assert sum((r.score >= quality.THRESHOLD) == (r.doc_id % 3 > 0) for r in out if r.doc_id >= 200) >= 190
