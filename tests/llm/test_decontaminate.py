"""Questions with other numbers against a comparison of every place with every question. All questions are made up."""

import random

from reachgraph.llm import decontaminate as leaks

SUM = "Add 12 kg, 35 kg and 7 kg, then take 4 kg away."


def found(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in leaks.find_leaks(
        docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}


def test_questions_made_mostly_of_numbers(spark):
    long = "First add " + ", ".join(f"{n} kg" for n in range(10, 20)) + " and then halve it"
    texts = ["So: add 3 kg, 18 kg and 70 kg, then take 9 kg away. Good.", "Add 3 kg, 18 g and 70 kg, then take 9 kg away.",
             "Add 3 kg, 18 kg and 70 kg, then give 9 kg away.", "It is 3 kg, 18 kg and 70 kg, then 4 kg.",
             "first add " + ", ".join(f"{n} kg" for n in range(30, 40)) + " and then halve it",
             "first add " + ", ".join(f"{n} kg" for n in range(30, 40)) + " and then double it"]
    assert found(spark, texts, [SUM, long]) == {(0, 0), (4, 1)}


def reading(words, typed):
    """The words with numbers and units as types, and the order in which the replaced ones first came."""
    out, slots = [], []
    for before, word in zip(["", *words], words):
        kind = "#" if word.isdigit() else "unit" if before.isdigit() and word in leaks.UNITS else None
        out.append(kind if typed and kind else word)
        slots += [word] if typed and kind else []
    return out, [slots.index(word) for word in slots]


def same(part, question, whole):
    if part == question:
        return True
    (a, a_slots), (b, b_slots) = reading(part, True), reading(question, True)
    rest = len(part) - len(a_slots)
    return a == b and a_slots == b_slots and (rest >= leaks.LITERAL * len(part) or (whole and rest >= leaks.FEW))


def test_changed_numbers_equal_a_full_comparison(spark):
    rng = random.Random(11)
    words = "add take give then and from to kg 1 2 3".split()
    items = [["add", *rng.choices(words, k=rng.randrange(4, 18))] for _ in range(40)]
    texts = []
    for _ in range(400):
        item = [rng.choice("4567") if w.isdigit() and rng.random() < 0.9 else w for w in rng.choice(items)]
        if rng.random() < 0.3:
            item[rng.randrange(len(item))] = "new"
        texts.append(["so", *item, "so"])
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for size in {min(len(item), leaks.WINDOW), len(item)}:
                parts = [item[k:k + size] for k in range(len(item) - size + 1)]
                if any(same(text[k:k + size], part, size == len(item)) for k in range(len(text) - size + 1) for part in parts):
                    expected.add((d, i))
    assert len(expected) > 100
    assert found(spark, map(" ".join, texts), map(" ".join, items)) == expected
