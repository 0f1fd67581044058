"""Licence notices against a search of every stretch of every text."""

import random
import re

from reachgraph.llm import licences

DOCS = "doc_id long, text string"


def notices(text):
    words = re.findall(licences.WORD, text.lower())
    best = {}
    for template, label in licences.TEMPLATES:
        wanted, span = set(template.split()), len(template.split()) + licences.SLACK
        most = max((len(wanted & set(words[i:i + span])) for i in range(len(words))), default=0)
        if most >= licences.needed(list(wanted), licences.CONTAINMENT):
            best[label] = max(best.get(label, 0), most / len(wanted))
    return best


def test_notices_equal_a_full_search(spark):
    rng = random.Random(5)
    texts = ["", "released it was " + "and so on " * 9 + "under the rule that MIT gave " + "and so on " * 9 + "a license"]
    for _ in range(300):  # templates with lost, added and swapped words among other template words
        words = rng.choices("the of under license public some other words".split(), k=rng.randrange(60))
        for template, _ in rng.sample(licences.TEMPLATES, 2):
            part = template.split()
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(part))
                part[at:at + 1] = rng.choice(([], [part[at], "new"], [part[at], "the"]))
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        texts.append(" ".join(words))
    expected = [notices(text) for text in texts]
    assert not expected[1] and sum(map(bool, expected)) > 100
    for gap in (" ", "\n"):
        docs = spark.createDataFrame([(i, text.replace(" ", gap)) for i, text in enumerate(texts)], DOCS)
        for r in licences.scan_licences(docs).collect():
            labels = set(r.labels.split(",")) - {""}
            assert labels == {*expected[r.doc_id], *r.base_labels.split(",")} - {""}
            assert r.score == (1.0 if r.n_base else max(expected[r.doc_id].values(), default=0.0))
