"""Licence notices: exact phrases, and an exact set-similarity join with templates.

A template is found where a stretch of text, at most ``SLACK`` words longer than
the template, holds at least ``CONTAINMENT`` of its distinct words. Line breaks
play no part, so a notice is found however it is wrapped, and words scattered
over a long line are none. Texts are cut into overlapping blocks, and each
stretch lies whole in one of them. The join never compares a block with all
templates. Words are ordered by how rare they are in the corpus, and a block and
a template can only reach the threshold if they share a word among the first few
of both (prefix filter), have enough words at all (length filter) and enough
words after the shared one (position filter). What passes is compared stretch by
stretch, so no match is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.llm import corpus

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.9
SLACK = 2

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual wordings of licence notices, with their labels.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under the gnu general public license", "gpl"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
)


def needed(words: list[str], containment: float) -> int:
    """How many of a template's words a block must hold."""
    return math.ceil(round(containment * len(words), 9))


def places(words: Column, phrase: str) -> Column:
    """Where ``phrase`` stands in the array ``words``: starts, from 0."""
    parts = phrase.split()
    rarest = max(parts, key=len)
    last = F.size(words) - len(parts)

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found
    return F.when((last >= 0) & F.array_contains(words, rarest),
                  F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), here)).otherwise(F.array().cast("array<int>"))


def scanned(docs: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT, slack: int = SLACK) -> DataFrame:
    """Per row of ``docs``: word count, phrase places, and blocks that could hold a template.

    A block is kept with its template words in place and all others empty, and only
    if there are enough of them for the least demanding template. As it may lack few
    words of a template, it must also have one of any few more; the longest are asked for.
    """
    sets = [sorted(set(text.split())) for text, _ in templates]
    vocabulary = sorted({w for s in sets for w in s})
    least = min(needed(s, containment) for s in sets)
    telling = F.array(*[F.lit(w) for w in sorted({
        w for s in sets for w in sorted(s, key=len, reverse=True)[:len(s) - needed(s, containment) + 1]})])
    reach = max(len(text.split()) for text, _ in templates) + slack
    found = F.array(*[F.struct(F.lit(label).alias("label"), places(F.col("_words"), phrase).alias("at"))
                      for phrase, label in PHRASES.items()])
    blocks = F.when(F.arrays_overlap(telling, "_words"), F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words"), F.lit(1)), F.lit(reach)), lambda at: F.slice("_words", at, 2 * reach)))
    return (docs.select("doc_id", F.regexp_extract_all(corpus.folded(F.col("text")), F.lit(WORD), F.lit(0)).alias("_words"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.size("_words").cast("long").alias("n_words"),
                    F.filter(found, lambda f: F.size(f["at"]) > 0).alias("found"),
                    F.filter(F.transform(F.filter(blocks, lambda words: F.arrays_overlap(telling, words)), lambda words: F.transform(
                                 words, lambda w: F.when(w.isin(vocabulary), w).otherwise(""))),
                             lambda held: F.size(F.array_distinct(held)) >= least).alias("blocks")))


def similar_blocks(blocks: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT, slack: int = SLACK) -> DataFrame:
    """``row``, ``label`` and ``share`` for every block with a stretch that holds enough of a template.

    ``blocks`` has ``row`` and ``block``, its words with all that no template has left
    empty. The templates are a fixed list, so their words, the counts of these and
    their side of the join are always small.
    """
    seen = {r["word"]: r["n"] for r in blocks.select(F.explode(F.array_distinct("block")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).collect()}
    sets = [(label, set(text.split()), len(text.split()) + slack) for text, label in templates]
    rarest_first = sorted(set().union(*(words for _, words, _ in sets)), key=lambda w: (seen.get(w, 0), w))
    listed = [(label, [w for w in rarest_first if w in words], needed(list(words), containment), span)
              for label, words, span in sets]
    least = min(need for _, _, need, _ in listed)

    prefixes = F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"), F.lit(need).alias("need"),
                 F.lit(span).alias("span"), F.lit(i).alias("i"), F.lit(words[i]).alias("word"))
        for label, words, need, span in listed for i in range(len(words) - need + 1)]))
    wanted = blocks.sparkSession.range(1).select(prefixes.alias("t")).select("t.*")
    in_order = F.array_intersect(F.array(*map(F.lit, rarest_first)), "block")
    block_words = (blocks.select("row", "block", in_order.alias("held"))
                   .select("row", "block", "held", F.posexplode("held").alias("j", "word"))
                   .filter(F.col("j") <= F.size("held") - least))
    stretches = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("span") + 1, F.lit(1)))
    shared = F.array_max(F.transform(stretches, lambda at: F.size(F.array_intersect("words", F.slice("block", at, F.col("span"))))))
    return (block_words.join(F.broadcast(wanted), "word")
            .filter(F.size("held") >= F.col("need"))
            .filter(F.least(F.size("words") - F.col("i"), F.size("held") - F.col("j")) >= F.col("need"))
            .filter(F.size(F.array_intersect("words", "held")) >= F.col("need"))
            .select("row", "label", "need", F.size("words").alias("of"), shared.alias("shared"))
            .filter("shared >= need").select("row", "label", (F.col("shared") / F.col("of")).alias("share")))


def scan_licences(docs: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT,
                  slack: int = SLACK) -> DataFrame:
    """One row per row of ``docs`` with its licence phrases, notices and labels.

    Needs ``doc_id`` and ``text``; null text is empty and has no words. ``n_base``
    counts all places of ``PHRASES``, ``first_word`` and ``last_word`` are their
    smallest and largest start. ``score`` is 1 with a phrase, else the largest
    share of a template that a stretch holds, 0 below the threshold. Repeated rows
    are judged each for itself; further columns play no part.
    """
    rows = corpus.store(scanned(docs, templates, containment, slack), "licence-scan")
    near = (similar_blocks(rows.select("row", F.explode("blocks").alias("block")), templates, containment, slack)
            .groupBy("row").agg(F.collect_set("label").alias("near"), F.max("share").alias("share")))
    starts = F.flatten("found.at")
    base = F.array_distinct("found.label")
    nothing = F.array().cast("array<string>")
    return rows.join(near, "row", "left").select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("near", nothing))), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(corpus.read(spark, data_dir, "documents"))
