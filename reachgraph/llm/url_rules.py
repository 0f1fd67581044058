"""URL rules through cascades of Bloom filters.

A rule names a host and a path: it fits the host, all its subdomains and every
path that starts with the rule's. A url therefore has few possible keys, each a
host suffix followed by a path prefix of a length that some rule has.

Which keys are rules is answered without a join. A Bloom filter of the rules
says yes to all of them and, wrongly, to some other keys of the corpus. A second
filter holds those, a third the rules that the second one wrongly claims, and so
on until a level has no error. The number of levels passed then tells exactly,
for every key that occurs in the corpus, whether it is a rule. The size follows
the number of rules and grows only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.llm import bloom, corpus

#: Rules of the corpus: host and path, and what becomes of urls that fit.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
DEFAULT = "allow"
MAX_FILTER_BITS = 1 << 32  # 512 MB: more rules than that need several calls


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return corpus.folded(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys under which a rule for this url could be listed, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.array_compact(F.array(*[F.when(F.char_length(path) >= n, F.left(path, F.lit(n))) for n in lengths]))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    longest_first = F.transform(F.array_distinct(keys), lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key")))
    return F.when(host != "", F.array_sort(longest_first)["key"]).otherwise(F.array().cast("array<string>"))


def claimed_by(level: bloom.Bloom):
    """A function of a key's two hashes that asks ``level`` for it."""
    @F.pandas_udf("boolean")
    def claimed(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(level.has(first.to_numpy(dtype=np.int64), second.to_numpy(dtype=np.int64)))
    return claimed


def cascade(listed: DataFrame, universe: DataFrame) -> list[bloom.Bloom]:
    """Filters that tell ``listed`` from all other keys of ``universe``.

    Both have one distinct column ``key``. Every level has its own seed, so keys
    that one level confuses are told apart by a later one.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    held, other = inside.count(), outside.count()
    levels: list[bloom.Bloom] = []
    while held:
        # The first level leaves about as many false positives as there are rules.
        rate = 0.5 if levels else min(0.5, max(held / max(other, 1) / math.sqrt(2), 1e-9))
        bits, hashes = bloom.bits_for(held, rate)
        if bits > MAX_FILTER_BITS:
            raise ValueError(f"{held} keys need a filter of {bits} bits; the limit is {MAX_FILTER_BITS}")
        seed = len(levels)
        level = bloom.build(inside.select(*bloom.hashes_of(F.col("key"), seed)), bits, hashes)
        levels.append(level)

        claimed = claimed_by(level)(*bloom.hashes_of(F.col("key"), seed))
        wrong = corpus.store(outside.filter(claimed), f"cascade-{seed}")
        inside, outside = wrong, inside
        held, other = inside.count(), held
    return levels


def listed_in(levels: list[bloom.Bloom], hashes: np.ndarray) -> np.ndarray:
    """Whether each key is listed; ``hashes`` has a row per key and two columns per level."""
    passed = np.zeros(len(hashes), dtype=np.int64)
    alive = np.arange(len(hashes))
    for i, level in enumerate(levels):
        alive = alive[level.has(np.ascontiguousarray(hashes[alive, 2 * i]), np.ascontiguousarray(hashes[alive, 2 * i + 1]))]
        passed[alive] += 1
    return passed % 2 == 1


@corpus.keeps_own
def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``urls`` has ``url``; ``rules`` has ``key`` (host and path) and ``verdict``,
    ``allow`` or ``block``. The longest fitting rule decides; a url without one
    gets ``default`` and a null rule. A null url, or one without ``://``, has an
    empty host and path and fits no rule. Repeated rules count once, and of rules
    that contradict each other ``block`` holds. Own columns of these four names are
    replaced, all others pass through.
    """
    rules = rules.filter("key is not null").groupBy("key").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(r[0] for r in rules.select(
        F.char_length("key") - F.char_length(F.substring_index("key", "/", 1))).distinct().collect())
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    universe = corpus.store(
        urls.select("host", "path").distinct().select(F.explode(keys_of(F.col("host"), F.col("path"), lengths)).alias("key"))
        .distinct(), "url-keys")
    cascades = {v: cascade(rules.filter(F.col("verdict") == v).select("key"), universe) for v in ("allow", "block")}
    depth = max(map(len, cascades.values()))

    @F.pandas_udf("struct<at:int,verdict:string>")
    def first_rule(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for hashes in batches:
            width = 2 * depth
            counts = hashes.map(len).to_numpy(dtype=np.int64) // max(width, 1)
            owner = np.repeat(np.arange(len(hashes)), counts)
            flat = np.concatenate([*hashes, np.empty(0, np.int64)]).astype(np.int64).reshape(-1, max(width, 1))
            at, verdict = np.full(len(hashes), -1), np.full(len(hashes), None, dtype=object)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = {v: listed_in(levels, flat) for v, levels in cascades.items()}
            for k in np.flatnonzero(found["allow"] | found["block"])[::-1]:
                at[owner[k]], verdict[owner[k]] = place[k], "block" if found["block"][k] else "allow"
            yield pd.DataFrame({"at": at, "verdict": verdict})

    seeds = [h for seed in range(depth) for h in (2 * seed, 2 * seed + 1)]
    hashes = F.flatten(F.transform("_keys", lambda k: F.array(*[F.xxhash64(F.lit(s), k) for s in seeds])))
    judged = (urls.withColumn("_keys", keys_of(F.col("host"), F.col("path"), lengths))
              .withColumn("_rule", first_rule(hashes if seeds else F.array().cast("array<bigint>"))))
    return judged.withColumns({
        "rule": F.when(F.col("_rule.at") >= 0, F.get("_keys", F.col("_rule.at"))),
        "verdict": F.coalesce(F.col("_rule.verdict"), F.lit(default))}).drop("_keys", "_rule")


def listed_rules(spark: SparkSession, rules=RULES) -> DataFrame:
    """A short list of rules as a table."""
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("verdict")) for k, v in rules]))
    return spark.range(1).select(rows.alias("r")).select("r.*")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules allow or block, and by which rule."""
    pages = corpus.read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, listed_rules(spark)).drop("url")
