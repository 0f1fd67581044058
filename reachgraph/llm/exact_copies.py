"""Exact duplicates through a streaming aggregation whose state never expires.

Arriving rows are reduced to (digest, id, locator) and appended to a feed. A
stream reads the feed and keeps, for each digest, how many rows carried it and
the identifier and locator of the row that stays. The state lives in RocksDB
on the executors' disks and in the checkpoint folder, so it is not bounded by
memory, and later arrivals meet everything seen before.

A digest seen twice is a hit, not yet a copy. For hits the whole texts are
compared: rows of one digest are grouped by their text, and where a digest
turns out to cover several texts each text becomes a group of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.llm import corpus
from reachgraph.operators.joins import DEFAULT_MIN_SHARE, spread_join
from reachgraph.session import scratch_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this each of many small stores sets several MB of disk aside.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}

PIECE_ROWS = 1000  # copies of one text that a task compares; a text with more is spread


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_at``, the file and row where each row's content stands.

    Rows that don't come straight from Parquet files have no such address;
    they are written to the work folder first.
    """
    def address(df: DataFrame) -> DataFrame:
        return df.withColumn("_at", F.concat_ws(
            "#", F.col("_metadata.file_path"), F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0")))
    if docs.inputFiles():
        try:
            return address(docs)
        except AnalysisException:  # files further down, below a join or an aggregate
            pass
    return address(corpus.store(docs, "located"))


class CopyRegistry:
    """Digests seen so far, kept by a stream under ``root``.

    ``digest`` maps the folded text column to its key; tests pass a weak one to
    provoke collisions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 digest: Callable[[Column], Column] = sha256):
        self.spark, self.digest = spark, digest
        self.root = root or scratch_path(spark, "copies")

    def absorb(self, docs: DataFrame) -> None:
        """Add rows with ``doc_id``, ``text`` and ``_at`` to the state."""
        feed = docs.select(self.digest(corpus.folded(F.col("text"))).alias("digest"),
                           F.col("doc_id").cast("long").alias("doc_id"), "_at")
        feed.write.mode("append").parquet(f"{self.root}/feed")
        before = {k: self.spark.conf.get(k, None) for k in STATE_STORE}
        for key, value in STATE_STORE.items():
            self.spark.conf.set(key, value)
        try:
            arrivals = self.spark.readStream.schema(feed.schema).parquet(f"{self.root}/feed")
            kept = arrivals.groupBy("digest").agg(
                F.max(F.struct("doc_id", "_at")).alias("keep"), F.count("*").alias("rows"))
            query = (kept.writeStream.format("noop").outputMode("update")
                     .option("checkpointLocation", f"{self.root}/state")
                     .queryName(f"copies-{uuid.uuid4().hex[:8]}").trigger(availableNow=True).start())
            query.awaitTermination()
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def groups(self) -> DataFrame:
        """One row per digest: ``digest``, ``keep`` (doc_id, _at) and ``rows``."""
        state = self.spark.read.format("statestore").load(f"{self.root}/state")
        values = state.schema["value"].dataType.names
        return state.select("key.digest", F.col("value")[values[0]].alias("keep"),
                            F.col("value")[values[1]].alias("rows"))


def crowded(groups: DataFrame) -> dict[int, list[str]]:
    """Digests with a large share of all rows, by the number of tasks to spread each over.

    At most ``1 / DEFAULT_MIN_SHARE`` digests can hold such a share.
    """
    total = groups.agg(F.sum("rows")).first()[0] or 0
    spread: dict[int, list[str]] = {}
    for digest, rows in (groups.filter((F.col("rows") >= total * DEFAULT_MIN_SHARE) & (F.col("rows") > PIECE_ROWS))
                         .select("digest", "rows").collect()):
        spread.setdefault(1 << (rows // PIECE_ROWS).bit_length(), []).append(digest)
    return spread


def _judged(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``docs`` with ``_copy_keep``, ``_copy_rows``, ``_copy_sha`` and ``_copy_kept``."""
    docs = located(docs)
    registry = CopyRegistry(docs.sparkSession, digest=digest)
    registry.absorb(docs)
    groups = corpus.store(registry.groups(), "digests")
    text = corpus.folded(F.col("text"))

    # Whole texts of the hits. The copies of a crowded text meet in several tasks, each of which passes one on.
    hits = groups.filter("rows > 1").select(F.col("digest").alias("hit"))
    texts = docs.select(digest(text).alias("digest"), text.alias("body"),
                        F.struct(F.col("doc_id").cast("long").alias("doc_id"), "_at").alias("keep"))
    texts = (spread_join(texts, "digest", hits, "hit", None, crowded(groups), "left_semi", spread_by=["keep"])
             .groupBy("digest", "body").agg(F.max("keep").alias("keep"), F.count("*").alias("rows"))
             .select("digest", sha256(F.col("body")).alias("own"), "keep", "rows"))
    texts = corpus.store(texts, "hit-texts")
    mixed = texts.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")
    keyed = docs.withColumn("_copy_digest", digest(text))
    if mixed.isEmpty():
        groups = groups.withColumn("own", F.lit(None).cast("string"))
    else:
        keyed = keyed.withColumn("_copy_full", sha256(text))
        groups = (groups.join(mixed, "digest", "left_anti")
                  .select("digest", "keep", "rows", F.lit(None).cast("string").alias("own"))
                  .unionByName(texts.join(mixed, "digest", "left_semi")))
    groups = groups.select(F.col("digest").alias("_copy_digest"), F.col("own").alias("_copy_own"),
                           F.col("keep").alias("_copy_keep"), F.col("rows").alias("_copy_rows"))
    out = keyed.join(groups, "_copy_digest")
    if "_copy_full" in out.columns:
        out = out.filter("_copy_own is null or _copy_own = _copy_full")
    sha = F.col("_copy_digest") if digest is sha256 else sha256(text)
    return out.withColumn("_copy_sha", sha).withColumn(
        "_copy_kept", F.struct(F.col("doc_id").cast("long").alias("doc_id"), "_at").eqNullSafe(F.col("_copy_keep")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of ``docs``: the row that stays of those with its text.

    Needs ``doc_id`` and ``text``; the result has ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when identical
    after folding A-Z; null is empty, so all null and empty texts are one group.
    The largest ``doc_id`` stays, of several rows with that id the one stored
    last; exactly one row of a group is ``kept``. A null ``doc_id`` is below all
    others. Further columns play no part; an empty table gives an empty result.
    """
    return _judged(docs, digest).select(
        "doc_id", F.col("_copy_keep.doc_id").alias("keep_id"), F.col("_copy_rows").alias("group_size"),
        F.col("_copy_kept").alias("kept"), F.col("_copy_sha").alias("text_sha256"))


@corpus.keeps_own
def drop_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``docs`` without all but one row of each text, with its own columns only."""
    return _judged(docs, digest).filter("_copy_kept").select(*docs.columns)


def copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and of which document."""
    return find_copies(corpus.read(spark, data_dir, "documents"))
