"""Counting streams: events by kind, identical lines, words per batch, daily reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.operators import text
from reachgraph.sources.records import decode_payloads
from reachgraph.streaming.ledger import BatchLedger

SEEN_SCHEMA = T.StructType([T.StructField("seq", T.LongType())])
COUNT_SCHEMA = T.StructType([T.StructField("code", T.StringType()),
                             T.StructField("n", T.LongType())])
WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("n", T.LongType())])
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType()),
                            T.StructField("n", T.LongType())])


class EventCounter:
    """Running event counts by code; each seq counts once, at its first offset.

    The seqs already counted are kept as a per-batch table, so a redelivered
    record (same seq, later offset) is recognised in any later batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.ledger = BatchLedger(spark, state_dir)

    def process(self, records: DataFrame, batch_id: int) -> None:
        last = self.ledger.last_commit_before(batch_id)
        prev = last[0] if last else None
        dec = (decode_payloads(records).filter(F.col("well_formed") & F.col("seq").isNotNull())
               .groupBy("seq").agg(F.min_by("code", "record_offset").alias("code")))
        seen = self.ledger.read_upto("seen", prev, SEEN_SCHEMA)
        fresh = dec.join(seen, "seq", "left_anti")
        self.ledger.write("seen", batch_id, fresh.select("seq"))
        delta = fresh.groupBy("code").agg(F.count(F.lit(1)).alias("_d"))
        before = self.ledger.read_batch("counts", prev, COUNT_SCHEMA)
        merged = (before.join(delta, before["code"].eqNullSafe(delta["code"]), "full")
                  .select(F.coalesce(before["code"], delta["code"]).alias("code"),
                          (F.coalesce(before["n"], F.lit(0)) + F.coalesce(delta["_d"], F.lit(0)))
                          .alias("n")))
        self.ledger.write("counts", batch_id, merged)
        self.ledger.commit(batch_id, None)

    def counts(self) -> DataFrame:
        last = self.ledger.commits().agg(F.max("batch_id")).first()[0]
        return self.ledger.read_batch("counts", last, COUNT_SCHEMA)


class BatchWordCounter:
    """Word counts of each micro-batch alone, stored under its batch_id."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.ledger = BatchLedger(spark, state_dir)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        self.ledger.write("words", batch_id, text.word_counts(lines))
        self.ledger.commit(batch_id, None)

    def counts(self) -> DataFrame:
        return (self.ledger.read_committed_batches("words", WORD_SCHEMA)
                .select("batch_id", "word", "n"))


class LineCountSink:
    """Keeps the latest complete, sorted line-count table of a complete-mode stream."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.ledger = BatchLedger(spark, state_dir)

    def process(self, counts: DataFrame, batch_id: int) -> None:
        self.ledger.write("lines", batch_id, counts)
        self.ledger.commit(batch_id, None)

    def counts(self) -> DataFrame:
        last = self.ledger.commits().agg(F.max("batch_id")).first()[0]
        return self.ledger.read_batch("lines", last, LINE_SCHEMA).orderBy("line")


def line_count_stream(lines: DataFrame) -> DataFrame:
    """Cumulative counts of identical lines, sorted; for complete output mode."""
    return (lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy("line"))


def first_daily_views(message_views: DataFrame, lateness: str = "1 day") -> DataFrame:
    """The first view of each message by each viewer on each UTC day, as it arrives.

    Views later than the watermark are dropped, and so is the memory of days
    before it. First views come out at once, so the newest day is never missing.
    """
    day = F.date_trunc("day", F.timestamp_micros("ts"))
    return (message_views.select("msg", "viewer_id", day.alias("day")).withWatermark("day", lateness)
            .dropDuplicates(["msg", "viewer_id", "day"]))


def daily_reach(first_views: DataFrame) -> DataFrame:
    """msg, day, reach from the stored output of ``first_daily_views``."""
    return first_views.groupBy("msg", "day").agg(F.count(F.lit(1)).alias("reach"))
