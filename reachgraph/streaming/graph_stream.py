"""Maintaining the graph from the event topic, one micro-batch at a time.

Each micro-batch is decoded with the fixed event schema, refused records go
to a quarantine with one reason, and the accepted events are applied with
the same set-based rules as the batch rebuild. Between batches the open
state is kept as tables: the live users and the follows in force, beside those
that ended in the last batch, and the tweet registry. For a new batch the open
state is turned back into the events that
created it (an add at each life's start, a follow at each interval's start)
and replayed together with the batch, so batch and stream share one logic.

Records are late when their seq is not greater than that of every earlier
accepted record (by offset); this covers redeliveries. The greatest applied seq
is committed with each batch, so lateness carries across batches.

    python -m reachgraph.streaming.graph_stream <source_dir> <state_dir> <checkpoint>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgraph.operators.events import route_column
from reachgraph.operators.graph import EventGraph
from reachgraph.operators.ordering import with_prior_max
from reachgraph.session import build_session
from reachgraph.schema import EVENT_COLUMNS, EVENT_SCHEMA, FOLLOW, RECORD_SCHEMA, USER, VIEW_SCHEMA
from reachgraph.sources.records import decode_payloads
from reachgraph.streaming.ledger import BatchLedger

LIFE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                            T.StructField("name", T.StringType()),
                            T.StructField("valid_from", T.LongType()),
                            T.StructField("valid_to", T.LongType())])
EDGE_SCHEMA = T.StructType([T.StructField("follower_id", T.LongType()),
                            T.StructField("followed_id", T.LongType()),
                            T.StructField("valid_from", T.LongType()),
                            T.StructField("valid_to", T.LongType())])
REGISTRY_SCHEMA = T.StructType([T.StructField("tweet_id", T.LongType()),
                                T.StructField("msg", T.StringType()),
                                T.StructField("ts", T.LongType()),
                                T.StructField("user_id", T.LongType()),
                                T.StructField("first_seq", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("record_offset", T.LongType()),
                                  T.StructField("reason", T.StringType()),
                                  T.StructField("payload", T.BinaryType())])
TOTALS_SCHEMA = T.StructType([T.StructField("msg", T.StringType()),
                              T.StructField("reach", T.LongType()),
                              T.StructField("impressions", T.LongType())])
MESSAGE_VIEW_SCHEMA = T.StructType([T.StructField("msg", T.StringType()),
                                    T.StructField("viewer_id", T.LongType()),
                                    T.StructField("ts", T.LongType()),
                                    T.StructField("seq", T.LongType())])
PAIR_SCHEMA = T.StructType([T.StructField("msg", T.StringType()),
                            T.StructField("viewer_id", T.LongType())])


def classify_records(records: DataFrame, high_seq) -> DataFrame:
    """Decoded records with ``reason`` (null when accepted), in the order of checks:
    malformed, no_seq, late, unknown_code, missing_field."""
    dec = decode_payloads(records, keep=["payload"])
    _, why = route_column()
    # Refused records have no seq that applies, so they can stay among the others.
    dec = with_prior_max(dec.withColumn("_applies", F.when(why.isNull(), F.col("seq"))),
                         "record_offset", "_applies", "_prior").drop("_applies")
    bar = F.greatest(F.col("_prior"), F.lit(high_seq).cast("long"))
    reason = (F.when(~F.col("well_formed"), F.lit("malformed"))
              .when(F.col("seq").isNull(), F.lit("no_seq"))
              .when(bar.isNotNull() & (F.col("seq") <= bar), F.lit("late"))
              .otherwise(why))
    return dec.withColumn("reason", reason).drop("_prior")


class GraphStream:
    """foreachBatch handler that keeps graph state and appends views exactly once."""

    def __init__(self, spark: SparkSession, state_dir: str, totals: bool = True):
        self.spark = spark
        self.ledger = BatchLedger(spark, state_dir)
        self.totals = totals

    # -- state as events ---------------------------------------------------
    def _state_events(self, prev: int | None) -> DataFrame:
        lives = self.ledger.read_batch("lives", prev, LIFE_SCHEMA).filter(F.col("valid_to").isNull())
        edges = self.ledger.read_batch("edges", prev, EDGE_SCHEMA).filter(F.col("valid_to").isNull())
        users = lives.select(F.col("valid_from").alias("seq"), F.lit(USER).alias("code"),
                             F.col("user_id").alias("id"), "name")
        follows = edges.select(F.col("valid_from").alias("seq"), F.lit(FOLLOW).alias("code"),
                               "follower_id", "followed_id")
        empty = self.spark.createDataFrame([], EVENT_SCHEMA)
        return empty.unionByName(users, allowMissingColumns=True).unionByName(
            follows, allowMissingColumns=True)

    def process(self, records: DataFrame, batch_id: int) -> None:
        last = self.ledger.last_commit_before(batch_id)
        prev, high = (last if last else (None, None))
        classified = classify_records(records, high).persist()
        try:
            self._apply(classified, batch_id, prev, high)
        finally:
            classified.unpersist()

    def _apply(self, classified: DataFrame, batch_id: int, prev, high) -> None:
        ledger = self.ledger
        ledger.write("quarantine", batch_id, classified.filter(F.col("reason").isNotNull())
                     .select("record_offset", "reason", "payload"))
        accepted = classified.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        g = EventGraph(self._state_events(prev).unionByName(accepted))
        # Follows need the lives, and views need both, so each is made once and stored first.
        g.keep("lives", ledger.path("lives", batch_id), "overwrite")
        g.keep("intervals", ledger.path("edges", batch_id), "overwrite")
        ledger.write("views", batch_id, g.view_log)
        known = ledger.read_upto("registry", prev, REGISTRY_SCHEMA)
        fresh = g.registry.join(known.select("tweet_id"), "tweet_id", "left_anti")
        ledger.write("registry", batch_id, fresh.select(*REGISTRY_SCHEMA.fieldNames()))
        if self.totals:
            self._update_totals(batch_id, prev)
        seen = accepted.agg(F.max("seq")).first()[0]
        known_seqs = [x for x in (high, seen) if x is not None]
        ledger.commit(batch_id, max(known_seqs) if known_seqs else None)

    def _update_totals(self, batch_id: int, prev) -> None:
        """Per-message reach and impressions, updated from this batch's new views."""
        ledger = self.ledger
        registry = ledger.read_upto("registry", prev, REGISTRY_SCHEMA).unionByName(
            ledger.read_batch("registry", batch_id, REGISTRY_SCHEMA))
        views = ledger.read_batch("views", batch_id, VIEW_SCHEMA)
        named = views.join(registry.select("tweet_id", "msg"), "tweet_id")
        ledger.write("message_views", batch_id, named.select("msg", "viewer_id", "ts", "seq"))
        named = ledger.read_batch("message_views", batch_id, MESSAGE_VIEW_SCHEMA)
        old_pairs = ledger.read_upto("pairs", prev, PAIR_SCHEMA)
        ledger.write("pairs", batch_id, named.select("msg", "viewer_id").distinct()
                     .join(old_pairs, ["msg", "viewer_id"], "left_anti"))
        new_pairs = ledger.read_batch("pairs", batch_id, PAIR_SCHEMA)
        # A message's totals grow by one for each new viewer and each view; unseen ones have zeros.
        each = lambda rows, reach, impressions: rows.select(
            "msg", F.lit(reach).cast("long").alias("reach"), F.lit(impressions).cast("long").alias("impressions"))
        totals = (ledger.read_batch("totals", prev, TOTALS_SCHEMA).unionByName(each(registry, 0, 0))
                  .unionByName(each(new_pairs, 1, 0)).unionByName(each(named, 0, 1))
                  .groupBy("msg").agg(F.sum("reach").alias("reach"), F.sum("impressions").alias("impressions")))
        ledger.write("totals", batch_id, totals)

    # -- results -----------------------------------------------------------------
    def views(self) -> DataFrame:
        return self.ledger.read_committed("views", VIEW_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.ledger.read_committed("quarantine", QUARANTINE_SCHEMA)

    def message_views_dir(self) -> str:
        return self.ledger.path("message_views")

    def totals_now(self) -> DataFrame:
        last = self.ledger.commits().agg(F.max("batch_id")).first()[0]
        return self.ledger.read_batch("totals", last, TOTALS_SCHEMA)


def record_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files, read as a stream in file order."""
    reader = (spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_graph_stream(spark: SparkSession, records: DataFrame, state_dir: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> GraphStream:
    """Starts the maintenance stream; with available_now it runs to the end of the input."""
    handler = GraphStream(spark, state_dir)
    writer = (records.writeStream.foreachBatch(handler.process)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 second"))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return handler


def batch_views(records: DataFrame) -> DataFrame:
    """The views the stream must end with, computed in one batch over all records."""
    accepted = classify_records(records, None).filter(F.col("reason").isNull())
    return EventGraph(accepted.select(*EVENT_COLUMNS)).view_log


def main(argv: list[str]) -> None:
    if len(argv) != 4:
        raise SystemExit("usage: python -m reachgraph.streaming.graph_stream <source_dir> <state_dir> <checkpoint>")
    spark = build_session("graph_stream")
    run_graph_stream(spark, record_stream(spark, argv[1]), argv[2], argv[3], available_now=False)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main(sys.argv)
