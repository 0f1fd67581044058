"""Topic records: decoding payloads into typed events.

Records carry the event as UTF-8 JSON in a binary payload. Decoding uses
the fixed event schema with no inference; anything that is not one JSON
object is marked malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.functions.decode import event_columns, is_object, parse_variant
from reachgraph.schema import EVENT_COLUMNS


def from_topic(messages: DataFrame) -> DataFrame:
    """Records as a topic hands them out (key, value, topic, partition, offset, timestamp) in the columns used here."""
    return messages.select(F.col("offset").alias("record_offset"), "topic", F.col("partition").alias("partition_id"),
                           F.col("key").alias("record_key"), F.col("value").alias("payload"), F.col("timestamp").alias("append_ts"))


def decode_payloads(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """record_offset, well_formed and the ten event fields (plus ``keep`` columns)."""
    v = parse_variant(F.col("payload").cast("string"))
    parsed = records.withColumn("_v", v).withColumn("well_formed", is_object(F.col("_v")))
    return parsed.select("record_offset", *(keep or []), "well_formed",
                         *event_columns(F.col("_v"), F.col("well_formed")))


def decode_event_records(records: DataFrame) -> DataFrame:
    return decode_payloads(records).select("record_offset", "well_formed", *EVENT_COLUMNS)


def redelivered_records(records: DataFrame) -> DataFrame:
    """Records whose seq already came with a smaller offset, and whether the bytes match."""
    ok = (decode_payloads(records, keep=["payload"])
          .filter(F.col("well_formed") & F.col("seq").isNotNull())
          .select("record_offset", "seq", "payload"))
    first = ok.groupBy("seq").agg(
        F.min("record_offset").alias("first_offset"),
        F.min_by("payload", "record_offset").alias("_first_payload"))
    return (ok.join(first, "seq").filter(F.col("record_offset") > F.col("first_offset"))
            .select("record_offset", "seq", "first_offset",
                    (F.col("payload") == F.col("_first_payload")).alias("same_payload")))
