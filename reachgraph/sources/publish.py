"""Writing the stored log back out in order: topic records and fixed-size chunks.

A record's value is one JSON object holding the row's non-null columns, so
decoding it gives the row back. Order is carried by a position computed in
parallel (see ``operators.ordering``), never by a single writer task.

    python -m reachgraph.sources.publish <data_dir> <sink_dir> <key>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.ordering import with_positions
from reachgraph.schema import EVENT_COLUMNS
from reachgraph.session import build_session
from reachgraph.sources.tables import read_event_log


def event_json(columns=EVENT_COLUMNS) -> F.Column:
    """The row's non-null columns as one JSON object (nulls are left out)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def event_records(log: DataFrame, key: str = "events") -> DataFrame:
    """position, seq, key, value: one record per distinct seq, numbered from 1."""
    numbered = with_positions(log, [F.col("seq")], start=1, unique=["seq"])
    return numbered.select("position", "seq", F.lit(key).alias("key"), event_json().alias("value"))


def publish_records(records: DataFrame, sink_path: str, partitions: int | None = None,
                    compression: str | None = None) -> None:
    """Writes records as JSON files of one topic partition, in ascending seq.

    Range partitioning on seq makes file name order equal seq order, and
    each file is sorted, so a reader that takes the files in name order sees
    arrival order, while the write itself runs in parallel. Spark unpacks
    files written with a ``compression`` by their name.
    """
    out = records.select("seq", "key", "value")
    if partitions:
        out = out.repartitionByRange(partitions, "seq")
    else:
        out = out.repartitionByRange("seq")
    (out.sortWithinPartitions("seq").withColumn("partition", F.lit(0))
     .write.mode("overwrite").partitionBy("partition").json(sink_path, compression=compression))


def event_chunks(log: DataFrame, size: int = 10000, codes: list[str] | None = None) -> DataFrame:
    """chunk, position, seq, line: ordered chunks of ``size`` events, numbered from 0."""
    rows = log if codes is None else log.filter(F.col("code").isin(*codes))
    numbered = with_positions(rows, [F.col("seq")], start=0, unique=["seq"])
    return numbered.select(F.floor(F.col("position") / F.lit(size)).cast("long").alias("chunk"),
                           "position", "seq", event_json().alias("line"))


def write_chunks(chunks: DataFrame, path: str, digits: int = 12, compression: str | None = None) -> None:
    """Writes one folder per chunk, named by its zero-padded number, lines in ascending seq."""
    named = chunks.withColumn("chunk", F.format_string(f"%0{digits}d", F.col("chunk")))
    (named.repartitionByRange("position").sortWithinPartitions("chunk", "position")
     .select("chunk", F.col("line").alias("value"))
     .write.mode("overwrite").partitionBy("chunk").text(path, compression=compression))


def main(argv: list[str]) -> None:
    if len(argv) != 4:
        raise SystemExit("usage: python -m reachgraph.sources.publish <data_dir> <sink_dir> <key>")
    spark = build_session("publish_events")
    publish_records(event_records(read_event_log(spark, argv[1]), argv[3]), argv[2])
    spark.stop()


if __name__ == "__main__":
    main(sys.argv)
