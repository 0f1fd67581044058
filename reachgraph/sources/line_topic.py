"""Sends the lines of event files to a topic, file by file, so that consumers get the log as it was written.

    python -m reachgraph.sources.line_topic <files_dir> <sink_dir> [topic] [key]

Nothing is checked or repaired on the way: blank, cut-off and repeated lines are
records too. All records belong to one topic partition. They are written in
parallel, as files whose names follow the order of the records, in the form in
which a topic hands them out (see ``records.from_topic``).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.ordering import with_positions
from reachgraph.session import build_session
from reachgraph.sources.files import read_file_lines

LOG_FILES = "x*.dat"
TOPIC, KEY = "graph1", "events"


def line_records(lines: DataFrame, topic: str = TOPIC, key: str = KEY) -> DataFrame:
    """position, path, line_no, topic, key, value: the lines of log files, numbered from 1 by path and line."""
    picked = lines.filter(F.element_at(F.split("path", "/"), -1).rlike(r"^x.*\.dat$")).select("path", "line_no", "value")
    return (with_positions(picked, [F.col("path"), F.col("line_no")])
            .select("position", "path", "line_no", F.lit(topic).alias("topic"), F.lit(key).alias("key"), "value"))


def write_topic(records: DataFrame, sink: str) -> None:
    """Appends ``records`` to the files under ``sink`` in order of their position."""
    (records.repartitionByRange("position").sortWithinPartitions("position")
     .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", F.lit(0).alias("partition"),
             (F.col("position") - 1).alias("offset"), F.current_timestamp().alias("timestamp"))
     .write.parquet(sink))


def main(argv: list[str]) -> None:
    if not 3 <= len(argv) <= 5:
        raise SystemExit("usage: python -m reachgraph.sources.line_topic <files_dir> <sink_dir> [topic] [key]")
    spark = build_session("replay_event_files")
    write_topic(line_records(read_file_lines(spark, argv[1], LOG_FILES), *argv[3:]), argv[2])
    spark.stop()


if __name__ == "__main__":
    main(sys.argv)
