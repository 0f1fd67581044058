"""The reach report made from event files alone.

    python -m reachgraph.plans.event_files_job <files_dir> <out_dir>

Files named ``x<digits>.dat`` hold the whole log and rebuild the graph; the tweets
listed in ``t<digits>.dat`` are reported. Written under ``out_dir``:

* ``messages/``: per message, reach and impressions over the whole period, reach
  within the two frames at the boundary cut, and the error of adding them (Parquet);
* ``summary/``: one row with the unweighted mean error.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgraph.operators import frames
from reachgraph.operators.graph import EventGraph
from reachgraph.session import build_session, scratch_path, stored
from reachgraph.sources.files import first_of_each_event, ingest_event_lines, read_file_lines
from reachgraph.sources.tables import read_chunk_lines


def files_report(lines: DataFrame) -> DataFrame:
    """msg, reach, impressions, reach_1, reach_2, reach_error from the lines of event files (path, line_no, value)."""
    log, listed = (EventGraph(stored(first_of_each_event(ingest_event_lines(lines, prefix).events), f"{prefix}-events")) for prefix in "xt")
    # Views come from the whole log; the list says which tweets count, their texts and times.
    tweets = listed.tweet_index.select("tweet_id", "msg_id", F.col("ts").alias("first_ts"))
    listed.views = log.views.select("viewer_id", "tweet_id").join(tweets, "tweet_id")
    report = frames.reach_error_report(listed, frames.boundary_cut(listed).select("cut"))
    return report.select("msg", "reach", "impressions", "reach_1", "reach_2", "reach_error")


def run(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes the report and its summary; returns the stored report."""
    path = os.path.join(out_dir, "messages")
    files_report(lines).write.parquet(path)
    report = lines.sparkSession.read.parquet(path)
    report.agg(F.avg("reach_error").alias("mean_reach_error")).write.json(os.path.join(out_dir, "summary"))
    return report


def event_files_reach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the stored lines of event files."""
    return run(read_chunk_lines(spark, data_dir), scratch_path(spark, "files-report"))


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit("usage: python -m reachgraph.plans.event_files_job <files_dir> <out_dir>")
    spark = build_session("event_files_reach_report")
    run(read_file_lines(spark, argv[1], "[xt]*.dat"), argv[2])
    spark.stop()


if __name__ == "__main__":
    main(sys.argv)
