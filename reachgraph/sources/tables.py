"""Readers for the stored tables of a data folder.

Each reader selects only the columns it declares, so the Parquet scan prunes
everything else and filters placed after it are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reachgraph.schema import EVENT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files.

    The name is given as a pattern that fits itself alone, since Spark refuses to
    stream a single file by its plain path.
    """
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"[{name[0]}]{name[1:]}"))


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log: one row per event, copies possible."""
    return read_table(spark, data_dir, "event_log").select(*EVENT_COLUMNS)


def read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_records")


def read_chunk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_lines").select("path", "line_no", "value")


def read_report_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_frames").select(
        "frame_id", "label", "kind", "start_ts", "end_ts")


def read_audience_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audience_requests").select(
        "request_id", "user_id", "as_of_seq")
