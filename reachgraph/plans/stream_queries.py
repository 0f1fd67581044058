"""Streaming jobs run over the stored tables of a data folder.

Each job reads its table as a stream (``availableNow``), keeps its state and
checkpoint in a fresh folder under the work root, runs to the end of the
input and returns the committed result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.schema import LINE_SCHEMA, RECORD_SCHEMA
from reachgraph.session import scratch_path
from reachgraph.sources.tables import stream_table
from reachgraph.streaming import counters, graph_stream


def _graph_run(spark: SparkSession, data_dir: str) -> graph_stream.GraphStream:
    root = scratch_path(spark, "graph_stream")
    return graph_stream.run_graph_stream(spark, _records(spark, data_dir), root + "/state", root + "/checkpoint")


def graph_maintenance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_run(spark, data_dir).views()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_run(spark, data_dir).quarantine()


def stream_reach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_run(spark, data_dir).totals_now()


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "event_records", RECORD_SCHEMA)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "chunk_lines", LINE_SCHEMA)


def _run_batches(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "event_counts_stream")
    handler = counters.EventCounter(spark, root + "/state")
    _run_batches(_records(spark, data_dir), handler, root + "/checkpoint")
    return handler.counts()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "word_stream")
    handler = counters.BatchWordCounter(spark, root + "/state")
    _run_batches(_lines(spark, data_dir).select("value"), handler, root + "/checkpoint")
    return handler.counts()


def line_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "line_stream")
    handler = counters.LineCountSink(spark, root + "/state")
    counted = counters.line_count_stream(_lines(spark, data_dir).select("value"))
    _run_batches(counted, handler, root + "/checkpoint", mode="complete")
    return handler.counts()


def stream_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the graph stream, then daily reach over its message views as a stream."""
    graph = _graph_run(spark, data_dir)
    schema = "msg string, viewer_id bigint, ts bigint, seq bigint"
    views = spark.readStream.schema(schema).parquet(graph.message_views_dir())
    root = scratch_path(spark, "daily_reach_stream")
    query = (counters.first_daily_views(views).writeStream.outputMode("append")
             .format("parquet").option("path", root + "/out")
             .option("checkpointLocation", root + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return counters.daily_reach(spark.read.parquet(root + "/out"))
