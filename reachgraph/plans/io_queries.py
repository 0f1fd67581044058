"""Jobs over topic records, event files and text. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachgraph.operators import text
from reachgraph.sources import files, line_topic, publish, records
from reachgraph.sources.tables import read_chunk_lines, read_event_log, read_event_records
from reachgraph.session import scratch_path


def decode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_event_records(read_event_records(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.redelivered_records(read_event_records(spark, data_dir))


def event_file_ingest(spark: SparkSession, data_dir: str, prefix: str = "x") -> DataFrame:
    """Events of one kind of file; rejected lines and the line counts are stored beside them."""
    found = files.ingest_event_lines(read_chunk_lines(spark, data_dir), prefix)
    return files.store_ingest(found, scratch_path(spark, "ingest"))


def event_publish(spark: SparkSession, data_dir: str, key: str = "events") -> DataFrame:
    """The log as topic records in order, written to the work folder and returned."""
    records = publish.event_records(read_event_log(spark, data_dir), key)
    publish.publish_records(records, scratch_path(spark, "topic"), compression="gzip")
    return records


def replay_event_files(spark: SparkSession, data_dir: str, topic: str = line_topic.TOPIC, key: str = line_topic.KEY) -> DataFrame:
    """Every line of the log's files as a topic record in file order, written to the work folder and returned."""
    sent = line_topic.line_records(read_chunk_lines(spark, data_dir), topic, key)
    line_topic.write_topic(sent, scratch_path(spark, "line-topic"))
    return sent


def event_chunk_export(spark: SparkSession, data_dir: str, size: int = 10000,
                       codes: list[str] | None = None) -> DataFrame:
    """The log in chunks of ``size`` events, one folder each in the work folder, and as rows."""
    chunks = publish.event_chunks(read_event_log(spark, data_dir), size, codes)
    publish.write_chunks(chunks, scratch_path(spark, "chunks"), compression="gzip")
    return chunks


def line_counts(spark: SparkSession, data_dir: str, directory: str = "") -> DataFrame:
    return text.line_counts(read_chunk_lines(spark, data_dir), directory)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts(read_chunk_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return text.top_words(read_chunk_lines(spark, data_dir), k)
