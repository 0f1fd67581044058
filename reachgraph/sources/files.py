"""Event chunk files: JSON lines named ``<prefix><digits>.dat``.

Files are read as lines with their path and line number. A file belongs to
a kind of chunk when its base name is the prefix, then only digits, then
``.dat``; a whole-tweets file such as ``tweets.dat`` never matches ``t``,
so tweets are not read twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgraph.functions.decode import event_columns, is_object, parse_variant
from reachgraph.schema import EVENT_COLUMNS
from reachgraph.session import stored

MARK = "\ufeff"  # the byte-order mark with which some editors begin a file


@dataclass
class IngestResult:
    """Accepted events, quarantined lines, and the read/skipped/rejected counts."""
    events: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def base_name_matches(prefix: str) -> F.Column:
    base = F.element_at(F.split(F.col("path"), "/"), -1)
    return base.rlike("^" + re.escape(prefix) + "[0-9]+\\.dat$")


def clean_line(value: F.Column) -> F.Column:
    """Drops one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(value, "^\\x{FEFF}", ""), "\\r$", "")


def ingest_event_lines(lines: DataFrame, prefix: str = "x") -> IngestResult:
    """Typed events from the lines of matching files, bad lines quarantined."""
    picked = lines.filter(base_name_matches(prefix))
    text = clean_line(F.col("value"))
    blank = text.rlike("^\\s*$")
    v = parse_variant(text)
    parsed = (picked.withColumn("_blank", blank).withColumn("_v", v)
              .withColumn("_ok", ~F.col("_blank") & is_object(F.col("_v"))))
    events = (parsed.filter("_ok")
              .select("path", "line_no", *event_columns(F.col("_v"), F.lit(True))))
    quarantine = (parsed.filter(~F.col("_blank") & ~F.col("_ok"))
                  .select("path", "line_no", F.col("value").alias("raw"),
                          F.lit("not_a_json_object").alias("reason")))
    counts = parsed.agg(F.count(F.lit(1)).alias("read"),
                        F.count(F.when(F.col("_blank"), 1)).alias("skipped"),
                        F.count(F.when(~F.col("_blank") & ~F.col("_ok"), 1)).alias("rejected"))
    return IngestResult(events.select("path", "line_no", *EVENT_COLUMNS), quarantine, counts)


def store_ingest(found: IngestResult, path: str) -> DataFrame:
    """Writes ``events``, ``quarantine`` and ``counts`` under ``path``; returns the stored events."""
    found.events.write.parquet(f"{path}/events")
    found.quarantine.write.parquet(f"{path}/quarantine")
    found.counts.write.json(f"{path}/counts")
    return found.events.sparkSession.read.schema(found.events.schema).parquet(f"{path}/events")


def read_file_lines(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """path, line_no, value for every line of the files under ``folder`` whose names match a glob.

    Lines end with a newline and keep everything else, a carriage return or a
    byte-order mark too; ``path`` is relative to ``folder`` and ``line_no`` counts
    from 1. Large files are read in blocks by many tasks. Rows of a block arrive in
    order, so a line's number is its place in the block plus the lines of the
    blocks before it. Lines are stored once, as blocks must not move in between.
    """
    read = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", names).text(folder)
            .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
                    F.col("_metadata.file_block_start").alias("_block"), "value", F.monotonically_increasing_id().alias("_place")))
    lines = stored(read, "file-lines")
    blocks = lines.groupBy("_file", "_size", "_block").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
    file, earlier = Window.partitionBy("_file"), Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Spark drops a byte-order mark at the start of a file. It shows as three bytes that no
    # line accounts for, or two if the last line has no newline.
    blocks = (blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
              .withColumn("_marked", (F.col("_size") - F.sum("_bytes").over(file)).isin(2, 3)).drop("_size", "_lines", "_bytes"))
    line_no = F.col("_place") - F.col("_first") + F.col("_before") + 1
    name, root = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))), urlsplit(folder).path.rstrip("/") + "/"
    return (lines.join(blocks, ["_file", "_block"]).withColumn("line_no", line_no)
            .select(F.substr(name, F.locate(root, name) + len(root)).alias("path"), "line_no",
                    F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit(MARK), "value")).otherwise(F.col("value")).alias("value")))


def first_of_each_event(events: DataFrame) -> DataFrame:
    """The events of files as a log: one row per seq, the first by path and line; rows without seq are left out."""
    row = F.min_by(F.struct(*EVENT_COLUMNS), F.struct("path", "line_no"))
    return events.filter("seq is not null").groupBy(F.col("seq").alias("_seq")).agg(row.alias("event")).select("event.*")
