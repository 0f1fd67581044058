"""Per-batch tables that make foreachBatch sinks exactly-once.

Each micro-batch writes its rows under ``<root>/<table>/batch_id=<N>`` with
overwrite, then records itself in ``<root>/commits``. State for batch N is
read only from the last committed batch before N, so a retried batch reads
the same input, rewrites the same folders, and never adds rows twice. A
restart from the streaming checkpoint replays an unfinished batch the same
way. Readers see only committed batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                              T.StructField("high_seq", T.LongType())])


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def commits(self) -> DataFrame:
        if not self._exists(self.path("commits")):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("commits"))

    def last_commit_before(self, batch_id: int):
        """(batch_id, high_seq) of the last committed batch before ``batch_id``, or None."""
        row = (self.commits().filter(F.col("batch_id") < batch_id)
               .orderBy(F.col("batch_id").desc()).limit(1).collect())
        return (row[0]["batch_id"], row[0]["high_seq"]) if row else None

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))

    def read_batch(self, table: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        """The rows one batch wrote, or an empty table."""
        if batch_id is None or not self._exists(self.path(table, batch_id)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, batch_id))

    def read_upto(self, table: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        """Rows of every committed batch up to and including ``batch_id``."""
        if batch_id is None or not self._exists(self.path(table)):
            return self.spark.createDataFrame([], schema)
        done = self.commits().filter(F.col("batch_id") <= batch_id).select("batch_id")
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = self.spark.read.schema(with_batch).parquet(
            self.path(table))
        return rows.join(F.broadcast(done), "batch_id", "left_semi").drop("batch_id")

    def read_committed_batches(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of every committed batch with their batch_id."""
        if not self._exists(self.path(table)):
            return self.spark.createDataFrame(
                [], T.StructType([T.StructField("batch_id", T.LongType())] + list(schema.fields)))
        done = self.commits().select("batch_id")
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = self.spark.read.schema(with_batch).parquet(self.path(table))
        return rows.join(F.broadcast(done), "batch_id", "left_semi")

    def read_committed(self, table: str, schema: T.StructType) -> DataFrame:
        last = self.commits().agg(F.max("batch_id")).first()[0]
        return self.read_upto(table, last, schema)

    def commit(self, batch_id: int, high_seq) -> None:
        self.write("commits", batch_id,
                   self.spark.createDataFrame([(batch_id, high_seq)], COMMIT_SCHEMA)
                   .drop("batch_id"))
