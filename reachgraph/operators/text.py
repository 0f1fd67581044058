"""Counting identical lines and words of event files.

Words split on every single space, exactly: doubled, leading and trailing
spaces give empty tokens, and other white space stays inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_counts(lines: DataFrame, directory: str = "") -> DataFrame:
    """line, n over lines whose path lies under ``directory`` ('' for all)."""
    if directory:
        lines = lines.filter(F.col("path").startswith(directory + "/"))
    return lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(F.split(F.col("value"), " ", -1)).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """rank, word, n for the k most frequent words; ties by word."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = word_counts(lines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "n")


# Expected-result SQL (DuckDB dialect) for the text counts.
LINE_COUNTS_SQL = "SELECT value AS line, count(*) AS n FROM chunk_lines GROUP BY value"

WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chunk_lines)
GROUP BY word
"""
