r"""Conversations as one training text each, checked by reading them back.

The template writes a turn as ``<s>role``, a new line, the text and ``</s>``.
Tokenizers give ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]`` a meaning of their
own, so none of them may come from a text. The grammar has one reading: texts
end at ``</s>``, and a backslash after the bracket of a control string is taken
off, ``<\s>`` reads ``<s>``.

Each turn is first rendered as it is and read back. Where the reading differs
from the source, the conflicting strings get one more backslash; every text
then reads back as it was, including texts that hold such backslashes already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"[<\[]/?(?:s>|INST\])"
SLASHED = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ONE_SLASH = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(SLASHED), F.lit(r"$1$2\\$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ONE_SLASH), F.lit("$1$2$3"))


def render(role: Column, content: Column) -> Column:
    return F.concat(F.lit("<s>"), role, F.lit("\n"), content, F.lit("</s>"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text).

    A text with a control string inside is against the grammar and reads null.
    """
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        content = F.substring(piece, F.char_length(role) + 2, F.char_length(piece))
        return F.struct(F.url_decode(F.substring(role, F.lit(4), F.char_length(role))).alias("role"),
                        F.when(~content.rlike(CONTROL), unescape(content)).alias("text"))
    return F.transform(F.filter(F.split(formatted, "</s>"), lambda piece: piece != ""), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows stand by turn,
    tied turns by role and text, null first; repeated rows are turns like others. Null
    roles and texts are empty, null ids are one conversation. A span gives the
    start (from 0) and length, in code points of ``formatted``, of an assistant's
    text: the part that is trained on. Further columns play no part.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    role = F.url_encode("role")
    read = parse(render(role, F.col("text")))
    intact = F.coalesce((F.size(read) == 1) & (F.get(read, F.lit(0))["text"] == F.col("text")), F.lit(False))
    pieces = (turns.withColumn("content", F.when(intact, F.col("text")).otherwise(escape(F.col("text"))))
              .withColumn("piece", render(role, F.col("content"))))
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("start", F.coalesce(F.sum(F.char_length("piece")).over(earlier), F.lit(0)))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", "piece", (F.col("role") == "assistant").alias("trained"),
        (F.char_length("piece") - F.char_length("content") - 4).alias("lead"),
        F.char_length("content").alias("length")))).alias("pieces"))
    trained = F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: F.struct(
        (p["start"] + p["lead"]).alias("start"), p["length"].alias("length")))
    return whole.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), trained.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of ``formatted`` recovers: ``turns``, and ``loss_text``, the trained text."""
    spans = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    return formatted.withColumns({"turns": parse(F.col("formatted")), "loss_text": F.array_join(spans, "")})


def round_trip_report(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation as read back from its formatted text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
