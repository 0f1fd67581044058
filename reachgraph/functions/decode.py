"""Decoding one JSON event from text with the fixed event schema.

A field counts only when its JSON type is right: integers for ids, seq and
ts, strings for code, name and msg. Anything else reads as absent, so a
number sent as a string never sneaks in through a cast. Parsing goes
through Spark's VARIANT type, which keeps the JSON type of every value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachgraph.schema import EVENT_FIELDS, INTEGER_FIELDS

_END = "end of the event text"


def parse_variant(text: Column) -> Column:
    """JSON text as a VARIANT; null unless the whole text is one JSON value in UTF-8.

    The parser stops after the first value. Between a bracket and an end mark the
    text has to be exactly the first of two elements, so two events glued together,
    or anything else after an event, is refused instead of being dropped.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    ends = F.try_variant_get(whole, "$[1]", "string") == _END
    return F.when(F.is_valid_utf8(text) & ends, F.variant_get(whole, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object (null-safe: False)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def typed_field(variant: Column, name: str) -> Column:
    """One event field, null unless its JSON type matches the schema."""
    value = F.variant_get(variant, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    if name in INTEGER_FIELDS:
        ok = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        return F.when(ok, F.try_variant_get(variant, f"$.{name}", "bigint"))
    return F.when(kind == "STRING", F.try_variant_get(variant, f"$.{name}", "string"))


def event_columns(variant: Column, well_formed: Column) -> list[Column]:
    """The ten event fields as typed columns, all null when not well formed."""
    return [F.when(well_formed, typed_field(variant, name)).cast(dtype).alias(name)
            for name, dtype in EVENT_FIELDS]
