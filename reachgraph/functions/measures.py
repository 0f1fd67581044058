"""Small arithmetic and time expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symmetric_error(summed: Column, exact: Column) -> Column:
    """2 |a - b| / (a + b), and 0.0 when both are 0.

    The error is symmetric rather than relative to the exact value, so a
    message nobody saw compares as equal instead of dividing by zero.
    """
    ratio = F.try_divide(F.abs(summed - exact) * 2.0, (summed + exact).cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since 1970-01-01 UTC as a TIMESTAMP."""
    return F.timestamp_micros(micros)


def period_start(grain: str, micros: Column) -> Column:
    """Start of the UTC hour, day or month holding a microsecond time."""
    return F.date_trunc(grain, micros_to_timestamp(micros))


def floor_midpoint(lo: Column, hi: Column) -> Column:
    """lo + floor((hi - lo) / 2) without overflow or rounding toward zero."""
    return lo + F.shiftright(hi - lo, 1)
