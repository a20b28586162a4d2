"""Numeric and time expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite: false for infinities and NaN (which Spark sorts above them), null for null."""
    return F.abs(value) < float("inf")


def round_half_up(value: Column, decimals: int) -> Column:
    """Round `value` to `decimals` places, half away from zero, so that summation order cannot affect tie-breaking.

    Spark's built-in `round` allocates a BigDecimal per row, which costs more than computing a similarity. It is used
    only as a fallback where floating-point rounding could differ from it: near-midpoint and very large values.
    """
    scale = 10.0**decimals
    scaled = value * scale
    use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    return F.when(use_fast_path, F.rint(scaled) / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def period_index(timestamp_col: str, period_us: int) -> Column:
    """Return the epoch-based index of the fixed-length period containing the timestamp, regardless of session time zone."""
    return F.expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {period_us})) div {period_us}"
    )
