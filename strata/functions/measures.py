"""Ratios and aggregates with explicit handling of nulls and zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str, otherwise: float | None = None) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, else ``otherwise``."""
    fallback = "NULL" if otherwise is None else f"double({otherwise})"
    return F.expr(
        f"if(({denominator}) > 0, ({numerator}) / ({denominator}), {fallback})"
    )


def rounded_mean(total: str, count: str, scale: int) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if the count is 0.

    Floating-point sums depend on summation order. Rounding to 10 decimal places first removes that
    noise, so a mean on a rounding boundary gives the same result regardless of partitioning.
    """
    return F.expr(f"round(round(try_divide({total}, {count}), 10), {scale})")


def count_where(condition: str) -> Column:
    """Count the rows where ``condition`` is true."""
    return F.expr(f"count_if({condition})")


def sum_where(value: str, condition: str) -> Column:
    """Sum ``value`` over the rows where ``condition`` is true; null if there are no values."""
    return F.expr(f"sum({value}) FILTER (WHERE {condition})")


def sum_or_zero(value: str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({value}), 0)")
