"""Expressions for date keys and date differences."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. A naive datetime is treated as UTC, not local time."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def date_key(date_expr: str) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer, the join key for the date dimension."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def month_label(date_expr: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"date_format({date_expr}, 'yyyy-MM')")


def days_before(as_of: datetime, date_expr: str) -> Column:
    """Return the calendar days from ``date_expr`` to ``as_of``; negative for later dates."""
    return F.datediff(instant(as_of), F.expr(date_expr))
