"""Deterministic deduplication by key.

Rows are selected with ``max(struct(...))`` rather than a ranking window. Partial aggregation
reduces each key to one row per task before the shuffle, so heavily duplicated keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: str, stamp: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row by ``stamp`` per non-null key, also grouping by any ``within`` columns.

    Ties go to the greatest values in the remaining columns, left to right, with nulls lowest.
    """
    group_columns = [key, *within]
    return _get_max_row_per_group(
        rows,
        group_columns,
        [f"`{stamp}`", *_quote_columns_except(rows, *group_columns, stamp)],
    )


def earliest_per_key(rows: DataFrame, key: str, stamp: str) -> DataFrame:
    """Return the earliest row per non-null key, breaking ties as in ``latest_per_key``."""
    sort_exprs = [
        f"-unix_micros(`{stamp}`)",
        *_quote_columns_except(rows, key, stamp),
        f"`{stamp}`",
    ]
    return _get_max_row_per_group(rows, [key], sort_exprs)


def _quote_columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [f"`{column}`" for column in rows.columns if column not in excluded]


def _get_max_row_per_group(
    rows: DataFrame, group_columns: list[str], sort_exprs: list[str]
) -> DataFrame:
    max_rows = (
        rows.filter(f"`{group_columns[0]}` IS NOT NULL")
        .groupBy(*group_columns)
        .agg(F.expr(f"max(struct({', '.join(sort_exprs)})) AS _winner"))
    )
    return max_rows.selectExpr(
        *(
            f"`{column}`" if column in group_columns else f"_winner.`{column}`"
            for column in rows.columns
        )
    )
