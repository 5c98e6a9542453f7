"""Globally ordered operations on datasets too large for a single task.

A window function processes each window partition in one task. These operators instead
range-partition the data, process the partitions in parallel and combine the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_reliably

RANGE_PARTITION_COLUMN = "_slice"


def with_range_partition_id(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``RANGE_PARTITION_COLUMN``.

    The boundaries are sampled at execution time. Checkpoint the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )


def running_totals(
    rows: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global running total of each non-null integer amount. ``order`` must have no ties.

    Also returns the grand totals. Only one subtotal row per partition is collected to the driver.
    """
    partitioned = checkpoint_reliably(with_range_partition_id(rows, order))
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row[RANGE_PARTITION_COLUMN]: row
        for row in partitioned.groupBy(RANGE_PARTITION_COLUMN).agg(*sums).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)
    window = (
        Window.partitionBy(RANGE_PARTITION_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_sums, grand_totals = {}, {}
    for name, amount in amounts.items():
        partition_totals = (
            subtotals[n][name] if n in subtotals else 0 for n in partition_ids
        )
        *offsets, grand_totals[name] = accumulate(partition_totals, initial=0)
        offset = F.expr(
            f"array({', '.join(f'{value}L' for value in offsets)})[{RANGE_PARTITION_COLUMN}]"
        )
        running_sums[name] = offset + F.sum(amount).over(window)
    return (
        partitioned.withColumns(running_sums).drop(RANGE_PARTITION_COLUMN),
        grand_totals,
    )
