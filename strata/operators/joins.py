"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Nothing is broadcast without a size check, because products and customers grow with the business.
Spark broadcasts a side whose size is under its threshold and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_HASHED_ROW = 32
_NO_PARTITION_LIMIT = 2**31 - 1


def is_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan materialized rows and check if the estimated broadcast size is within ``limit`` bytes."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_HASHED_ROW
    return (
        rows.select(row_bytes.alias("width")).agg(F.sum("width")).first()[0] or 0
    ) <= limit


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes ``is_small``.

    Adaptive query execution (AQE) also detects a small side, but only after it starts shuffling the
    large one. That would make a job on a few changed keys as expensive as one on the whole table.
    """
    return F.broadcast(keys) if is_small(keys, limit) else keys


def _force_shuffle(df: DataFrame) -> DataFrame:
    """Force an exchange of ``df`` in a shuffle join, even if it was just grouped by the join key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A
    side already partitioned by the key skips the shuffle, so all rows of a hot key would end up in
    one task. This coalesce merges no partitions; it only hides the partitioning from the planner.
    """
    return df.coalesce(_NO_PARTITION_LIMIT)


def lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join ``dimension``, which must have one row per key, preserving column order."""
    columns = dict.fromkeys([*rows.columns, *dimension.columns])
    joined = rows.join(_force_shuffle(dimension), key, "left")
    return joined.selectExpr(*(f"`{column.replace('`', '``')}`" for column in columns))


def having_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns (left semi join)."""
    return rows.join(_force_shuffle(keys.distinct()), keys.columns, "left_semi")


def lacking_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, including null keys (left anti join)."""
    return rows.join(_force_shuffle(keys.distinct()), keys.columns, "left_anti")


def flag_key_exists(
    rows: DataFrame, column: str, parent_keys: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``, true if ``column`` is in ``parent_keys``, a single column of unique keys."""
    flagged_keys = parent_keys.toDF(column).withColumn(flag, F.lit(True))
    return lookup(rows, flagged_keys, column).withColumn(flag, F.isnotnull(flag))
