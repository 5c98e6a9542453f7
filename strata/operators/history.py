"""SCD Type 2 history and as-of lookups at daily grain.

Both operators work on one row per key and day, so window partitions are bounded by the number of
days, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.unions import union_all


def build_daily_history(
    df: DataFrame, key: str, timestamp_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_columns`` for each key.

    The latest version of each day applies to that whole day. Rows with a null timestamp are
    dropped. Validity intervals run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive),
    which is null for the current version.
    """
    dated = df.filter(F.isnotnull(timestamp_column)).withColumn(
        "valid_from", F.to_date(timestamp_column)
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    values = F.struct(*tracked_columns)
    return (
        latest_per_key(dated, key, timestamp_column, within=["valid_from"])
        .withColumn("_is_repeat", values.eqNullSafe(F.lag(values).over(window)))
        .filter("NOT _is_repeat")
        .select(
            key,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            *tracked_columns,
        )
    )


def lookup_as_of(
    df: DataFrame, history: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Add the tracked columns of a ``build_daily_history`` result as of each row's ``date_column``.

    Dates before a key's history get its first version, and an unknown key or null date gets nulls.
    ``df`` should have one row per key and day. It is unioned and sorted with the validity intervals
    instead of range-joined to them, which avoids join fan-out.
    """
    tracked_columns = [
        name for name in history.columns if name not in (key, "valid_from", "valid_to")
    ]
    intervals = history.select(
        key,
        F.col("valid_to").alias(date_column),
        F.struct(*tracked_columns).alias("_values"),
    )
    # In descending date order, the last interval before a row is the earliest to end after its date.
    descending_window = (
        Window.partitionBy(key)
        .orderBy(F.desc_nulls_first(date_column), F.isnotnull("_values"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([df, intervals])
        .withColumn(
            "_in_force", F.last("_values", ignorenulls=True).over(descending_window)
        )
        .filter("_values IS NULL")
        .select(*df.columns, "_in_force.*")
    )
