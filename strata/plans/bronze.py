"""The bronze layer keeps every ingested record with a key, including duplicates and corrections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from strata.operators.dedup import latest_per_key
from strata.sources.schemas import INGESTED_AT


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records whose key (the first column) is null."""
    return records.filter(f"{records.columns[0]} IS NOT NULL")


def current(records: DataFrame) -> DataFrame:
    """Return the latest record per key by ``INGESTED_AT``, dropping that column."""
    return latest_per_key(records, records.columns[0], INGESTED_AT).drop(INGESTED_AT)


def get_prunable_columns(
    records: DataFrame, required_columns: Iterable[str]
) -> list[str]:
    """Return the columns that do not affect the deduplicated values of ``required_columns``.

    Ties are broken from left to right, so only columns after the last required one can be pruned.
    """
    names = records.columns
    last_index = max(names.index(column) for column in required_columns)
    return [name for name in names[last_index + 1 :] if name != INGESTED_AT]


def select_latest_values(records: DataFrame, *columns: str) -> DataFrame:
    """Select the key and ``columns`` from the latest records, pruning unneeded columns first."""
    pruned = records.drop(*get_prunable_columns(records, columns))
    return current(pruned).select(records.columns[0], *columns)
