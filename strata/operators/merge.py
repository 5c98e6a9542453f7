"""Incremental table updates: appends, upserts and aggregate merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import flag_key_exists, having_key, is_small, lacking_key
from strata.operators.layout import Layout, rebalance
from strata.session import cached, checkpoint_reliably, clone_session
from strata.sources.table import Table, with_loaded_at

# Prevent scans from splitting a file or packing several files into one task.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "4g",
    "spark.sql.files.openCostInBytes": "4g",
}


def is_newer(df: DataFrame, column: str, existing: DataFrame) -> Column:
    """Build a predicate for ``column`` exceeding the maximum of the single column in ``existing``.

    If there is no high-water mark yet, every non-null value matches. The mark is inlined as a
    literal so that predicate pushdown can skip older files when scanning typed columns.
    """
    high_water_mark = existing.agg(F.max(existing.columns[0]).cast("string")).first()[0]
    is_not_null = F.col(column).isNotNull()
    if high_water_mark is None:
        return is_not_null
    return is_not_null & (
        F.col(column) > F.lit(high_water_mark).cast(df.schema[column].dataType)
    )


def filter_newer_rows(df: DataFrame, column: str, existing: DataFrame) -> DataFrame:
    """Return the rows above the high-water mark, as defined by ``is_newer``."""
    return df.filter(is_newer(df, column, existing))


def append_newer(
    table: Table, source: DataFrame, column: str, **marks: int | str
) -> None:
    """Append the source rows whose ``column`` exceeds the table's high-water mark."""
    table.create(with_loaded_at(source).schema)
    new_rows = filter_newer_rows(source, column, table.read().select(column))
    table.append(rebalance(with_loaded_at(new_rows)), **marks)


def upsert(
    table: Table, changes: DataFrame, key: str, layout: Layout, **marks: int | str
) -> DataFrame:
    """Replace or insert whole rows by key. ``changes`` must have one row per key.

    Only partitions containing a changed key are rewritten, and a row may move to another
    partition. Unchanged rows keep their load timestamp. If the changed keys are small enough to
    broadcast, unchanged rows are copied without a shuffle (file by file for clustered tables) and
    the layout is applied only to the changes. Returns each changed key with an ``existed`` flag
    indicating whether it was already in the table.
    """
    changes = checkpoint_reliably(with_loaded_at(changes))
    table.create(changes.schema, layout.partition_by)
    can_broadcast = is_small(changes.select(key))
    keys = F.broadcast(changes.select(key)) if can_broadcast else changes.select(key)
    existing = table.read()
    affected_folders = table.folders_for(having_key(existing, keys))

    if can_broadcast:
        session = (
            clone_session(table.spark, _ONE_FILE_PER_TASK_CONF)
            if layout.cluster_by
            else table.spark
        )
        unchanged = lacking_key(table.read(affected_folders, session), keys)
        with layout.arranged(changes) as output_df:
            table.swap(affected_folders, unchanged.unionByName(output_df), **marks)
    else:
        merged = lacking_key(table.read(affected_folders), keys).unionByName(changes)
        with layout.arranged(merged) as output_df:
            table.swap(affected_folders, output_df, **marks)
    return flag_key_exists(changes.select(key), key, existing.select(key), "existed")


def merge_partial_aggregates(
    table: Table,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    layout: Layout,
    reach: Callable[[DataFrame], DataFrame] | None = None,
    **marks: int | str,
) -> None:
    """Merge partial aggregates into an aggregate table, rewriting only the affected partitions.

    ``combine`` reduces rows with the schema of ``partials`` to one per group and may add derived
    columns. Existing and new rows are unioned and grouped rather than joined, so null keys match.

    By default, a partial aggregate affects only its own partition. If it can combine with rows in
    other partitions, ``reach(partials)`` must return a row in every affected partition.
    """
    if not table.version().folders:
        with layout.arranged(combine(partials)) as output_df:
            table.overwrite(
                with_loaded_at(output_df),
                layout.partition_by,
                **table.version().marks | marks,
            )
        return
    with cached(partials):
        affected_folders = table.folders_for(reach(partials) if reach else partials)
        existing = table.read(affected_folders).select(*partials.columns)
        with layout.arranged(combine(existing.unionByName(partials))) as output_df:
            table.swap(affected_folders, with_loaded_at(output_df), **marks)
