"""Compact and cluster the files of a stored table without changing its data.

Readers keep seeing the old files until the new ones are fully written and committed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.load import CLUSTER_COLUMNS, Load
from strata.operators.joins import broadcast_if_small, lookup
from strata.operators.layout import (
    MEBIBYTE,
    repartition_by_label,
    get_input_bytes,
    cluster_by_z_order,
)
from strata.session import map_concurrently
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import INGESTED_AT
from strata.sources.table import Table, partition_of

MIN_FILE_BYTES = 4 * MEBIBYTE
MAX_FILE_BYTES = 128 * MEBIBYTE

_COMPACTION_PASSES = 4


def get_default_file_bytes(table: Table) -> int:
    """Return the default target file size: 1/8 of the table, clamped, to allow some parallelism."""
    return min(max(get_input_bytes(table.read()) // 8, MIN_FILE_BYTES), MAX_FILE_BYTES)


def optimize(
    lake: Lakehouse, names: Iterable[str], file_bytes: int | None = None
) -> None:
    """Cluster the tables that have clustering columns, and compact the rest."""

    def optimize_table(name: str) -> None:
        if name in CLUSTER_COLUMNS:
            cluster(lake.table(name), CLUSTER_COLUMNS[name], file_bytes)
        else:
            compact(lake.table(name), file_bytes)

    map_concurrently(lake.spark, optimize_table, names)


def cluster(
    table: Table,
    columns: Sequence[str],
    file_bytes: int | None = None,
    min_files: int = 1,
) -> None:
    """Z-order a whole table so that a filter on any one of ``columns`` can skip most files."""
    version = table.version()
    df = table.read(version.folders)
    num_files = math.ceil(
        get_input_bytes(df) / (file_bytes or get_default_file_bytes(table))
    )
    clustered_df = cluster_by_z_order(
        df, columns, max(min_files, num_files), partition_by=version.partition_by
    )
    table.swap(version.folders, clustered_df)


def compact(table: Table, file_bytes: int | None = None) -> None:
    """Rewrite a table's undersized and oversized files into files of about ``file_bytes``.

    Folders whose files are all within a factor of two of the target are skipped, as is a single
    small file in a partition, so the cost scales with the data added since the last compaction.
    Repartitioning changes compression ratios, so new files that miss the target get another pass.
    """
    file_bytes = file_bytes or get_default_file_bytes(table)
    for _ in range(_COMPACTION_PASSES):
        folders, target_counts = _plan_compaction(table, file_bytes)
        if not folders:
            return
        table.swap(
            folders,
            repartition_by_label(
                table.read(folders), table.partition_label(), target_counts
            ),
        )


def _plan_compaction(table: Table, file_bytes: int) -> tuple[list[str], dict[str, int]]:
    """Return the folders to rewrite and the target file count for each partition."""
    size_in_range = F.col("length").between(file_bytes / 2, file_bytes * 2)
    by_folder = table.files().groupBy("folder")
    stats_df = by_folder.agg(
        F.count("*"), F.sum("length"), F.every(size_in_range).alias("fits")
    )
    candidates = stats_df.filter("NOT fits").drop("fits").collect()
    file_counts: Counter[str] = Counter()
    partition_bytes: Counter[str] = Counter()
    for folder, count, size in candidates:
        file_counts[partition_of(folder)] += count
        partition_bytes[partition_of(folder)] += size
    target_counts = {
        label: math.ceil(size / file_bytes) for label, size in partition_bytes.items()
    }
    target_counts = {
        label: n
        for label, n in target_counts.items()
        if n > 1 or file_counts[label] > 1
    }
    return [
        folder for folder, _, _ in candidates if partition_of(folder) in target_counts
    ], target_counts


def compact_events(table: Table, file_bytes: int | None = None) -> DataFrame:
    """Compact a bronze events table and return control totals for reconciliation."""
    compact(table, file_bytes)
    return compute_event_control_totals(table.read())


def compute_event_control_totals(events_df: DataFrame) -> DataFrame:
    """Compute totals per ingest date and warehouse to detect lost, duplicate or modified events."""
    return events_df.groupBy(
        F.to_date(INGESTED_AT).alias("ingest_date"), "warehouse_id"
    ).agg(
        F.count("*").alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
        F.sum("carrying_qty").alias("total_carrying_qty"),
    )


def recluster_fact_orders(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> DataFrame:
    """Cluster the order fact by date and customer, and return each order with its file number.

    The fact table is loaded first if it is missing from ``data_dir``.
    """
    name = "gold_fact_orders"
    load = Load.from_folder(spark, data_dir)
    load.ensure([name])
    table = load.lake.table(name)
    cluster(table, CLUSTER_COLUMNS[name], min_files=min_files)
    return with_file_numbers(table).select(
        "order_id",
        "order_date",
        "customer_id",
        "order_value",
        "total_margin",
        "file_no",
    )


def with_file_numbers(table: Table) -> DataFrame:
    """Read the table, adding each row's source ``file`` and that file's index, ``file_no``."""
    df = table.read()
    file_names = sorted(path.rpartition("/load=")[2] for path in df.inputFiles())
    file_array = F.split(F.lit("\n".join(file_names)), "\n")
    files_df = table.spark.range(1).select(
        F.posexplode(file_array).alias("file_no", "file")
    )
    with_file_df = df.withColumn(
        "file", F.substring_index(F.input_file_name(), "/load=", -1)
    )
    return lookup(with_file_df, broadcast_if_small(files_df), "file")
