"""Incremental loads: update stored tables from newly delivered records.

Deliveries are tracked by id, never by record timestamps, which may be stale, tied or missing. Each
load commits its table once, together with a delivery marker. Loads are therefore idempotent and
safe to interrupt, and deliveries may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_date, parse_timestamp
from strata.jobs.load import (
    INPUT_BYTES_PER_FILE,
    get_delivery_markers,
    get_table_layout,
)
from strata.operators.joins import broadcast_if_small, flag_key_exists, having_key
from strata.operators.layout import (
    ROWS_PER_FILE,
    rebalance,
    compute_file_count,
    get_input_bytes,
)
from strata.operators.merge import (
    append_newer,
    merge_partial_aggregates,
    is_newer,
    upsert,
)
from strata.operators.unions import union_all
from strata.plans import silver, telemetry
from strata.plans.bronze import drop_null_keys
from strata.plans.catalog import DerivedTables, TableProvider
from strata.session import checkpoint_reliably, map_concurrently
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import compute_delivery_id, open_raw
from strata.sources.schemas import INGESTED_AT, SOURCES
from strata.sources.table import with_loaded_at

TRANSACTION_LOG = "silver_transaction_log"
SKIPPED_TRANSACTIONS = "silver_skipped_transactions"

_EVENTS = "raw_iot_events"
_MOVEMENTS = "raw_inventory_transactions"
_IOT_SUMMARY_TABLE = "gold_kpi_iot_summary"

# Maps each incrementally updated table to the sources it depends on.
INCREMENTAL_TABLE_SOURCES = {
    "silver_orders": {"raw_orders"},
    "gold_fact_orders": {
        "raw_orders",
        "raw_order_lines",
        "raw_shipments",
        "raw_products",
    },
    _IOT_SUMMARY_TABLE: {_EVENTS},
    TRANSACTION_LOG: {_MOVEMENTS},
    SKIPPED_TRANSACTIONS: {_MOVEMENTS},
}

# Maps each control total to (table, date column to group by, expression to sum).
_CONTROL_TOTAL_SPECS = {
    **{name: (name, INGESTED_AT, "NULL") for name in SOURCES},
    "silver_orders": ("silver_orders", "order_date", "nvl(order_value, 0)"),
    "gold_fact_orders": (
        "gold_fact_orders",
        "order_date",
        "nvl(total_margin, 0) - nvl(total_shipping_cost, 0)",
    ),
    _IOT_SUMMARY_TABLE: (_IOT_SUMMARY_TABLE, "event_date", "total_events"),
    "movement_log": (TRANSACTION_LOG, "txn_timestamp", "nvl(qty_change, 0)"),
    "skipped_movements": (SKIPPED_TRANSACTIONS, "txn_timestamp", "nvl(qty_change, 0)"),
}


def run_incremental_load(
    spark: SparkSession,
    batch_dir: str,
    lake_dir: str,
    delivery: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Load a directory of newly exported records, from any source, between daily loads.

    Appends the records to bronze and updates the tables in ``INCREMENTAL_TABLE_SOURCES``; the rest
    are refreshed by the daily load. Returns the names of the tables affected by the delivery.

    ``delivery`` is the delivery id. It defaults to a hash of the file paths, sizes and timestamps,
    so set it explicitly if the same records may be redelivered in different files. A table keeps
    its delivery markers until its next full load.
    """
    lake = Lakehouse.open(spark, lake_dir)
    batch = open_raw(spark, batch_dir)
    batch_dfs = {
        name: drop_null_keys(batch.records(name)) for name in SOURCES if batch.has(name)
    }
    delivery = delivery or compute_delivery_id(batch)

    def run_pending_loads(
        loads: Mapping[str, Callable[[], object]], sources: set[str]
    ) -> None:
        affected_tables = [
            name for name in loads if INCREMENTAL_TABLE_SOURCES[name] & sources
        ]
        pending_tables = [
            name
            for name in affected_tables
            if _is_delivery_pending(lake, name, delivery)
        ]
        map_concurrently(spark, lambda name: loads[name](), pending_tables)

    def append_to_bronze(name: str) -> None:
        # As in a full load, derive the file count from the input size to avoid a shuffle.
        num_files = compute_file_count(
            get_input_bytes(batch_dfs[name]), INPUT_BYTES_PER_FILE
        )
        lake.table(name).append(
            with_loaded_at(batch_dfs[name].coalesce(num_files)),
            **get_delivery_markers(delivery),
        )

    def read_changed_orders() -> DataFrame:
        # Read all versions of each order so a late, stale version cannot overwrite a correction.
        changed_ids = broadcast_if_small(batch_dfs["raw_orders"].select("order_id"))
        return having_key(lake.read("raw_orders"), changed_ids)

    # Additive loads run first. Once a delivery is in bronze they must not apply it again, even if
    # a rebuild from bronze has cleared their delivery markers.
    additive_loads = {
        _IOT_SUMMARY_TABLE: lambda: refresh_telemetry_summary(
            lake, batch_dfs[_EVENTS], delivery, rows_per_file
        ),
        SKIPPED_TRANSACTIONS: lambda: _save_skipped_transactions(
            lake, batch_dfs[_MOVEMENTS], delivery
        ),
    }
    downstream_loads = {
        "silver_orders": lambda: merge_orders(lake, read_changed_orders(), delivery),
        "gold_fact_orders": lambda: refresh_fact_orders(
            lake, lake, batch_dfs, delivery, rows_per_file
        ),
        TRANSACTION_LOG: lambda: append_transactions(
            lake, lake.read(_MOVEMENTS), delivery
        ),
    }
    pending_sources = {
        name for name in batch_dfs if _is_delivery_pending(lake, name, delivery)
    }
    run_pending_loads(additive_loads, pending_sources)
    map_concurrently(spark, append_to_bronze, pending_sources)
    run_pending_loads(downstream_loads, set(batch_dfs))
    return [
        *batch_dfs,
        *(
            name
            for name, sources in INCREMENTAL_TABLE_SOURCES.items()
            if sources & set(batch_dfs)
        ),
    ]


def run_audited_incremental_load(
    spark: SparkSession, batch_dir: str, lake_dir: str, delivery: str | None = None
) -> DataFrame:
    """Run an incremental load and return before/after row counts and a total per table and day."""
    lake = Lakehouse.open(spark, lake_dir)
    _init_transaction_log(lake)
    folders_before = {
        name: set(lake.table(name).version().folders)
        for name, _, _ in _CONTROL_TOTAL_SPECS.values()
    }
    run_incremental_load(spark, batch_dir, lake_dir, delivery)
    return _compute_control_totals(lake, folders_before).filter("rows_after > 0")


def _compute_control_totals(
    lake: Lakehouse, folders_before: Mapping[str, set[str]]
) -> DataFrame:
    """Compute control totals. Folders are immutable, so those in both versions are read once."""

    def read_amounts(label: str) -> DataFrame:
        name, time_col, amount_expr = _CONTROL_TOTAL_SPECS[label]
        table = lake.table(name)
        before = folders_before[name]
        after = set(table.version().folders)

        def read_folders(
            folders: set[str], in_before: bool, in_after: bool
        ) -> DataFrame:
            return table.read(sorted(folders)).selectExpr(
                f"'{label}' AS tbl",
                f"date({time_col}) AS day",
                f"{in_before} AS was_there",
                f"{in_after} AS is_there",
                f"double({amount_expr if in_after else 'NULL'}) AS amount",
            )

        folder_diffs = (before - after, True, False), (after - before, False, True)
        changed_dfs = (
            read_folders(folders, *flags) for folders, *flags in folder_diffs if folders
        )
        return union_all([read_folders(before & after, True, True), *changed_dfs])

    existing_labels = [
        label
        for label, (name, _, _) in _CONTROL_TOTAL_SPECS.items()
        if lake.table(name).exists()
    ]
    by_day = union_all(
        map_concurrently(lake.spark, read_amounts, existing_labels)
    ).groupBy("tbl", "day")
    return by_day.agg(
        F.count_if("was_there").alias("rows_before"),
        F.count_if("is_there").alias("rows_after"),
        F.sum("amount").alias("total"),
    )


def _is_delivery_pending(lake: Lakehouse, name: str, delivery: str) -> bool:
    return (
        not get_delivery_markers(delivery).keys()
        <= lake.table(name).version().marks.keys()
    )


def _parse_transaction_timestamps(raw_transactions: DataFrame) -> DataFrame:
    return drop_null_keys(raw_transactions).withColumn(
        "txn_timestamp", parse_timestamp("txn_timestamp")
    )


def append_transactions(
    lake: Lakehouse, raw_transactions: DataFrame, delivery: str | None = None
) -> DataFrame:
    """Append inventory transactions with a load number, keeping duplicates, and return the log.

    The first load writes all rows; later loads append only rows newer than the log's high-water
    mark. This is the cheapest load strategy, but it misses transactions that arrive late or have
    an unparseable timestamp. ``run_incremental_load`` saves those to a separate table.
    """
    log_table = lake.table(TRANSACTION_LOG)
    load_no = log_table.version().marks.get("load", 0) + 1
    transactions = _parse_transaction_timestamps(raw_transactions).withColumn(
        "load_no", F.lit(load_no)
    )
    if log_table.exists():
        append_newer(
            log_table,
            transactions,
            "txn_timestamp",
            load=load_no,
            **get_delivery_markers(delivery),
        )
    else:
        log_table.overwrite(
            with_loaded_at(transactions), load=load_no, **get_delivery_markers(delivery)
        )
    return lake.read(TRANSACTION_LOG)


def _init_transaction_log(lake: Lakehouse) -> None:
    if not lake.table(TRANSACTION_LOG).exists():
        append_transactions(lake, lake.read(_MOVEMENTS))


def _save_skipped_transactions(
    lake: Lakehouse, raw_transactions: DataFrame, delivery: str
) -> None:
    """Save the incoming transactions that the log's high-water mark filter will skip."""
    _init_transaction_log(lake)
    transactions = _parse_transaction_timestamps(raw_transactions)
    time_col = "txn_timestamp"
    skipped_df = transactions.filter(
        ~is_newer(transactions, time_col, lake.read(TRANSACTION_LOG, time_col))
    )
    lake.table(SKIPPED_TRANSACTIONS).append(
        rebalance(with_loaded_at(skipped_df)), **get_delivery_markers(delivery)
    )


def merge_orders(
    lake: Lakehouse, raw_orders: DataFrame, delivery: str | None = None
) -> DataFrame:
    """Upsert new and corrected raw orders into ``silver_orders``.

    Returns the table with each order's ``merge_action``: inserted, updated or kept.
    """
    name = "silver_orders"
    markers = get_delivery_markers(delivery)
    orders = silver.orders(raw_orders)
    upserted_keys = upsert(
        lake.table(name), orders, "order_id", get_table_layout(name), **markers
    )
    existed = F.col("existed")
    action = F.when(existed, "updated").when(~existed, "inserted").otherwise("kept")
    merged_df = lake.read(name).join(upserted_keys, "order_id", "left")
    return merged_df.withColumn("merge_action", action).drop("existed")


def find_affected_order_ids(
    bronze: TableProvider, batch_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of orders whose fact row may be changed by the batch.

    Bronze keeps every version of a line or shipment, so a reassigned record yields both its old
    and new order ids. Each table's keys are scanned once, and only if the batch contains records
    that affect it.
    """

    def find_affected_details(detail_table: str, *sources: str) -> list[DataFrame]:
        df = bronze.read(detail_table)
        batch_sources = [name for name in sources if name in batch_dfs]
        for name in batch_sources:
            keys = broadcast_if_small(
                batch_dfs[name].select(SOURCES[name].key)
            ).distinct()
            df = flag_key_exists(df, SOURCES[name].key, keys, name)
        return [df.filter(" OR ".join(batch_sources))] if batch_sources else []

    affected_dfs = [batch_dfs["raw_orders"]] if "raw_orders" in batch_dfs else []
    affected_dfs += find_affected_details(
        "raw_order_lines", "raw_order_lines", "raw_products"
    )
    affected_dfs += find_affected_details("raw_shipments", "raw_shipments")
    return union_all(df.select("order_id") for df in affected_dfs).dropna().distinct()


def refresh_fact_orders(
    lake: Lakehouse,
    bronze: TableProvider,
    batch_dfs: Mapping[str, DataFrame],
    delivery: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Recompute affected orders and upsert them into ``gold_fact_orders``, preserving clustering.

    ``batch_dfs`` maps each source to the orders, lines, shipments or products received since the
    last refresh. ``bronze`` must contain these records and all earlier ones. Returns the fact
    table, with ``is_new`` set on the orders inserted by this refresh.
    """
    name = "gold_fact_orders"
    affected_ids = broadcast_if_small(
        checkpoint_reliably(find_affected_order_ids(bronze, batch_dfs))
    )

    def read_all_versions(source: str) -> DataFrame:
        # A record's latest version may belong to a different order than its earlier versions.
        df = bronze.read(source)
        record_ids = having_key(df, affected_ids).select(SOURCES[source].key)
        return having_key(df, broadcast_if_small(checkpoint_reliably(record_ids)))

    detail_tables = ("raw_order_lines", "raw_shipments")
    filtered_dfs = dict(
        zip(
            detail_tables,
            map_concurrently(lake.spark, read_all_versions, detail_tables),
        )
    )
    filtered_dfs["raw_orders"] = having_key(bronze.read("raw_orders"), affected_ids)
    derived_tables = DerivedTables(
        lake.spark,
        lambda source: (
            filtered_dfs[source] if source in filtered_dfs else bronze.read(source)
        ),
    )
    layout = get_table_layout(name, rows_per_file)
    markers = get_delivery_markers(delivery)
    upserted_keys = upsert(
        lake.table(name), derived_tables.read(name), "order_id", layout, **markers
    )
    refreshed_df = lake.read(name).join(upserted_keys, "order_id", "left")
    return refreshed_df.withColumn("is_new", F.expr("existed IS FALSE")).drop("existed")


def refresh_telemetry_summary(
    lake: Lakehouse,
    new_events: DataFrame,
    delivery: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Idempotently merge a delivery of events into the daily totals in ``gold_kpi_iot_summary``.

    New events are merged with the mart's stored partial aggregates, so the cost scales with the
    batch size rather than the full history. Affected dates are written clustered, and a null date
    is treated like any other.

    Returns the mart, with ``refreshed`` set on the rows whose date appears in the batch.
    """
    if _is_delivery_pending(lake, _IOT_SUMMARY_TABLE, delivery):
        partial_aggs = telemetry.drop_derived_metrics(
            telemetry.daily_summary(new_events)
        )
        layout = get_table_layout(_IOT_SUMMARY_TABLE, rows_per_file)
        markers = get_delivery_markers(delivery)
        merge_partial_aggregates(
            lake.table(_IOT_SUMMARY_TABLE),
            partial_aggs,
            telemetry.merge_days,
            layout,
            **markers,
        )

    affected_dates = (
        drop_null_keys(new_events)
        .select(parse_date("event_timestamp").alias("day"))
        .distinct()
    )
    return (
        lake.read(_IOT_SUMMARY_TABLE)
        .join(
            affected_dates.withColumn("refreshed", F.lit(True)),
            F.expr("event_date <=> day"),
            "left",
        )
        .fillna(False, "refreshed")
        .drop("day")
    )
