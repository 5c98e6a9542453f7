"""Cross-table checks for foreign keys, order headers, inventory ledgers and telemetry marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import count_where, sum_or_zero
from strata.operators.joins import flag_key_exists
from strata.operators.ordered import RANGE_PARTITION_COLUMN, with_range_partition_id
from strata.operators.unions import union_all
from strata.plans.catalog import HOURLY_TABLE, TableProvider, open_tables
from strata.plans.telemetry import watermark
from strata.quality.audits import check_report
from strata.session import map_concurrently

# Amounts within half a cent of each other are treated as equal.
VALUE_TOLERANCE = 0.005

PARENT_KEYS = {
    "gold_dim_customer": "customer_id",
    "gold_dim_warehouse": "warehouse_id",
    "gold_dim_date": "date_key",
    "gold_dim_product": "sku",
    "gold_fact_orders": "order_id",
    "gold_fact_shipments": "shipment_id",
    "raw_suppliers": "supplier_id",
}

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "gold_fact_orders": {
        "customer_id": "gold_dim_customer",
        "warehouse_id": "gold_dim_warehouse",
        "date_key": "gold_dim_date",
    },
    "gold_fact_inventory": {
        "sku": "gold_dim_product",
        "warehouse_id": "gold_dim_warehouse",
    },
    "gold_fact_shipments": {
        "order_id": "gold_fact_orders",
        "origin_warehouse_id": "gold_dim_warehouse",
        "date_key": "gold_dim_date",
    },
    "gold_fact_labor": {
        "warehouse_id": "gold_dim_warehouse",
        "date_key": "gold_dim_date",
    },
    "gold_fact_dock": {
        "warehouse_id": "gold_dim_warehouse",
        "shipment_id": "gold_fact_shipments",
        "date_key": "gold_dim_date",
    },
    "gold_kpi_returns": {"order_id": "gold_fact_orders", "sku": "gold_dim_product"},
    "gold_dim_product": {"supplier_id": "raw_suppliers"},
}


def star_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and orphaned rows for each foreign key in the star schema."""
    tables = open_tables(spark, data_dir)
    audits = map_concurrently(spark, partial(_audit_foreign_keys, tables), FOREIGN_KEYS)
    return check_report(audits, "tbl", "column_name")


def _audit_foreign_keys(tables: TableProvider, name: str) -> DataFrame:
    """Audit a table in a single scan, returning one row per foreign key."""
    foreign_keys = FOREIGN_KEYS[name]
    df = tables.read(name, *foreign_keys)
    for column, parent in foreign_keys.items():
        parent_keys = tables.read(parent, PARENT_KEYS[parent]).distinct()
        df = flag_key_exists(df, column, parent_keys, f"{column}_known")
    counts_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            '{parent}' AS parent,
            count(*) AS rows,
            count_if({column} IS NULL) AS null_keys,
            count({column}) - count_if({column}_known) AS orphans
        )""" for column, parent in foreign_keys.items())
    return df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        f"'{name}' AS tbl", "inline(counts)"
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order headers that do not match their lines, and orphaned order lines.

    ``issue`` is the first match among ``no_order``, ``no_lines``, ``line_count`` and ``value``.
    A null line count or order value in the header counts as a mismatch.
    """
    tables = open_tables(spark, data_dir)
    headers = tables.read("silver_orders", "order_id", "order_value", "total_lines")
    line_totals = (
        tables.read("silver_order_lines", "order_id", "line_value")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("line_value").alias("lines_value"),
        )
    )
    issue = F.expr(f"""CASE
            WHEN has_header IS NULL THEN 'no_order'
            WHEN line_count IS NULL THEN 'no_lines'
            WHEN total_lines IS DISTINCT FROM line_count THEN 'line_count'
            WHEN (abs(order_value - lines_value) <= {VALUE_TOLERANCE}) IS NOT TRUE THEN 'value'
        END""")
    return (
        headers.withColumn("has_header", F.lit(True))
        .join(line_totals, "order_id", "full")
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .drop("has_header")
        .fillna(0, ["line_count", "lines_value"])
    )


def inventory_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each inventory position's ledger for quantity mismatches, gaps and balance drift.

    Movements with a null timestamp cannot be ordered and are excluded.
    """
    tables = open_tables(spark, data_dir)
    movements = tables.read(
        "silver_inventory_transactions",
        "inventory_id",
        "txn_timestamp",
        "txn_id",
        "qty_before",
        "qty_after",
        "qty_mismatch_flag",
    ).filter("inventory_id IS NOT NULL AND txn_timestamp IS NOT NULL")
    return (
        tables.read("silver_inventory", "inventory_id", "qty_on_hand")
        .join(summarise_ledgers(movements), "inventory_id", "left")
        .fillna(0, ["movements", "mismatches", "chain_breaks"])
        .withColumn("drift", F.expr("bigint(qty_on_hand) - ledger_qty"))
    )


def summarise_ledgers(movements: DataFrame) -> DataFrame:
    """Return the ledger counts and closing ``ledger_qty`` for each inventory position.

    A chain break is a movement whose ``qty_before`` differs from the previous ``qty_after``.
    A ledger may be too large for one task, so breaks are counted in two stages: first within each
    range partition, then across partition boundaries, treating each partition's segment as a
    single movement from its opening to its closing quantity.
    """
    segments = with_range_partition_id(
        movements, ["inventory_id", "txn_timestamp", "txn_id"]
    ).selectExpr(
        "*",
        "1 AS movements",
        "int(qty_mismatch_flag) AS mismatches",
        "0 AS chain_breaks",
    )
    per_partition = _merge_ledger_segments(
        segments, ["inventory_id", RANGE_PARTITION_COLUMN], ["txn_timestamp", "txn_id"]
    )
    per_position = _merge_ledger_segments(
        per_partition, ["inventory_id"], [RANGE_PARTITION_COLUMN]
    )
    return per_position.drop("qty_before").withColumnRenamed("qty_after", "ledger_qty")


def _merge_ledger_segments(
    df: DataFrame, group_by: list[str], order_by: list[str]
) -> DataFrame:
    """Merge each group's ordered segments into one row, adding the chain breaks between them."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    flagged = df.withColumns(
        {
            "is_break": F.col("qty_before") != F.lag("qty_after").over(window),
            "is_first": F.row_number().over(window) == 1,
            "is_last": F.lead(order_by[-1]).over(window).isNull(),
        }
    )
    return flagged.groupBy(*group_by).agg(
        F.sum("movements").alias("movements"),
        F.sum("mismatches").alias("mismatches"),
        (F.sum("chain_breaks") + count_where("is_break")).alias("chain_breaks"),
        F.expr("max(qty_before) FILTER (WHERE is_first)").alias("qty_before"),
        F.expr("max(qty_after) FILTER (WHERE is_last)").alias("qty_after"),
    )


def telemetry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event counts in the daily mart and the hourly table by day and warehouse.

    ``status`` is ``untimed`` for events with a null date, which belong to no hourly window,
    ``equal`` if the counts match, and ``open`` if the watermark from the latest bronze event has
    not closed the day's last window. Otherwise it is ``differs``: events arrived behind the
    watermark, or the stream has stalled. Run this on a lakehouse; raw data has no stream output,
    so it cannot show discrepancies.
    """
    tables = open_tables(spark, data_dir)
    hourly = tables.read(HOURLY_TABLE, "window_start", "warehouse_id", "total_events")
    counts = [
        tables.read("gold_kpi_iot_summary").selectExpr(
            "event_date", "warehouse_id", "total_events AS daily_events"
        ),
        hourly.selectExpr(
            "date(window_start) AS event_date",
            "warehouse_id",
            "total_events AS hourly_events",
        ),
    ]
    watermark_date = F.to_date(watermark(tables.read("raw_iot_events")))
    status = (
        F.when(F.isnull("event_date"), "untimed")
        .when(F.col("missing_events") == 0, "equal")
        .when(F.col("event_date") < watermark_date, "differs")
        .otherwise("open")
    )
    return (
        union_all(counts)
        .groupBy("event_date", "warehouse_id")
        .agg(
            *(
                sum_or_zero(column).alias(column)
                for column in ("daily_events", "hourly_events")
            )
        )
        .withColumn("missing_events", F.expr("daily_events - hourly_events"))
        .withColumn("status", status)
    )
