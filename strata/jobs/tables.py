"""Jobs that rebuild a single table and return the rows written.

If ``data_dir`` is a lakehouse, the table is rebuilt in place from its stored upstream tables. If it
is a raw data directory, the table is computed from it and written to a temporary lakehouse. The
transformations are defined in ``strata.plans``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.load import Load
from strata.plans.catalog import DEFAULT_AS_OF


def rebuild(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_of: datetime = DEFAULT_AS_OF,
    clustered: bool = False,
) -> DataFrame:
    """Overwrite the table, adding ``_loaded_at``, and read it back without that column."""
    load = Load.from_folder(spark, data_dir, as_of)
    load.replace([name], clustered)
    return load.read(name)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current orders with parsed dates, normalized status/priority and calendar columns."""
    return rebuild(spark, data_dir, "silver_orders")


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current order lines with fulfilment rate, product cost, category and margin."""
    return rebuild(spark, data_dir, "silver_order_lines")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current customers with normalized segment and account status, and start year."""
    return rebuild(spark, data_dir, "silver_customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current products with relative margin and volume in cubic feet."""
    return rebuild(spark, data_dir, "silver_products")


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current inventory positions with stock value, reorder flag and product names."""
    return rebuild(spark, data_dir, "silver_inventory")


def silver_inventory_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current inventory transactions, flagging quantities that do not reconcile."""
    return rebuild(spark, data_dir, "silver_inventory_transactions")


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current shipments with delay, cost per pound and carrier terms."""
    return rebuild(spark, data_dir, "silver_shipments")


def silver_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current purchase orders with lead time, lateness and supplier terms."""
    return rebuild(spark, data_dir, "silver_purchase_orders")


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current returns with reason categories and a resellable flag."""
    return rebuild(spark, data_dir, "silver_returns")


def silver_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild monthly supplier performance with composite score and tier."""
    return rebuild(spark, data_dir, "silver_supplier_performance")


def silver_employees(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild current employees with tenure, estimated annual cost and home warehouse."""
    return rebuild(spark, data_dir, "silver_employees", as_of)


def silver_labor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current shifts with hourly throughput, employee attributes and labor cost."""
    return rebuild(spark, data_dir, "silver_labor_shifts")


def silver_dock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current dock activity with date, hour, pallet rate and direction."""
    return rebuild(spark, data_dir, "silver_dock_activity")


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current bin locations with typed limits and a normalized location type."""
    return rebuild(spark, data_dir, "silver_locations")


def silver_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the calendar table with a month label for each date."""
    return rebuild(spark, data_dir, "silver_date_dim")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension, which all facts join to on ``date_key``."""
    return rebuild(spark, data_dir, "gold_dim_date")


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension, adding a full name and dropping contact details."""
    return rebuild(spark, data_dir, "gold_dim_customer")


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension with a price tier."""
    return rebuild(spark, data_dir, "gold_dim_product")


def gold_dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse dimension."""
    return rebuild(spark, data_dir, "gold_dim_warehouse")


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order fact: one row per order, with line and shipment totals."""
    return rebuild(spark, data_dir, "gold_fact_orders")


def gold_fact_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the inventory fact with stock status and time since the last stock count."""
    return rebuild(spark, data_dir, "gold_fact_inventory", as_of)


def gold_fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the shipment fact with carrier attributes, delay and date keys."""
    return rebuild(spark, data_dir, "gold_fact_shipments")


def gold_fact_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the labor fact with cost per pick and a date key."""
    return rebuild(spark, data_dir, "gold_fact_labor")


def gold_fact_dock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dock fact: one row per truck visit, with pallet rate and a date key."""
    return rebuild(spark, data_dir, "gold_fact_dock")


def gold_kpi_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the supplier mart with monthly score, tier and supplier status."""
    return rebuild(spark, data_dir, "gold_kpi_supplier")


def gold_kpi_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the returns mart, writing off non-resellable items at cost."""
    return rebuild(spark, data_dir, "gold_kpi_returns")


def gold_kpi_iot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily telemetry mart, aggregated by device and zone."""
    return rebuild(spark, data_dir, "gold_kpi_iot_summary")
