"""Restatement reports that measure how later exports changed previously reported figures.

Silver and gold store only the current version of each record, so a correction or a new product cost
silently changes historical results. These reports use the full version history in bronze to measure
the impact. Differences are rounded to cents so unchanged figures show exactly 0.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import instant, month_label, sum_or_zero
from strata.operators.history import build_daily_history, lookup_as_of
from strata.operators.joins import lookup
from strata.operators.unions import union_all
from strata.plans import silver
from strata.plans.bronze import get_prunable_columns
from strata.plans.catalog import TableProvider, open_tables
from strata.sources.schemas import INGESTED_AT

# Default cutoff: the accounting period close for November 2025.
DEFAULT_PERIOD_CLOSE = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _product_history(tables: TableProvider, *tracked_columns: str) -> DataFrame:
    versions = tables.read("raw_products")
    pruned_versions = versions.drop(*get_prunable_columns(versions, tracked_columns))
    return build_daily_history(pruned_versions, "sku", INGESTED_AT, tracked_columns)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of product cost and price, effective by export date."""
    return _product_history(open_tables(spark, data_dir), "unit_cost", "unit_price")


def margin_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare margin at current costs with margin at order-date costs, by month and category.

    Includes only lines with an order date and a non-null margin under both costs.
    """
    tables = open_tables(spark, data_dir)
    lines = tables.read(
        "silver_order_lines",
        "order_id",
        "sku",
        "category",
        "qty_fulfilled",
        "line_value",
        "line_margin",
    ).filter("line_margin IS NOT NULL")
    daily_sales = (
        lookup(
            lines, tables.read("silver_orders", "order_id", "order_date"), "order_id"
        )
        .groupBy("sku", "category", "order_date")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.sum(name).alias(name)
                for name in ("qty_fulfilled", "line_value", "line_margin")
            ),
        )
    )
    return (
        lookup_as_of(
            daily_sales, _product_history(tables, "unit_cost"), "sku", "order_date"
        )
        .filter("unit_cost IS NOT NULL")
        .groupBy(month_label("order_date").alias("order_month"), "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.expr("sum(line_value - qty_fulfilled * unit_cost)").alias("margin_then"),
            F.sum("line_margin").alias("margin_now"),
        )
        .withColumn("margin_change", F.expr("round(margin_now - margin_then, 2)"))
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, closed_at: datetime = DEFAULT_PERIOD_CLOSE
) -> DataFrame:
    """Compare orders and revenue at period close with current values, by warehouse and month.

    Includes only closed months, i.e. those before the month of ``closed_at``. An order whose month
    or warehouse was corrected moves from its original group to the new one.
    """
    tables = open_tables(spark, data_dir)
    raw_at_close = tables.read("raw_orders").filter(
        F.col(INGESTED_AT) < instant(closed_at)
    )
    snapshots = {
        "then": silver.orders(raw_at_close),
        "now": tables.read("silver_orders"),
    }
    closed_month_orders = (
        orders.filter(
            F.col("order_date") < F.trunc(instant(closed_at), "month")
        ).selectExpr(
            "warehouse_id",
            "order_month",
            f"1 AS orders_{suffix}",
            f"order_value AS revenue_{suffix}",
        )
        for suffix, orders in snapshots.items()
    )
    measures = ("orders_then", "orders_now", "revenue_then", "revenue_now")
    return (
        union_all(closed_month_orders)
        .groupBy("warehouse_id", "order_month")
        .agg(*(sum_or_zero(measure).alias(measure) for measure in measures))
        .withColumn("revenue_change", F.expr("round(revenue_now - revenue_then, 2)"))
    )
