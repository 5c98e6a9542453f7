"""Reports on inventory levels, balance history, location utilization and supplier performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import (
    count_where,
    days_before,
    month_label,
    ratio,
    sum_or_zero,
    tidy_label,
)
from strata.operators.joins import lookup
from strata.plans.catalog import DEFAULT_AS_OF, open_tables
from strata.plans.gold import LOW_STOCK, OUT_OF_STOCK


def stock_health_by_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate stock value, shortages and days since last count by warehouse and category.

    ``as_of`` only applies to raw data; a lakehouse uses the ages computed during its last load.
    """
    positions = open_tables(spark, data_dir, as_of).read("gold_fact_inventory")
    return positions.groupBy("warehouse_id", "category").agg(
        F.count("*").alias("positions"),
        F.count_distinct("sku").alias("distinct_skus"),
        count_where(f"stock_status = '{OUT_OF_STOCK}'").alias("out_of_stock"),
        count_where(f"stock_status = '{LOW_STOCK}'").alias("low_stock"),
        count_where("last_counted_at IS NULL").alias("never_counted"),
        F.sum("qty_on_hand").alias("qty_on_hand"),
        F.sum("inventory_value").alias("inventory_value"),
        F.avg("days_since_counted").alias("avg_days_since_counted"),
    )


def replenishment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs per warehouse whose available plus on-order stock is below the reorder point.

    The suggested quantity is the shortfall rounded up to a multiple of ``reorder_qty``.
    """
    tables = open_tables(spark, data_dir)
    stock = (
        tables.read(
            "silver_inventory", "sku", "warehouse_id", "qty_available", "reorder_point"
        )
        .filter("warehouse_id IS NOT NULL")
        .groupBy("sku", "warehouse_id")
        .agg(
            sum_or_zero("qty_available").alias("qty_available"),
            sum_or_zero("reorder_point").alias("reorder_point"),
        )
    )
    on_order = (
        tables.read(
            "silver_purchase_orders", "sku", "warehouse_id", "status", "qty_ordered"
        )
        .filter("status = 'OPEN'")
        .groupBy("sku", "warehouse_id")
        .agg(F.sum("qty_ordered").alias("qty_on_order"))
    )
    shortages = (
        stock.join(on_order, ["sku", "warehouse_id"], "left")
        .fillna(0, "qty_on_order")
        .withColumn("shortfall", F.expr("reorder_point - qty_available - qty_on_order"))
        .filter("shortfall > 0")
    )
    products = tables.read("silver_products", "sku", "supplier_id", "reorder_qty")
    qty = F.expr("shortfall + if(reorder_qty > 0, pmod(-shortfall, reorder_qty), 0)")
    return (
        lookup(shortages, products, "sku")
        .withColumn("suggested_qty", qty)
        .drop("reorder_qty")
    )


def stock_days_of_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 90,
) -> DataFrame:
    """Calculate days of cover per SKU and warehouse from the recent pick rate.

    The rate is measured over the ``days_back`` full days before ``as_of``. Dead stock (no picks in
    that window) has a null ``days_of_cover``; ``last_picked_on`` gives its last pick date, if any.
    """
    tables = open_tables(spark, data_dir, as_of)
    stock = (
        tables.read(
            "silver_inventory", "sku", "warehouse_id", "qty_on_hand", "inventory_value"
        )
        .filter("warehouse_id IS NOT NULL")
        .groupBy("sku", "warehouse_id")
        .agg(
            *(
                sum_or_zero(column).alias(column)
                for column in ("qty_on_hand", "inventory_value")
            )
        )
        .filter("qty_on_hand > 0")
    )
    age_days = days_before(as_of, "txn_date")
    picks = (
        tables.read("silver_inventory_transactions")
        .filter(
            (tidy_label("txn_type") == "PICK")
            & (F.col("qty_change") < 0)
            & (age_days > 0)
        )
        .groupBy("sku", "warehouse_id")
        .agg(
            (-F.sum(F.when(age_days <= days_back, F.col("qty_change")))).alias(
                "units_picked"
            ),
            F.max("txn_date").alias("last_picked_on"),
        )
    )
    return (
        stock.join(picks, ["sku", "warehouse_id"], "left")
        .fillna(0, "units_picked")
        .withColumn(
            "days_of_cover", ratio(f"qty_on_hand * {days_back}", "units_picked")
        )
    )


def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2024-01",
    last_month: str = "2025-12",
) -> DataFrame:
    """Return the monthly closing quantity of each stock position, including inactive months.

    Transactions are first aggregated to one row per position and reporting month, plus an opening
    balance row for all earlier history. Each balance is forward-filled until the next active month.
    """
    start, end = (
        F.to_date(F.lit(month), "yyyy-MM") for month in (first_month, last_month)
    )
    month = F.greatest(F.trunc("txn_timestamp", "month"), F.add_months(start, -1))
    active_months = (
        open_tables(spark, data_dir)
        .read("silver_inventory_transactions")
        .filter(
            "inventory_id IS NOT NULL AND txn_timestamp IS NOT NULL AND qty_after IS NOT NULL"
        )
        .groupBy("inventory_id", month.alias("active_month"))
        .agg(
            F.expr("max(struct(txn_timestamp, txn_id, qty_after)).qty_after").alias(
                "closing_qty"
            ),
            F.count("*").alias("movements"),
            sum_or_zero("qty_change").alias("net_change"),
        )
        .filter(F.col("active_month") <= end)
    )
    next_active_month = F.lead("active_month").over(
        Window.partitionBy("inventory_id").orderBy("active_month")
    )
    balance_intervals = active_months.withColumns(
        {
            "holds_from": F.greatest("active_month", start),
            "holds_until": F.coalesce(F.add_months(next_active_month, -1), end),
        }
    )
    return (
        balance_intervals.filter("holds_from <= holds_until")
        .withColumn(
            "month",
            F.expr("explode(sequence(holds_from, holds_until, INTERVAL 1 MONTH))"),
        )
        .select(
            "inventory_id",
            month_label("month").alias("month_label"),
            "closing_qty",
            F.expr("if(month = active_month, movements, 0)").alias("movements"),
            F.expr("if(month = active_month, net_change, 0)").alias("net_change"),
        )
    )


def location_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate volume and weight utilization for each location, including empty ones.

    Only positive quantities count toward usage. A share is null unless the capacity is above 0.
    """
    tables = open_tables(spark, data_dir)
    positions = tables.read("silver_inventory", "sku", "location_id", "qty_on_hand")
    product_sizes = tables.read("silver_products", "sku", "volume_cuft", "weight_kg")
    positive_qty = "if(qty_on_hand > 0, qty_on_hand, NULL)"
    location_usage = (
        lookup(positions, product_sizes, "sku")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("positions"),
            F.expr(f"sum({positive_qty} * volume_cuft)").alias("used_volume_cuft"),
            F.expr(f"sum({positive_qty} * weight_kg)").alias("used_weight_kg"),
        )
    )
    usage_columns = ["positions", "used_volume_cuft", "used_weight_kg"]
    return (
        tables.read("silver_locations")
        .join(location_usage, "location_id", "left")
        .fillna(0, usage_columns)
        .select(
            "location_id",
            "warehouse_id",
            "zone",
            *usage_columns,
            ratio("used_volume_cuft", "max_volume_cuft").alias("volume_share"),
            ratio("used_weight_kg", "max_weight_kg").alias("weight_share"),
        )
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, prior-year score and purchase totals per supplier and year."""
    tables = open_tables(spark, data_dir)
    prior_year_window = (
        Window.partitionBy("supplier_id")
        .orderBy(F.col("period_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    scores = (
        tables.read("gold_kpi_supplier")
        .filter("supplier_id IS NOT NULL AND period_year IS NOT NULL")
        .groupBy("supplier_id", "period_year", "supplier_name")
        .agg(
            F.count("*").alias("reports"),
            count_where("score_tier = 'A'").alias("tier_a_reports"),
            count_where("score_tier = 'C'").alias("tier_c_reports"),
            F.avg("composite_score").alias("avg_score"),
        )
        .withColumn("prior_avg_score", F.max("avg_score").over(prior_year_window))
    )
    purchases = (
        tables.read("silver_purchase_orders")
        .groupBy("supplier_id", F.year("po_date").alias("period_year"))
        .agg(
            F.count("*").alias("purchase_orders"),
            F.sum("total_cost").alias("spend"),
            count_where("days_late > 0").alias("late_orders"),
        )
    )
    return scores.join(purchases, ["supplier_id", "period_year"], "left").fillna(
        0, ["purchase_orders", "spend", "late_orders"]
    )
