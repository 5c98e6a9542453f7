"""Sales reports: revenue, margin, best sellers and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import count_where, date_key, ratio, sum_or_zero
from strata.operators.joins import lookup
from strata.operators.unions import union_all
from strata.plans.catalog import open_tables

# Subtract this from a yyyyMMdd date key to get the same day in the prior year.
_DATE_KEY_YEAR_OFFSET = 10_000

# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, mean margin and on-time delivery rate in one row as a post-load sanity check.

    Orders without lines have a margin of 0, and unshipped orders count as not on time.
    """
    orders = open_tables(spark, data_dir).read("gold_fact_orders")
    on_time_count = F.expr("sum(int(was_on_time IS TRUE))")
    return orders.agg(
        F.round(F.sum("order_value"), 2).alias("total_revenue"),
        F.round(F.avg("margin_pct") * 100, 2).alias("avg_margin_pct"),
        F.count("*").alias("total_orders"),
        on_time_count.alias("orders_on_time"),
        F.round(F.try_divide(on_time_count, F.count("*")) * 100, 2).alias(
            "otd_rate_pct"
        ),
    )


def revenue_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, margin and on-time delivery by month, customer region and segment.

    Orders with no match in the date or customer dimension are grouped under null, so order counts
    reconcile with the fact table.
    """
    tables = open_tables(spark, data_dir)
    dates = tables.read("gold_dim_date", "date_key", "month_label")
    customers = tables.read("gold_dim_customer", "customer_id", "region", "segment")
    orders = lookup(tables.read("gold_fact_orders"), dates, "date_key")
    return (
        lookup(orders, customers, "customer_id")
        .groupBy("month_label", "region", "segment")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("order_value").alias("revenue"),
            F.sum("total_margin").alias("total_margin"),
            ratio("sum(total_margin)", "sum(total_line_value)", otherwise=0.0).alias(
                "margin_pct"
            ),
            ratio("count_if(was_on_time)", "count(*)").alias("otd_rate"),
        )
    )


def revenue_to_date_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, month-to-date, year-to-date and prior year-to-date revenue per warehouse.

    The windows run over daily aggregates, so their size is independent of order volume.
    """
    daily = (
        open_tables(spark, data_dir)
        .read("silver_orders", "warehouse_id", "order_date", "order_value")
        .filter("warehouse_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("warehouse_id", "order_date")
        .agg(sum_or_zero("order_value").alias("revenue"))
        .withColumns({"year": F.year("order_date"), "date_key": date_key("order_date")})
        .repartition("warehouse_id")
    )
    ytd_window = Window.partitionBy("warehouse_id", "year").orderBy("date_key")
    mtd_window = Window.partitionBy(
        "warehouse_id", F.trunc("order_date", "month")
    ).orderBy("date_key")
    prior_year_window = (
        Window.partitionBy("warehouse_id")
        .orderBy("date_key")
        .rangeBetween(Window.unboundedPreceding, -_DATE_KEY_YEAR_OFFSET)
    )
    prior_ytd = F.last(F.struct("year", "revenue_ytd")).over(prior_year_window)
    return (
        daily.withColumn("revenue_mtd", F.sum("revenue").over(mtd_window))
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .withColumn("prior", prior_ytd)
        .selectExpr(
            "*",
            "if(prior.year = year - 1, prior.revenue_ytd, NULL) AS revenue_ytd_prior",
        )
        .drop("year", "date_key", "prior")
    )


def margin_by_category_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, margin, fill rate and backorders by order month, category and price tier."""
    tables = open_tables(spark, data_dir)
    lines = tables.read("silver_order_lines").drop("category")
    lines = lookup(
        lines, tables.read("gold_dim_product", "sku", "category", "price_tier"), "sku"
    )
    lines = lookup(
        lines, tables.read("silver_orders", "order_id", "order_month"), "order_id"
    )
    measures = ("qty_ordered", "qty_fulfilled", "line_value", "line_margin")
    return lines.groupBy("order_month", "category", "price_tier").agg(
        F.count("*").alias("line_count"),
        count_where("is_backordered").alias("backordered_lines"),
        *(F.sum(measure).alias(measure) for measure in measures),
        ratio("sum(qty_fulfilled)", "sum(qty_ordered)", otherwise=0.0).alias(
            "fill_rate"
        ),
    )


def top_skus_per_warehouse(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each warehouse's top SKUs by units shipped, breaking ties by ascending SKU."""
    tables = open_tables(spark, data_dir)
    lines = tables.read(
        "silver_order_lines", "order_id", "sku", "qty_fulfilled", "line_value"
    )
    orders = tables.read("silver_orders", "order_id", "warehouse_id")
    rank_window = Window.partitionBy("warehouse_id").orderBy(F.desc("units"), "sku")
    top_skus = (
        lookup(lines, orders, "order_id")
        .filter("sku IS NOT NULL AND warehouse_id IS NOT NULL")
        .groupBy("warehouse_id", "sku")
        .agg(
            sum_or_zero("qty_fulfilled").alias("units"),
            sum_or_zero("line_value").alias("line_value"),
        )
        # Spark applies the rank limit per task before the shuffle, keeping window partitions small.
        .withColumn("sku_rank", F.row_number().over(rank_window))
        .filter(F.col("sku_rank") <= top)
    )
    return lookup(
        top_skus, tables.read("silver_products", "sku", "product_name"), "sku"
    ).select("warehouse_id", "sku_rank", "sku", "product_name", "units", "line_value")


def active_customer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and SKUs per warehouse, by month and overall (period 'all').

    The overall estimate merges the monthly HyperLogLog sketches, so orders and lines are aggregated
    once and the aggregation shuffles sketches instead of individual customer IDs or SKUs.
    """
    tables = open_tables(spark, data_dir)
    orders = tables.read(
        "silver_orders", "order_id", "customer_id", "warehouse_id", "order_month"
    )
    lines = tables.read("silver_order_lines", "order_id", "sku")
    enriched_lines = lookup(lines, orders.drop("customer_id"), "order_id").drop(
        "order_id"
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))

    return (
        union_all([orders, enriched_lines])
        .filter("warehouse_id IS NOT NULL AND order_month IS NOT NULL")
        .groupBy("warehouse_id", "order_month")
        .agg(
            F.count("order_id").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("sku", _SKETCH_BITS).alias("skus"),
        )
        .withColumn("period", F.expr("explode(array(order_month, 'all'))"))
        .groupBy("warehouse_id", "period")
        .agg(
            F.sum("orders").alias("total_orders"),
            estimate_distinct("customers").alias("approx_customers"),
            estimate_distinct("skus").alias("approx_skus"),
        )
    )


def return_loss_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds, write-offs and restocking time by month, category and reason group."""
    returns = open_tables(spark, data_dir).read("gold_kpi_returns")
    return returns.groupBy("return_month", "category", "reason_group").agg(
        F.count("*").alias("return_count"),
        count_where("is_resellable").alias("resellable_count"),
        F.sum("qty_returned").alias("qty_returned"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("loss_amount").alias("loss_amount"),
        F.avg("days_to_restock").alias("avg_days_to_restock"),
    )


def sku_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns with sales per SKU to find frequently returned or unprofitable products."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("silver_order_lines", "sku", "qty_fulfilled", "line_margin")
    returns = tables.read("silver_returns", "sku", "qty_returned", "refund_amount")
    return (
        union_all([sales, returns])
        .filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            sum_or_zero("qty_fulfilled").alias("units_sold"),
            sum_or_zero("line_margin").alias("line_margin"),
            sum_or_zero("qty_returned").alias("units_returned"),
            sum_or_zero("refund_amount").alias("refund_amount"),
        )
        .withColumns(
            {
                "return_rate": ratio("units_returned", "units_sold"),
                "margin_after_refunds": F.expr("line_margin - refund_amount"),
            }
        )
    )
