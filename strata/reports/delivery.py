"""Delivery and carrier performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import count_where, ratio, sum_where
from strata.plans.catalog import open_tables

# The statuses of an order that has left the warehouse.
DISPATCHED_STATUSES = ("SHIPPED", "DELIVERED")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the relative rank error of percentile_approx to 1/2000.
_QUANTILE_ACCURACY = 2_000


def on_time_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time in-full (OTIF) order rate by warehouse and month.

    Cancelled orders are excluded. An order must have lines to be in full and shipments to be on
    time. A null quantity or date fails the corresponding check.
    """
    tables = open_tables(spark, data_dir)
    orders = tables.read(
        "silver_orders",
        "order_id",
        "warehouse_id",
        "order_month",
        "required_date",
        "status",
    )
    fulfillment = (
        tables.read("silver_order_lines", "order_id", "qty_ordered", "qty_fulfilled")
        .groupBy("order_id")
        .agg(F.expr("every((qty_fulfilled >= qty_ordered) IS TRUE)").alias("in_full"))
    )
    deliveries = (
        tables.read("silver_shipments", "order_id", "actual_delivery")
        .groupBy("order_id")
        .agg(
            F.expr("every(actual_delivery IS NOT NULL)").alias("all_delivered"),
            F.max("actual_delivery").alias("last_delivery"),
        )
    )
    return (
        orders.filter("status IS DISTINCT FROM 'CANCELLED'")
        .join(fulfillment, "order_id", "left")
        .join(deliveries, "order_id", "left")
        .withColumn(
            "on_time", F.expr("all_delivered AND last_delivery <= required_date")
        )
        .groupBy("warehouse_id", "order_month")
        .agg(
            F.count("*").alias("total_orders"),
            count_where("in_full").alias("in_full_orders"),
            count_where("on_time").alias("on_time_orders"),
            count_where("in_full AND on_time").alias("otif_orders"),
        )
        .withColumn("otif_rate", ratio("otif_orders", "total_orders"))
    )


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed, first shipped and in backlog per warehouse and day with activity.

    Cancelled and undated orders are excluded. A ship date before the order date is clamped to the
    order date. An order with a shipment or a dispatched status but no valid ship date never enters
    the backlog: it counts as ``shipped_day_unknown`` on its order date. The running sum uses daily
    aggregates, so the window size is independent of order volume.
    """
    columns = (
        "warehouse_id",
        "order_date",
        "first_ship_date",
        "num_shipments",
        "status",
    )
    orders = (
        open_tables(spark, data_dir)
        .read("gold_fact_orders", *columns)
        .filter("status IS DISTINCT FROM 'CANCELLED'")
        .dropna(subset=["warehouse_id", "order_date"])
    )
    is_dispatched = f"num_shipments > 0 OR status IN {DISPATCHED_STATUSES}"
    event_dates = {
        "placed": "order_date",
        "shipped": "if(first_ship_date < order_date, order_date, first_ship_date)",
        "shipped_day_unknown": f"if(first_ship_date IS NULL AND ({is_dispatched}), order_date, NULL)",
    }
    stack_args = ", ".join(
        f"{date_sql}, '{event}'" for event, date_sql in event_dates.items()
    )
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("day")
    return (
        orders.selectExpr(
            "warehouse_id", f"stack({len(event_dates)}, {stack_args}) AS (day, step)"
        )
        .filter("day IS NOT NULL")
        .groupBy("warehouse_id", "day")
        .agg(*(count_where(f"step = '{event}'").alias(event) for event in event_dates))
        .withColumn(
            "waiting",
            F.sum(F.expr("placed - shipped - shipped_day_unknown")).over(
                cumulative_window
            ),
        )
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate, transit time and cost per pound by carrier and month.

    Cost per pound is a ratio of sums over shipments with a non-null cost and a positive weight.
    """
    shipments = open_tables(spark, data_dir).read("gold_fact_shipments")
    has_cost_and_weight = "shipping_cost IS NOT NULL AND weight_lbs > 0"
    cost_per_lb = sum_where("shipping_cost", has_cost_and_weight) / sum_where(
        "weight_lbs", has_cost_and_weight
    )
    return shipments.groupBy(
        "carrier_id", "ship_month", "carrier_name", "service_level"
    ).agg(
        F.count("*").alias("shipments"),
        F.count("actual_delivery").alias("delivered"),
        ratio("count_if(is_on_time)", "count(is_on_time)").alias("on_time_rate"),
        F.avg(F.when(F.isnotnull("actual_delivery"), F.col("delay_days"))).alias(
            "avg_delay_days"
        ),
        F.avg(F.datediff("actual_delivery", "ship_date")).alias("avg_days_in_transit"),
        F.sum("shipping_cost").alias("shipping_cost"),
        cost_per_lb.alias("cost_per_lb"),
    )


def shipping_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of transit time and cost per pound for each carrier."""
    shipments = open_tables(spark, data_dir).read(
        "silver_shipments", "carrier_id", "ship_date", "actual_delivery", "cost_per_lb"
    )
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        shipments.withColumn(
            "days_in_transit", F.datediff("actual_delivery", "ship_date")
        )
        .unpivot("carrier_id", ["cost_per_lb", "days_in_transit"], "measure", "value")
        .filter("carrier_id IS NOT NULL AND value IS NOT NULL")
        .groupBy("carrier_id", "measure")
        .agg(F.count("*").alias("value_count"), percentiles.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
