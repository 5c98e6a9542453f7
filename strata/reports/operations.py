"""Warehouse operations reports: labor, dock activity and daily scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import count_where, ratio, sum_or_zero, sum_where
from strata.operators.joins import lookup
from strata.operators.unions import union_all
from strata.plans.catalog import open_tables


def warehouse_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, shipments, labor and dock activity by warehouse and day.

    The four fact tables are unioned and aggregated once to avoid join fan-out.
    """
    tables = open_tables(spark, data_dir)
    group_keys = ["warehouse_id", "date_key"]
    activity = union_all(
        [
            tables.read("gold_fact_orders").selectExpr(
                *group_keys, "1 AS total_orders", "order_value AS revenue"
            ),
            tables.read("gold_fact_shipments").selectExpr(
                "origin_warehouse_id AS warehouse_id",
                "date_key",
                "1 AS shipments",
                "shipping_cost",
            ),
            tables.read("gold_fact_labor").selectExpr(
                *group_keys, "hours_worked AS labor_hours", "labor_cost"
            ),
            tables.read("gold_fact_dock").selectExpr(
                *group_keys, "1 AS dock_visits", "num_pallets AS pallets"
            ),
        ]
    )
    measures = activity.columns[len(group_keys) :]
    daily_totals = (
        activity.filter("warehouse_id IS NOT NULL AND date_key IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*(sum_or_zero(measure).alias(measure) for measure in measures))
    )
    warehouses = tables.read("gold_dim_warehouse", "warehouse_id", "warehouse_name")
    return lookup(daily_totals, warehouses, "warehouse_id").select(
        *group_keys,
        "warehouse_name",
        *measures,
        ratio("shipping_cost + labor_cost", "shipments").alias("cost_per_shipment"),
    )


def labor_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute picks per hour and cost per pick by warehouse, month, role and shift type.

    Both are ratios of sums, so longer shifts carry more weight. Only shifts with positive hours
    are included.
    """
    shifts = (
        open_tables(spark, data_dir).read("gold_fact_labor").filter("hours_worked > 0")
    )
    return (
        shifts.groupBy("warehouse_id", "shift_month", "role", "shift_type")
        .agg(
            F.count("*").alias("shifts"),
            F.count_distinct("employee_id").alias("employees"),
            F.sum("hours_worked").alias("hours_worked"),
            sum_or_zero("picks_completed").alias("picks"),
            sum_or_zero("labor_cost").alias("labor_cost"),
        )
        .withColumns(
            {
                "picks_per_hour": ratio("picks", "hours_worked"),
                "cost_per_pick": ratio("labor_cost", "picks"),
            }
        )
    )


def dock_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound and outbound dock throughput by warehouse and hour of day.

    Durations and rates use only visits with a positive duration and a non-null pallet count.
    """
    visits = open_tables(spark, data_dir).read("gold_fact_dock")
    is_valid_visit = "duration_minutes > 0 AND num_pallets IS NOT NULL"
    minutes = sum_where("duration_minutes", is_valid_visit)
    return visits.groupBy("warehouse_id", "activity_hour", "is_inbound").agg(
        F.count("*").alias("visits"),
        sum_or_zero("num_pallets").alias("pallets"),
        F.try_divide(minutes, count_where(is_valid_visit)).alias(
            "avg_duration_minutes"
        ),
        (sum_where("num_pallets", is_valid_visit) / (minutes / 60)).alias(
            "pallets_per_hour"
        ),
    )


def dock_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's daily peak of concurrent trucks with its dock capacity.

    A truck occupies a dock for the interval ``[arrived_at, departed_at)``, which may span midnight.
    """
    tables = open_tables(spark, data_dir)
    visits = tables.read(
        "silver_dock_activity", "warehouse_id", "arrived_at", "departed_at"
    )
    daily_peaks = (
        _hourly_peak_occupancy(
            visits.filter("warehouse_id IS NOT NULL AND departed_at > arrived_at")
        )
        .groupBy("warehouse_id", F.to_date("hour").alias("activity_date"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.max("trucks").alias("peak_trucks"),
            F.expr("min_by(peak_at, (-trucks, peak_at))").alias("peak_at"),
        )
    )
    dock_capacity = tables.read("gold_dim_warehouse", "warehouse_id", "num_docks")
    return lookup(daily_peaks, dock_capacity, "warehouse_id").withColumn(
        "peak_share", ratio("peak_trucks", "num_docks")
    )


def _hourly_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return peak ``trucks`` and its earliest timestamp per warehouse and hour with an arrival.

    Occupancy is a running sum of arrivals minus departures, measured at each arrival. The sum is
    partitioned by hour and offset by the totals of earlier hours, so no single task processes a
    warehouse's full event history.
    """
    deltas = (
        visits.selectExpr(
            "*", "stack(2, arrived_at, 1, departed_at, -1) AS (time, step)"
        )
        .groupBy("warehouse_id", "time")
        .agg(F.sum("step").alias("change"), count_where("step > 0").alias("arrivals"))
        .withColumn("hour", F.date_trunc("hour", "time"))
    )
    hour_window = Window.partitionBy("warehouse_id", "hour").orderBy("time")
    hourly = (
        deltas.withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("warehouse_id", "hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("arrivals").alias("arrivals"),
            F.expr("max(rise) FILTER (WHERE arrivals > 0)").alias("rise"),
            F.expr("min_by(time, (-rise, time)) FILTER (WHERE arrivals > 0)").alias(
                "peak_at"
            ),
        )
    )
    closing_occupancy = F.sum("change").over(
        Window.partitionBy("warehouse_id").orderBy("hour")
    )
    peak_occupancy = closing_occupancy + F.expr("rise - change")
    return hourly.withColumn("trucks", peak_occupancy).filter("arrivals > 0")
