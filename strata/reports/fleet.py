"""Dashboards and spot checks on the telemetry marts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import instant
from strata.operators.unions import union_all
from strata.plans.catalog import DEFAULT_AS_OF, HOURLY_TABLE, open_tables
from strata.plans.telemetry import DEVICE_LOCATION_COLUMNS


def latest_windows(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the latest rows of the hourly table as a quick stream freshness check."""
    hourly = open_tables(spark, data_dir).read(
        HOURLY_TABLE,
        "window_start",
        "window_end",
        *DEVICE_LOCATION_COLUMNS,
        "total_events",
        "avg_speed_mph",
        "avg_battery_pct",
        "alert_count",
        "alert_rate",
        "event_hour",
    )
    return hourly.orderBy(F.desc("window_start"), *DEVICE_LOCATION_COLUMNS).limit(rows)


def alert_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours_back: int = 24,
) -> DataFrame:
    """Aggregate alerts and battery levels by warehouse, zone and hour.

    Includes windows starting no earlier than ``hours_back`` hours before ``as_of``.
    ``avg_battery`` weights all devices equally, regardless of reporting frequency.
    """
    hourly = open_tables(spark, data_dir).read(HOURLY_TABLE)
    total_alerts = F.sum("alert_count")
    total_events = F.sum("total_events")
    # Scale to whole hundredths so the sum is exact and halfway values round deterministically.
    avg_battery_scaled = F.expr("avg(rint(avg_battery_pct * 100))")
    return (
        hourly.filter(
            F.col("window_start") >= instant(as_of - timedelta(hours=hours_back))
        )
        .groupBy("warehouse_id", "zone", "window_start", "event_hour")
        .agg(
            total_alerts.alias("total_alerts"),
            total_events.alias("total_events"),
            F.round(total_alerts / total_events * 100, 2).alias("alert_rate_pct"),
            (F.round(avg_battery_scaled) / 100).alias("avg_battery"),
            F.min("min_battery_pct").alias("lowest_battery"),
        )
        .orderBy(
            F.desc("window_start"), F.desc("alert_rate_pct"), "warehouse_id", "zone"
        )
    )


def batch_vs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts and date ranges of the daily mart and the hourly table."""
    tables = open_tables(spark, data_dir)
    marts = (
        ("Batch (daily grain)", "gold_kpi_iot_summary", "event_date"),
        ("Stream (hourly grain)", HOURLY_TABLE, "window_start"),
    )
    return union_all(
        tables.read(table_name).selectExpr(
            f"'{source}' AS source",
            "count(*) AS rows",
            f"date(min({time_column})) AS earliest",
            f"date(max({time_column})) AS latest",
        )
        for source, table_name, time_column in marts
    )
