"""Device telemetry rollups, shared by the daily mart and the streaming jobs.

A rollup is computed in two steps. *Partial aggregates* are sums, counts, minimums and maximums,
which can be merged as more events arrive. *Metrics* are the published, rounded averages and rates
derived from them. Incrementally updated tables store both in each row, so old events never need to
be reread.

Events are not deduplicated, and a null device, warehouse or zone is a valid grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import date_key, parse_date, parse_timestamp, rounded_mean
from strata.plans.bronze import drop_null_keys
from strata.sources.schemas import STATE

DEVICE_LOCATION_COLUMNS = ("device_id", "device_type", "warehouse_id", "zone")
ALLOWED_LATENESS = "1 hour"

# Column name -> (aggregate expression over events, function that merges partial results).
_PARTIAL_AGGREGATES = {
    "total_events": ("count(*)", "sum"),
    "speed_sum": ("sum(speed_mph)", "sum"),
    "speed_readings": ("count(speed_mph)", "sum"),
    "speed_max": ("max(speed_mph)", "max"),
    "battery_sum": ("sum(battery_pct)", "sum"),
    "battery_readings": ("count(battery_pct)", "sum"),
    "battery_min": ("min(battery_pct)", "min"),
    "temperature_sum": ("sum(temperature_f)", "sum"),
    "temperature_readings": ("count(temperature_f)", "sum"),
    "total_carrying_qty": ("sum(carrying_qty)", "sum"),
    "alert_count": ("count_if(event_type = 'ALERT')", "sum"),
    "idle_count": ("count_if(event_type = 'IDLE')", "sum"),
    "move_count": ("count_if(event_type = 'MOVE')", "sum"),
}


def partial_aggregate_exprs() -> list[Column]:
    """Return the expressions that compute partial aggregates for a group of events."""
    return [
        F.expr(f"{agg_expr} AS {name}")
        for name, (agg_expr, _) in _PARTIAL_AGGREGATES.items()
    ]


def _merge_partial_aggregates(rows: DataFrame, period_column: str) -> DataFrame:
    """Merge a rollup's stored partial aggregates into one row per device, location and period."""
    merge_exprs = (
        F.expr(f"{merge_fn}({STATE}.{name}) AS {name}")
        for name, (_, merge_fn) in _PARTIAL_AGGREGATES.items()
    )
    return rows.groupBy(*DEVICE_LOCATION_COLUMNS, period_column).agg(*merge_exprs)


def _metric_exprs() -> dict[str, Column]:
    return {
        "total_events": F.col("total_events"),
        "avg_speed_mph": rounded_mean("speed_sum", "speed_readings", 2),
        "max_speed_mph": F.round("speed_max", 2),
        "avg_battery_pct": rounded_mean("battery_sum", "battery_readings", 2),
        "min_battery_pct": F.round("battery_min", 2),
        "avg_temp_f": rounded_mean("temperature_sum", "temperature_readings", 2),
        "total_carrying_qty": F.col("total_carrying_qty"),
        "alert_count": F.col("alert_count"),
        "idle_count": F.col("idle_count"),
        "move_count": F.col("move_count"),
        "alert_rate": F.expr("round(alert_count / total_events, 4)"),
    }


def _metric_columns() -> list[Column]:
    return [metric.alias(name) for name, metric in _metric_exprs().items()]


def drop_derived_metrics(rollup_df: DataFrame) -> DataFrame:
    """Drop the metric columns, which are not needed to merge rollup rows."""
    return rollup_df.drop(*_metric_exprs())


def _state_struct() -> Column:
    return F.expr(f"struct({', '.join(_PARTIAL_AGGREGATES)}) AS {STATE}")


def with_valid_event_time(events_df: DataFrame) -> DataFrame:
    """Add ``event_time``, keeping only events with a non-null key and a parseable timestamp."""
    # The generator blocks predicate pushdown, which would parse each timestamp a second time.
    event_time = F.explode(F.array(parse_timestamp("event_timestamp")))
    return (
        drop_null_keys(events_df)
        .withColumn("event_time", event_time)
        .filter("event_time IS NOT NULL")
    )


def daily_summary(raw_iot_events: DataFrame) -> DataFrame:
    """Aggregate events by device, location and day. Invalid timestamps get a null date."""
    event_date = parse_date("event_timestamp").alias("event_date")
    return _build_daily_rows(
        drop_null_keys(raw_iot_events)
        .groupBy(*DEVICE_LOCATION_COLUMNS, event_date)
        .agg(*partial_aggregate_exprs())
    )


def merge_days(rows: DataFrame) -> DataFrame:
    """Merge daily summaries of disjoint event sets into one row per device, location and day."""
    return _build_daily_rows(_merge_partial_aggregates(rows, "event_date"))


def _build_daily_rows(aggregates_df: DataFrame) -> DataFrame:
    event_date_key = date_key("event_date").alias("date_key")
    return aggregates_df.select(
        *DEVICE_LOCATION_COLUMNS,
        "event_date",
        event_date_key,
        *_metric_columns(),
        _state_struct(),
    )


def hourly_summary(events_df: DataFrame) -> DataFrame:
    """Aggregate events by device, location and hour, excluding those without a valid timestamp."""
    window_start = F.date_trunc("hour", "event_time").alias("window_start")
    return build_hourly_rows(
        with_valid_event_time(events_df)
        .groupBy(*DEVICE_LOCATION_COLUMNS, window_start)
        .agg(*partial_aggregate_exprs())
    )


def merge_hours(rows: DataFrame) -> DataFrame:
    """Merge hourly summaries of disjoint event sets into one row per device, location and hour."""
    return build_hourly_rows(_merge_partial_aggregates(rows, "window_start"))


def build_hourly_rows(aggregates_df: DataFrame) -> DataFrame:
    """Build hourly table rows from partial aggregates keyed by ``window_start``."""
    return aggregates_df.select(
        "window_start",
        F.expr("window_start + INTERVAL 1 HOUR").alias("window_end"),
        *DEVICE_LOCATION_COLUMNS,
        *_metric_columns(),
        date_key("window_start").alias("date_key"),
        F.hour("window_start").alias("event_hour"),
        _state_struct(),
    )


def watermark(events_df: DataFrame) -> Column:
    """Return the final watermark: the maximum event time minus the allowed lateness."""
    max_event_time = (
        drop_null_keys(events_df)
        .select(F.max(parse_timestamp("event_timestamp")))
        .scalar()
    )
    return max_event_time - F.expr(f"INTERVAL {ALLOWED_LATENESS}")


def completed_hours(raw_iot_events: DataFrame) -> DataFrame:
    """Compute in batch the rows the hourly stream appends if all events are available up front."""
    is_complete = F.col("window_end") <= watermark(raw_iot_events)
    return hourly_summary(raw_iot_events).filter(is_complete).drop(STATE)
