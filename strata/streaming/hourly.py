"""Hourly telemetry aggregates, in two forms that trade off completeness and immutability.

The *rollup* appends each window once the watermark passes it and never updates it; events that
arrive later are counted as dropped in a separate table. The *live* table exposes every window
immediately and updates it however late an event arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions import count_where
from strata.jobs.maintenance import optimize
from strata.operators.layout import Layout
from strata.operators.merge import merge_partial_aggregates
from strata.operators.unions import union_all
from strata.plans import telemetry
from strata.plans.catalog import HOURLY_TABLE
from strata.plans.telemetry import ALLOWED_LATENESS, DEVICE_LOCATION_COLUMNS
from strata.session import cached
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import INGESTED_AT, STATE
from strata.sources.table import Table
from strata.streaming.runtime import (
    TRIGGER_INTERVAL,
    Batch,
    append_batch,
    read_backlog,
    start,
)

LIVE_HOURLY_TABLE = "gold_kpi_iot_live"
DROPPED_EVENTS = "gold_kpi_iot_dropped"

# The hour of the day (UTC) at which the daily load ingests the exports.
_DAILY_LOAD_HOUR = 6

# The schema is explicit because dashboards are built on the rollup table before it has rows.
HOURLY_SCHEMA = """
    window_start timestamp, window_end timestamp,
    device_id string, device_type string, warehouse_id string, zone string,
    total_events bigint, avg_speed_mph double, max_speed_mph double,
    avg_battery_pct double, min_battery_pct double, avg_temp_f double, total_carrying_qty bigint,
    alert_count bigint, idle_count bigint, move_count bigint, alert_rate double,
    date_key int, event_hour int, _loaded_at timestamp
"""
_DROPPED_SCHEMA = """
    delivered_at timestamp, warehouse_id string,
    total_events bigint, dropped_events bigint, dropped_alerts bigint, _loaded_at timestamp
"""


def _with_watermark_clock(events: DataFrame) -> DataFrame:
    # The watermark starts at the Unix epoch, so Spark would drop earlier events as late. Clamp them
    # to the first watermark window; they are still grouped by their actual hour.
    clamped_time = F.greatest("event_time", F.timestamp_seconds(F.lit(0)))
    return telemetry.with_valid_event_time(events).withColumn("clock", clamped_time)


def hourly_windows(events: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Return a stream of completed hourly windows. Spark keeps state only for open windows."""
    totals = (
        _with_watermark_clock(events)
        .withColumn("window_start", F.date_trunc("hour", "event_time"))
        .withWatermark("clock", lateness)
        .groupBy(F.window("clock", "1 hour"), "window_start", *DEVICE_LOCATION_COLUMNS)
        .agg(*telemetry.partial_aggregate_exprs())
    )
    return telemetry.build_hourly_rows(totals).drop(STATE)


def start_hourly_rollup(
    events: DataFrame,
    lake: Lakehouse,
    interval: str | None = TRIGGER_INTERVAL,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each completed window once to ``gold_kpi_iot_stream``, creating the table if needed.

    Events that arrive after their window has closed are counted; see ``dropped_events``.
    """
    windows = hourly_windows(events, lateness)
    table = lake.table(HOURLY_TABLE)
    dropped = lake.table(DROPPED_EVENTS)
    table.create(StructType.fromDDL(HOURLY_SCHEMA))
    dropped.create(StructType.fromDDL(_DROPPED_SCHEMA))
    # Spark does not report which events it drops, so a small audit row for each event bypasses the
    # aggregation in the same batch.
    offset = f"INTERVAL {_DAILY_LOAD_HOUR} HOURS"
    audit_rows = _with_watermark_clock(events).selectExpr(
        f"date_trunc('day', {INGESTED_AT} - {offset}) + {offset} + INTERVAL 1 DAY AS delivered_at",
        "warehouse_id",
        "event_type = 'ALERT' AS is_alert",
        "clock",
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Aggregate the audit rows first, so only the counts and completed windows are cached.
        aggregated = _aggregate_batch_stats(
            batch_df, _batch_watermark_sql(dropped, batch, lateness)
        )
        with cached(
            aggregated.coalesce(lake.spark.sparkContext.defaultParallelism)
        ) as stats:
            # Spark commits state only when the batch output is consumed, so run this on replay too.
            latest_ms, num_windows = stats.selectExpr(
                "unix_millis(max(clock))", "count(completed)"
            ).first()
            if batch.is_pending(table) and num_windows:
                append_batch(
                    table, stats.filter("clock IS NULL").select("completed.*"), batch
                )
            if batch.is_pending(dropped) and latest_ms is not None:
                counts = stats.filter("clock IS NOT NULL").drop("completed", "clock")
                previous_ms = dropped.version().marks.get("newest", 0)
                marks = {
                    "newest": max(latest_ms, previous_ms),
                    "newest_before": previous_ms,
                }
                append_batch(dropped, counts, batch, **marks)

    completed = windows.select(F.struct("*").alias("completed"))
    return start(
        union_all([completed, audit_rows]), lake, HOURLY_TABLE, process_batch, interval
    )


def _batch_watermark_sql(dropped: Table, batch: Batch, lateness: str) -> str:
    """Return a SQL expression for the watermark used to drop late events in a batch.

    Spark closes windows one batch after the events that advance the watermark, and starts dropping
    their late events one batch after that. The table's marks track the maximum event time with the
    same lag.
    """
    marks = dropped.version().marks
    is_next_batch = marks.get("batch") == batch.number - 1
    max_event_time_ms = marks.get("newest_before" if is_next_batch else "newest", 0)
    return f"timestamp_millis({max_event_time_ms}) - INTERVAL {lateness}"


def _aggregate_batch_stats(batch_df: DataFrame, watermark: str) -> DataFrame:
    """Aggregate audit rows into counts and a maximum ``clock``, preserving completed windows."""
    is_dropped = f"clock < date_trunc('hour', {watermark})"
    return batch_df.groupBy("completed", "delivered_at", "warehouse_id").agg(
        F.count("*").alias("total_events"),
        count_where(is_dropped).alias("dropped_events"),
        count_where(f"is_alert AND {is_dropped}").alias("dropped_alerts"),
        F.max("clock").alias("clock"),
    )


def dropped_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return how many events the rollup received and how many it dropped as late.

    Counts are grouped by warehouse and by the first daily load after each event's export.
    """
    batch_counts = Lakehouse.open(spark, lake_dir).read(DROPPED_EVENTS)
    sums = (F.sum(column).alias(column) for column in batch_counts.columns[2:])
    return batch_counts.groupBy("delivered_at", "warehouse_id").agg(*sums)


def catch_up_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event backlog by hour and return all windows completed so far."""
    events, lake = read_backlog(spark, data_dir)
    start_hourly_rollup(events, lake, interval=None).awaitTermination()
    return lake.read(HOURLY_TABLE)


def stop_and_compact(rollup: StreamingQuery, lake: Lakehouse) -> None:
    """Stop the rollup and compact its table, clustering by hour and warehouse.

    Open windows remain in the checkpoint and the table keeps its batch mark, so
    ``start_hourly_rollup`` can resume without losing or duplicating a window.
    """
    rollup.stop()
    rollup.awaitTermination()
    optimize(lake, [HOURLY_TABLE])


def start_live_hours(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Upsert the hourly windows affected by each micro-batch into ``gold_kpi_iot_live``.

    With unbounded lateness, streaming state could never be evicted. The table stores the unrounded
    totals instead, and only the affected date partitions are read and rewritten.
    """
    table = lake.table(LIVE_HOURLY_TABLE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_pending(table):
            partials = telemetry.drop_derived_metrics(
                telemetry.hourly_summary(batch_df)
            )
            merge_partial_aggregates(
                table,
                partials,
                telemetry.merge_hours,
                Layout("date_key"),
                **batch.marks,
            )

    return start(events, lake, LIVE_HOURLY_TABLE, process_batch, interval)
