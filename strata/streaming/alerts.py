"""Alert rate per warehouse region over a one-hour window that slides every 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import count_where, ratio
from strata.operators.joins import lookup
from strata.operators.layout import Layout
from strata.operators.merge import merge_partial_aggregates
from strata.plans.catalog import TableProvider, open_tables
from strata.plans.telemetry import with_valid_event_time
from strata.sources.lakehouse import Lakehouse
from strata.streaming.runtime import TRIGGER_INTERVAL, Batch, read_backlog, start

REGION_ALERTS = "gold_kpi_region_alerts"

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def _partial_window_counts(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate by warehouse and 15-minute interval, then expand each to its four sliding windows.

    Pre-aggregating means the region lookup and the 4x row expansion apply to a few aggregate rows
    rather than to every event.
    """
    interval_start = F.window("event_time", WINDOW_SLIDE)["start"].alias(
        "quarter_start"
    )
    interval_counts = events.groupBy(interval_start, "warehouse_id").agg(
        F.count("*").alias("total_events"),
        count_where("event_type = 'ALERT'").alias("alert_count"),
        F.min("battery_pct").alias("min_battery_pct"),
    )
    return (
        lookup(interval_counts, regions, "warehouse_id")
        .withColumn("span", F.window("quarter_start", WINDOW_LENGTH, WINDOW_SLIDE))
        .selectExpr(
            "span.start AS window_start",
            "span.end AS window_end",
            "date(span.start) AS window_date",
            "region",
            "total_events",
            "alert_count",
            "min_battery_pct",
        )
    )


def _merge_window_counts(shares: DataFrame) -> DataFrame:
    return shares.groupBy("window_start", "window_end", "window_date", "region").agg(
        F.sum("total_events").alias("total_events"),
        F.sum("alert_count").alias("alert_count"),
        ratio("sum(alert_count)", "sum(total_events)").alias("alert_rate"),
        F.min("min_battery_pct").alias("min_battery_pct"),
    )


def start_region_alerts(
    events: DataFrame,
    lake: Lakehouse,
    interval: str | None = TRIGGER_INTERVAL,
    dimensions: TableProvider | None = None,
) -> StreamingQuery:
    """Upsert sliding-window alert metrics into ``gold_kpi_region_alerts``.

    Open windows and late events are included. Regions are reloaded for each micro-batch, from
    ``dimensions`` if given or else the lakehouse. Unknown warehouses count under a null region.
    """
    table = lake.table(REGION_ALERTS)
    required_columns = ("event_time", "warehouse_id", "event_type", "battery_pct")
    readings = with_valid_event_time(events).select(*required_columns)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_pending(table):
            regions = (dimensions or lake).read(
                "gold_dim_warehouse", "warehouse_id", "region"
            )
            partials = _partial_window_counts(batch_df, regions)
            merge_partial_aggregates(
                table,
                partials,
                _merge_window_counts,
                Layout("window_date"),
                **batch.marks,
            )

    return start(readings, lake, REGION_ALERTS, process_batch, interval)


def catch_up_region_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event backlog and return all windows for every region."""
    events, lake = read_backlog(spark, data_dir)
    dimensions = open_tables(spark, data_dir)
    start_region_alerts(
        events, lake, interval=None, dimensions=dimensions
    ).awaitTermination()
    return lake.read(REGION_ALERTS).drop("window_date")
