"""Latest device state and device sessionization, independent of event arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import count_where
from strata.operators.joins import broadcast_if_small, having_key, lacking_key
from strata.operators.layout import Layout, rebalance
from strata.operators.merge import merge_partial_aggregates
from strata.operators.sessions import merge_sessions, build_partial_sessions
from strata.plans.telemetry import with_valid_event_time
from strata.session import cached
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import INGESTED_AT, STATE
from strata.sources.table import with_loaded_at
from strata.streaming.runtime import (
    TRIGGER_INTERVAL,
    Batch,
    read_backlog,
    compact_when_due,
    start,
)

DEVICE_STATE = "gold_device_state"
DEVICE_SESSIONS = "gold_device_sessions"

SESSION_GAP = timedelta(minutes=15)

# Devices are hash-partitioned by id. The bucket count must not change once a table exists.
_DEVICE_BUCKETS = 32

# Sort order for picking a device's latest event. Columns after the id break ties among duplicates.
_RECENCY_ORDER = (
    "event_time",
    "event_id",
    INGESTED_AT,
    "device_type",
    "warehouse_id",
    "zone",
    "event_type",
    "event_timestamp",
    "speed_mph",
    "battery_pct",
)
_SESSION_COUNTS = ("total_events", "idle_count", "move_count", "alert_count")


def _device_events(events: DataFrame) -> DataFrame:
    return with_valid_event_time(events.filter("device_id IS NOT NULL"))


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("device_id", "bucket").agg(
        F.max(STATE).alias(STATE),
        F.sum("total_events").alias("total_events"),
        F.max("last_alert_at").alias("last_alert_at"),
    )


def _merge_and_unpack_states(states: DataFrame) -> DataFrame:
    return _merge_states(states).selectExpr(
        "device_id",
        f"{STATE}.event_time AS last_seen",
        *(
            f"{STATE}.{column}"
            for column in ("warehouse_id", "zone", "event_type", "battery_pct")
        ),
        "total_events",
        "last_alert_at",
        STATE,
        "bucket",
    )


def start_device_state(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Upsert each device's latest location, activity and battery level into ``gold_device_state``.

    Only devices present in a batch are re-aggregated. Other devices in the same buckets are copied
    without a shuffle, and unaffected buckets are not rewritten.
    """
    table = lake.table(DEVICE_STATE)
    event_states = _device_events(events).selectExpr(
        "device_id",
        f"struct({', '.join(_RECENCY_ORDER)}) AS {STATE}",
        "1 AS total_events",
        "if(event_type = 'ALERT', event_time, NULL) AS last_alert_at",
        f"pmod(hash(device_id), {_DEVICE_BUCKETS}) AS bucket",
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not batch.is_pending(table):
            return
        with cached(_merge_states(batch_df)) as updates:
            table.create(
                with_loaded_at(_merge_and_unpack_states(updates)).schema, "bucket"
            )
            folders = table.folders_for(updates)
            existing = table.read(folders)
            ids = broadcast_if_small(updates.select("device_id"))
            states = (
                having_key(existing, ids).select(updates.columns).unionByName(updates)
            )
            merged = rebalance(
                with_loaded_at(_merge_and_unpack_states(states)), "bucket"
            )
            table.swap(
                folders, lacking_key(existing, ids).unionByName(merged), **batch.marks
            )
        compact_when_due(table, batch)

    return start(event_states, lake, DEVICE_STATE, process_batch, interval)


def catch_up_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event backlog and return the state of every device."""
    events, lake = read_backlog(spark, data_dir)
    start_device_state(events, lake, interval=None).awaitTermination()
    return lake.read(DEVICE_STATE).drop("bucket")


def _build_partial_device_sessions(events: DataFrame) -> DataFrame:
    measures = [
        F.count("*").alias("total_events"),
        count_where("event_type = 'IDLE'").alias("idle_count"),
        count_where("event_type = 'MOVE'").alias("move_count"),
        count_where("event_type = 'ALERT'").alias("alert_count"),
        F.min("battery_pct").alias("min_battery_pct"),
    ]
    return build_partial_sessions(
        events, "device_id", "event_time", SESSION_GAP, measures
    )


def _merge_device_sessions(device_spells: DataFrame) -> DataFrame:
    measures = [
        *(F.sum(column).alias(column) for column in _SESSION_COUNTS),
        F.min("min_battery_pct").alias("min_battery_pct"),
    ]
    sessions = merge_sessions(device_spells, "device_id", SESSION_GAP, measures)
    # Sessions are partitioned by start date. The few that run past the next day go in the null
    # partition, which limits the lookback for a new partial session to one day.
    is_short = F.datediff("session_end", "session_start") <= 1
    return sessions.withColumn(
        "session_date", F.when(is_short, F.to_date("session_start"))
    )


def _candidate_session_dates(new_spells: DataFrame) -> DataFrame:
    """Return the ``session_date`` partitions that new partial sessions could merge with."""
    gap = f"INTERVAL {SESSION_GAP.total_seconds()} SECONDS"
    dates = f"sequence(date(session_start - {gap}) - 1, date(session_end + {gap}))"
    return new_spells.selectExpr(
        f"explode(array_append({dates}, date(NULL))) AS session_date"
    )


def start_device_sessions(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Sessionize events into ``gold_device_sessions``. A gap of over 15 minutes ends a session.

    Sessions are never finalized: a late event may extend one or merge two.
    """
    table = lake.table(DEVICE_SESSIONS)
    readings = _device_events(events).select(
        "device_id", "event_time", "event_type", "battery_pct"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_pending(table):
            partials = _build_partial_device_sessions(batch_df)
            layout = Layout("session_date")
            merge_partial_aggregates(
                table,
                partials,
                _merge_device_sessions,
                layout,
                _candidate_session_dates,
                **batch.marks,
            )

    return start(readings, lake, DEVICE_SESSIONS, process_batch, interval)


def catch_up_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event backlog and return all sessions, including open ones."""
    events, lake = read_backlog(spark, data_dir)
    start_device_sessions(events, lake, interval=None).awaitTermination()
    return lake.read(DEVICE_SESSIONS).drop("session_date")
