"""Event ingestion: the append-only log, deduplication and quarantine."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import parse_timestamp
from strata.operators.dedup import earliest_per_key
from strata.operators.joins import broadcast_if_small, having_key
from strata.operators.layout import Layout, rebalance
from strata.operators.merge import merge_partial_aggregates
from strata.plans.bronze import drop_null_keys
from strata.session import cached
from strata.sources.files import Folder
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import INGESTED_AT
from strata.sources.table import Table, with_loaded_at
from strata.streaming.runtime import (
    DELIVERY_PREFIX,
    EVENT_LOG,
    EVENTS,
    TRIGGER_INTERVAL,
    Batch,
    append_batch,
    read_backlog,
    compact_when_due,
    start,
)

UNIQUE_EVENTS = "silver_iot_events"
QUARANTINE = "silver_iot_quarantine"
ARRIVAL_COUNTS = "gold_kpi_iot_arrivals"

ON_TIME_LAG = timedelta(hours=1)

# Deduplicated events are partitioned by id range. Ranges wrap around, which caps the partition
# count even for random ids. Neither value may change once a table exists.
IDS_PER_RANGE = 2**22
_ID_RANGES = 4096


def start_event_log(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append each incoming event with a non-null key to the bronze event log exactly once.

    Downstream streams read the log's folders, so each batch is written to a staging folder and then
    renamed. A replayed batch gets the same final folder name.
    """
    table = lake.table(EVENT_LOG)
    table.create(with_loaded_at(events).schema)
    root = Folder(lake.spark, table.path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not batch.is_pending(table):
            return
        batch_dir = f"{DELIVERY_PREFIX}{batch.number:012d}"
        if not root.exists(batch_dir):
            staging_dir = f"load=draft-{uuid.uuid4().hex}"
            with_loaded_at(batch_df).write.parquet(root / staging_dir)
            root.rename(staging_dir, batch_dir)
        table.attach(batch_dir, **batch.marks)
        compact_when_due(table, batch)

    return start(drop_null_keys(events), lake, EVENT_LOG, process_batch, interval)


def _with_ingest_date(events: DataFrame) -> DataFrame:
    return events.withColumn("ingest_date", F.to_date(INGESTED_AT))


def start_deduplication(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Deduplicate events into ``silver_iot_events``, keeping the earliest export of each.

    Duplicates can arrive arbitrarily late, so events are checked against the table rather than
    streaming state. The table is partitioned by id range, and a batch reads only matching ranges.
    """
    table = lake.table(UNIQUE_EVENTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not batch.is_pending(table):
            return
        id_range = F.expr(f"int(pmod(event_id DIV {IDS_PER_RANGE}, {_ID_RANGES}))")
        deduplicated = earliest_per_key(batch_df, "event_id", INGESTED_AT)
        with cached(deduplicated.withColumn("id_range", id_range)) as incoming:
            table.create(with_loaded_at(incoming).schema, "id_range")
            _upsert_earliest_events(table, incoming, batch)
        compact_when_due(table, batch)

    return start(events, lake, UNIQUE_EVENTS, process_batch, interval)


def _upsert_earliest_events(table: Table, incoming: DataFrame, batch: Batch) -> None:
    """Append new events, rewriting a partition only if an incoming duplicate may be earlier.

    The duplicate check reads only stored ids and ingestion timestamps, filtered by incoming ids.
    """
    candidates = table.read(table.folders_for(incoming))
    matched = having_key(
        candidates, broadcast_if_small(incoming.select("event_id"))
    ).select("event_id", F.col(INGESTED_AT).alias("stored_at"))
    upserts = incoming.join(matched, "event_id", "left").filter(
        f"({INGESTED_AT} > stored_at) IS NOT TRUE"
    )
    with cached(upserts):
        stale_folders = table.folders_for(upserts.filter("stored_at IS NOT NULL"))
        merged = table.read(stale_folders).unionByName(
            with_loaded_at(upserts.drop("stored_at"))
        )
        merged = (
            earliest_per_key(merged, "event_id", INGESTED_AT)
            if stale_folders
            else merged
        )
        sorted_df = rebalance(merged, "id_range").sortWithinPartitions(
            "id_range", "event_id"
        )
        table.swap(stale_folders, sorted_df, **batch.marks)


def catch_up_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event backlog and return all unique events."""
    events, lake = read_backlog(spark, data_dir)
    start_deduplication(events, lake, interval=None).awaitTermination()
    return lake.read(UNIQUE_EVENTS, *EVENTS.columns)


def with_arrival_status(events: DataFrame) -> DataFrame:
    """Drop events with null keys, then add the event-to-export lag and the arrival status."""
    lag = F.unix_micros(INGESTED_AT) - F.unix_micros(parse_timestamp("event_timestamp"))
    arrival_status = F.expr(f"""CASE
            WHEN lag_micros IS NULL THEN 'no_time'
            WHEN lag_micros < 0 THEN 'future'
            WHEN lag_micros > {ON_TIME_LAG // timedelta(microseconds=1)} THEN 'late'
            ELSE 'on_time'
        END""")
    lag_seconds = F.expr("(lag_micros - pmod(lag_micros, 1000000)) DIV 1000000")
    return (
        _with_ingest_date(drop_null_keys(events))
        .withColumn("lag_micros", lag)
        .withColumns({"arrival": arrival_status, "lag_seconds": lag_seconds})
        .drop("lag_micros")
    )


def drop_future_events(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Drop events timestamped more than ``tolerance`` after their export.

    A single such event could advance the watermark so far that all subsequent events count as late.
    """
    is_future = parse_timestamp("event_timestamp") > F.col(INGESTED_AT) + F.lit(
        tolerance
    )
    return events.filter(~is_future.eqNullSafe(True))


def _merge_arrival_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ingest_date", "warehouse_id", "arrival").agg(
        F.sum("total_events").alias("total_events"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def start_quarantine(
    events: DataFrame, lake: Lakehouse, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Quarantine late, future-dated and undated events, and count all events by arrival status.

    Each table has its own batch mark, so a failure between the two writes causes no duplicates.
    """
    quarantine = lake.table(QUARANTINE)
    counts = lake.table(ARRIVAL_COUNTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_pending(quarantine):
            append_batch(quarantine, batch_df.filter("arrival <> 'on_time'"), batch)
        if batch.is_pending(counts):
            event_counts = batch_df.selectExpr(
                "*", "1 AS total_events", "lag_seconds AS max_lag_seconds"
            )
            partials = _merge_arrival_counts(event_counts)
            layout = Layout("ingest_date")
            merge_partial_aggregates(
                counts, partials, _merge_arrival_counts, layout, **batch.marks
            )

    return start(with_arrival_status(events), lake, QUARANTINE, process_batch, interval)


def catch_up_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the event backlog and return counts by export date, warehouse and arrival status."""
    events, lake = read_backlog(spark, data_dir)
    start_quarantine(events, lake, interval=None).awaitTermination()
    return lake.read(ARRIVAL_COUNTS)
