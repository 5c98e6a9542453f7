"""Streaming tests: output tables must not depend on input batching or crash timing."""

import os
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from strata.jobs.load import Load
from strata.jobs.maintenance import compact
from strata.plans.catalog import HOURLY_TABLE, open_tables
from strata.quality.reconciliation import telemetry_reconciliation
from strata.sources.files import Folder
from strata.sources.lakehouse import Lakehouse
from strata.sources.table import Table, partition_of
from strata.streaming import alerts, devices, hourly, intake, runtime
from strata.streaming.runtime import EVENT_LOG, read_events
from tests.compare import assert_matches_sql, assert_results_equal, collect_sorted
from tests.exports import land_csv, generate_edge_case_records, records

# Reference SQL query -> (job, output table, partition column to drop if it is internal).
ORDER_INDEPENDENT_JOBS = {
    "all_hours": (hourly.start_live_hours, hourly.LIVE_HOURLY_TABLE),
    "first_event_copies": (
        intake.start_deduplication,
        intake.UNIQUE_EVENTS,
        "id_range",
    ),
    "arrival_counts": (intake.start_quarantine, intake.ARRIVAL_COUNTS),
    "region_alerts": (alerts.start_region_alerts, alerts.REGION_ALERTS, "window_date"),
    "device_states": (devices.start_device_state, devices.DEVICE_STATE, "bucket"),
    "device_sessions": (
        devices.start_device_sessions,
        devices.DEVICE_SESSIONS,
        "session_date",
    ),
}


@pytest.fixture
def deliver(spark, tmp_path, lake):
    """Return a helper that lands one file per event list and runs a job, one file per batch."""

    def run_stream(start_job, *batches):
        for events in batches:
            land_csv(tmp_path / "landing", raw_iot_events=events)
        query = start_job(
            read_events(spark, str(tmp_path / "landing")), lake, interval=None
        )
        query.awaitTermination()
        return query

    return run_stream


def make_events_at(*times):
    """Build events for one device at the given ``dd HH:mm`` times in December 2025."""
    rows = (
        (event_id, "DEV-1", f"2025-12-{time}:00") for event_id, time in enumerate(times)
    )
    return records("event_id device_id event_timestamp", *rows)


def read_hourly_counts(lake):
    return collect_sorted(lake.read(HOURLY_TABLE), "event_hour", "total_events")


@pytest.mark.parametrize("sql", ORDER_INDEPENDENT_JOBS)
def test_output_matches_sql_after_out_of_order_batches_and_crashes(
    lake, deliver, crash, odd_export, odd_lake, sql
):
    start_job, table, *internal_columns = ORDER_INDEPENDENT_JOBS[sql]
    lake.table("gold_dim_warehouse").overwrite(odd_lake.read("gold_dim_warehouse"))
    events = generate_edge_case_records()["raw_iot_events"]

    deliver(start_job, events[0::3])
    with crash(table):
        deliver(start_job, events[1::3])
    with crash(table, after=True):
        deliver(start_job)
    deliver(start_job, [], events[2::3])

    assert_matches_sql(lake.read(table).drop(*internal_columns), sql, odd_export)


def test_quarantine_stores_each_suspect_event_once_with_reason(lake, deliver, crash):
    times = ["10:00:00", "09:59:59.5", "11:00:00", "11:00:00.5", "no clock"]
    rows = [
        (n, f"2025-12-20 {time}", datetime(2025, 12, 20, 11))
        for n, time in enumerate(times)
    ]
    with crash(intake.ARRIVAL_COUNTS):
        deliver(
            intake.start_quarantine,
            records("event_id event_timestamp _ingested_at", *rows),
        )
    deliver(intake.start_quarantine)
    quarantined = collect_sorted(
        lake.read(intake.QUARANTINE), "event_id", "arrival", "lag_seconds"
    )
    assert quarantined == [(1, "late", 3600), (3, "future", -1), (4, "no_time", None)]


def test_late_event_merges_two_sessions_across_midnight(lake, deliver):
    deliver(
        devices.start_device_sessions,
        make_events_at("20 23:50", "21 00:20", "22 12:00"),
    )
    assert lake.read(devices.DEVICE_SESSIONS).count() == 3
    deliver(devices.start_device_sessions, make_events_at("21 00:05"))
    assert collect_sorted(
        lake.read(devices.DEVICE_SESSIONS), "session_start", "total_events"
    ) == [
        (datetime(2025, 12, 20, 23, 50), 3),
        (datetime(2025, 12, 22, 12), 1),
    ]


@pytest.mark.parametrize("last_day", [10, 11, 12, 15])
def test_session_of_any_length_extends_at_both_ends(lake, deliver, last_day):
    quarter_hours = (
        f"{hour:02}:{minute:02}" for hour in range(24) for minute in (0, 15, 30, 45)
    )
    times = [
        f"{day} {time}" for time in quarter_hours for day in range(10, last_day + 1)
    ]
    deliver(devices.start_device_sessions, make_events_at("01 08:00", *times))
    (unrelated_file,) = (
        f for f in lake.read(devices.DEVICE_SESSIONS).inputFiles() if "12-01/" in f
    )

    later = make_events_at(f"{last_day + 1} 00:00")
    earlier = make_events_at("09 23:45")
    deliver(devices.start_device_sessions, later, earlier)
    assert collect_sorted(lake.read(devices.DEVICE_SESSIONS), "total_events") == [
        (1,),
        (len(times) + 2,),
    ]
    assert unrelated_file in lake.read(devices.DEVICE_SESSIONS).inputFiles()


def test_dropped_future_events_do_not_advance_watermark(lake, deliver):
    def start_filtered_rollup(events_df, lake, interval):
        valid_df = intake.drop_future_events(events_df, timedelta(days=365))
        return hourly.start_hourly_rollup(valid_df, lake, interval)

    future_events = records("event_id event_timestamp", (9, "2099-01-01 00:00:00"))
    deliver(start_filtered_rollup, future_events)
    deliver(start_filtered_rollup, make_events_at("20 08:10", "20 10:00"))
    assert read_hourly_counts(lake) == [(8, 1)]


def test_hourly_window_is_appended_when_watermark_reaches_window_end(lake, deliver):
    deliver(hourly.start_hourly_rollup, make_events_at("20 08:10", "20 09:59"))
    assert read_hourly_counts(lake) == []
    assert len(lake.table(HOURLY_TABLE).read().columns) == 20

    deliver(hourly.start_hourly_rollup, make_events_at("20 10:00", "20 08:20"))
    assert read_hourly_counts(lake) == [(8, 2)]

    query = deliver(hourly.start_hourly_rollup, make_events_at("20 08:30"))
    assert read_hourly_counts(lake) == [(8, 2)]
    assert runtime.get_progress(query)["groups_too_late"] == 1
    assert runtime.get_progress(query)["watermark"].startswith("2025-12-20T09:00")


@pytest.mark.parametrize(
    "after", [False, True], ids=["before-publishing", "after-publishing"]
)
def test_rollup_writes_each_hour_exactly_once_after_crash(lake, deliver, crash, after):
    with crash(HOURLY_TABLE, after):
        deliver(hourly.start_hourly_rollup, make_events_at("20 08:10", "20 10:30"))
    deliver(hourly.start_hourly_rollup, make_events_at("20 10:40", "20 12:00"))
    assert read_hourly_counts(lake) == [(8, 1), (10, 2)]


def test_long_running_rollup_resumes_after_compaction(spark, tmp_path, lake, deliver):
    landing = land_csv(
        tmp_path / "landing", raw_iot_events=make_events_at("20 07:00", "20 09:00")
    )
    query = hourly.start_hourly_rollup(
        read_events(spark, landing), lake, "100 milliseconds"
    )
    query.processAllAvailable()
    land_csv(tmp_path / "landing", raw_iot_events=make_events_at("20 11:10"))
    query.processAllAvailable()

    hourly.stop_and_compact(query, lake)
    assert not query.isActive
    assert len(lake.read(HOURLY_TABLE).inputFiles()) == 1

    deliver(hourly.start_hourly_rollup, make_events_at("20 11:50", "20 13:00"))
    deliver(hourly.start_hourly_rollup)
    assert read_hourly_counts(lake) == [(7, 1), (9, 1), (11, 2)]


def test_rollup_writes_one_file_per_nonempty_batch_and_compacts(
    lake, deliver, monkeypatch
):
    monkeypatch.setattr(runtime, "BATCHES_PER_COMPACTION", 4)
    for day in (20, 21):
        deliver(
            hourly.start_hourly_rollup,
            make_events_at(*(f"{day} {h:02}:00" for h in range(24))),
        )
        assert len(lake.read(HOURLY_TABLE).inputFiles()) == 1
    assert lake.read(HOURLY_TABLE).count() == 46


def test_event_log_consumer_reads_each_event_exactly_once(
    spark, lake, deliver, crash, odd_export, odd_lake
):
    events = generate_edge_case_records()["raw_iot_events"]
    with crash(EVENT_LOG):
        deliver(intake.start_event_log, events[:200])
    devices.catch_up_device_state(spark, lake.path)
    with crash(EVENT_LOG, after=True):
        deliver(intake.start_event_log)
    deliver(intake.start_event_log, events[200:])
    compact(lake.table(EVENT_LOG))

    assert_results_equal(lake.read(EVENT_LOG), odd_lake.read("raw_iot_events"))
    assert_matches_sql(
        devices.catch_up_device_state(spark, lake.path), "device_states", odd_export
    )


def test_stream_fails_when_checkpoint_is_lost(tmp_path, lake, deliver, monkeypatch):
    deliver(devices.start_device_state, make_events_at("20 08:00"))
    monkeypatch.setattr(
        Lakehouse, "checkpoint_path", lambda *_: str(tmp_path / "elsewhere")
    )
    with pytest.raises(Exception, match="another checkpoint"):
        deliver(devices.start_device_state, make_events_at("20 09:00"))
    assert collect_sorted(lake.read(devices.DEVICE_STATE), "total_events") == [(1,)]


def test_file_is_ingested_once_regardless_of_age(tmp_path, lake, deliver):
    deliver(intake.start_event_log, make_events_at("20 08:00"))
    land_csv(tmp_path / "landing", raw_iot_events=make_events_at("01 08:00"))
    last_year = (datetime.now() - timedelta(days=365)).timestamp()
    os.utime(tmp_path / "landing/raw_iot_events/2.csv", (last_year, last_year))
    for _ in range(2):
        deliver(intake.start_event_log)
        assert lake.read(EVENT_LOG).count() == 2


def test_long_running_rollup_processes_backlog_without_data_loss(
    spark, tmp_path, lake, odd_export
):
    events = generate_edge_case_records()["raw_iot_events"]
    for offset in range(12):
        landing = land_csv(tmp_path / "landing", raw_iot_events=events[offset::12])
    lake.register_views()
    query = runtime.start_with_catch_up(hourly.start_hourly_rollup, landing, lake)
    try:
        assert query.isActive
        view_df = spark.table(f"gold.{HOURLY_TABLE}").drop("_loaded_at")
        assert_matches_sql(view_df, "completed_hours", odd_export)
    finally:
        query.stop()


def test_every_event_is_aggregated_or_counted_as_dropped(spark, lake, deliver):
    late = make_events_at("20 08:30", "20 11:30", "20 13:30")
    deliver(hourly.start_hourly_rollup, make_events_at("20 08:10", "20 10:00"))
    deliver(
        hourly.start_hourly_rollup,
        late,
        late,
        make_events_at("20 15:00"),
        late,
        [],
        late,
    )
    query = deliver(hourly.start_hourly_rollup, make_events_at("21 00:00"))

    counts_df = hourly.dropped_events(spark, lake.path)
    ((received, dropped),) = collect_sorted(counts_df, "total_events", "dropped_events")
    finalized = sum(count for _, count in read_hourly_counts(lake))
    pending = 1
    assert received == 16 == finalized + dropped + pending and dropped >= 4
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_reconciliation_detects_late_events_and_stalled_stream(
    spark, tmp_path, lake, deliver
):
    deliver(
        hourly.start_hourly_rollup, make_events_at("19 08:00", "20 08:00", "21 08:00")
    )
    deliver(hourly.start_hourly_rollup, make_events_at("20 09:00"))
    unprocessed = [
        *make_events_at("27 08:00", "28 01:00"),
        {"event_id": 9, "event_timestamp": "N/A"},
    ]
    landing = land_csv(tmp_path / "landing", raw_iot_events=unprocessed)
    Load(lake, open_tables(spark, landing)).replace(
        ["raw_iot_events", "gold_kpi_iot_summary"]
    )

    report_df = telemetry_reconciliation(spark, lake.path)
    assert collect_sorted(
        report_df.selectExpr("day(event_date)", "missing_events", "status")
    ) == [
        (None, 1, "untimed"),
        (19, 0, "equal"),
        (20, 1, "differs"),
        (21, 1, "differs"),
        (27, 1, "differs"),
        (28, 1, "open"),
    ]


def test_deduplication_scans_only_matching_id_range_partitions(
    lake, deliver, monkeypatch
):
    ids = [n * intake.IDS_PER_RANGE for n in range(5)]
    deliver(intake.start_deduplication, records("event_id", *zip(ids)))
    existing = lake.table(intake.UNIQUE_EVENTS).version().folders
    scanned = set()
    scan = Table._scan

    def scan_spy(table, version, folders, session=None):
        scanned.update(map(partition_of, folders))
        return scan(table, version, folders, session)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    later = datetime(2026, 1, 1)
    duplicate_and_new = records(
        "event_id _ingested_at", (ids[0], later), (ids[4] + 1, later)
    )
    deliver(intake.start_deduplication, duplicate_and_new)
    assert scanned == {"id_range=0", "id_range=4"}
    assert set(existing) < set(lake.table(intake.UNIQUE_EVENTS).version().folders)
    assert lake.read(intake.UNIQUE_EVENTS).count() == 6


def test_batch_rewrites_one_device_bucket_without_listing_versions(
    lake, deliver, monkeypatch
):
    events = [
        {**make_events_at("20 08:00")[0], "device_id": f"DEV-{n}"} for n in range(40)
    ]
    deliver(devices.start_device_state, events)
    table = lake.table(devices.DEVICE_STATE)
    listed_patterns = []
    last_name = Folder.last_name
    old_folders = set(table.version().folders)

    def last_name_spy(folder, pattern):
        listed_patterns.append(pattern)
        return last_name(folder, pattern)

    monkeypatch.setattr(Folder, "last_name", last_name_spy)
    deliver(devices.start_device_state, make_events_at("20 09:00"))
    assert len(old_folders - set(table.version().folders)) == 1 < len(old_folders)
    assert collect_sorted(table.read(), "total_events") == [(1,)] * 39 + [(2,)]
    assert not any("_versions" in pattern for pattern in listed_patterns)


def test_rollup_caches_aggregates_not_raw_events(spark, lake, deliver, monkeypatch):
    cached_row_counts = []
    original_cached = hourly.cached

    @contextmanager
    def cached_spy(df):
        with original_cached(df):
            yield df
            cached_row_counts.append(df.count())

    monkeypatch.setattr(hourly, "cached", cached_spy)
    deliver(hourly.start_hourly_rollup, make_events_at(*["20 08:10"] * 500, "20 10:00"))
    assert read_hourly_counts(lake) == [(8, 500)]
    assert collect_sorted(hourly.dropped_events(spark, lake.path), "total_events") == [
        (501,)
    ]
    assert cached_row_counts == [1, 1]
