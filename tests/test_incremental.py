"""Test that incremental loads match a full load and leave unaffected data unchanged."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strata.jobs import incremental
from strata.jobs.load import CLUSTER_COLUMNS, Load, get_table_layout
from strata.operators import merge
from strata.plans.catalog import DerivedTables, open_tables
from strata.sources.schemas import INGESTED_AT
from strata.sources.table import Table, partition_of
from tests.compare import assert_results_equal, mean_file_range_coverage, collect_sorted
from tests.exports import land_csv, raw, records

OLD = datetime(2025, 11, 1)
NEW = datetime(2025, 12, 1)


def build_filtered_tables(spark, condition="true", **sources):
    def read(name):
        return (sources[name] if name in sources else raw(spark, name)).filter(
            condition
        )

    return DerivedTables(spark, read)


def load_partitioned(lake, name, inputs):
    """Load a table and return a function that lists the partitions not rewritten since the load."""
    Load(lake, inputs).replace([name])
    loaded = set(lake.table(name).version().folders)
    return lambda: sorted(
        map(partition_of, loaded & set(lake.table(name).version().folders))
    )


def test_appends_only_transactions_after_high_water_mark(spark, lake):
    times = [
        "2025-01-02 00:00:00.000001",
        "N/A",
        "2025-01-01",
        "2025-01-02 00:00:00.000002",
    ]
    source = raw(
        spark,
        "raw_inventory_transactions",
        "txn_id txn_timestamp",
        *enumerate(times * 2),
    )
    incremental.append_transactions(lake, source.filter("txn_id < 2"))
    incremental.append_transactions(lake, source)
    movement_log = incremental.append_transactions(lake, source)
    assert collect_sorted(movement_log, "txn_id", "load_no") == [
        (0, 1),
        (1, 1),
        (3, 2),
        (7, 2),
    ]


def test_appends_all_timestamped_transactions_without_high_water_mark(spark, lake):
    times = ["N/A", "0224-01-01 00:00:00", None]
    source = raw(
        spark, "raw_inventory_transactions", "txn_id txn_timestamp", *enumerate(times)
    )
    incremental.append_transactions(lake, source.filter("txn_id = 0"))
    movement_log = incremental.append_transactions(lake, source)
    assert collect_sorted(movement_log, "txn_id", "load_no") == [(0, 1), (1, 2)]


def test_merge_moves_orders_between_partitions_and_recovers_from_crash(
    spark, lake, crash
):
    columns = "order_id order_date channel _ingested_at"
    dates = {1: "2025-01-05", 2: "2025-02-05", 3: "2025-02-06", 4: "N/A"}
    stored = raw(
        spark, "raw_orders", columns, *((*order, "WEB", OLD) for order in dates.items())
    )
    list_unchanged = load_partitioned(
        lake, "silver_orders", build_filtered_tables(spark, raw_orders=stored)
    )
    changes = [
        (2, "2025-03-01"),
        (2, "2025-03-05"),
        (4, "N/A"),
        (5, "2025-01-09"),
        (None, None),
    ]
    batch = raw(
        spark, "raw_orders", columns, *((key, day, None, NEW) for key, day in changes)
    )

    with crash("silver_orders"):
        incremental.merge_orders(lake, batch)
    merged = incremental.merge_orders(lake, batch)
    assert collect_sorted(
        merged, "order_id", "order_date", "channel", "merge_action"
    ) == [
        (1, date(2025, 1, 5), "WEB", "kept"),
        (2, date(2025, 3, 5), None, "updated"),
        (3, date(2025, 2, 6), "WEB", "kept"),
        (4, None, None, "updated"),
        (5, date(2025, 1, 9), None, "inserted"),
    ]
    assert list_unchanged() == ["order_month=2025-01"]

    incremental.merge_orders(lake, batch)
    assert_results_equal(lake.read("silver_orders"), merged.drop("merge_action"))


def test_reassigned_records_and_cost_changes_refresh_only_affected_orders(spark, lake):
    orders = [(key, f"2025-0{key}-01", NEW if key == 7 else OLD) for key in range(1, 8)]
    reassigned_line = [(1, 1, "a", OLD), (1, 2, "a", NEW)]
    lines = [*reassigned_line, (2, 3, "b", OLD), (3, 6, "a", OLD), (4, 7, "a", OLD)]
    sources = {
        "raw_orders": raw(
            spark, "raw_orders", "order_id order_date _ingested_at", *orders
        ),
        "raw_order_lines": raw(
            spark, "raw_order_lines", "line_id order_id sku _ingested_at", *lines
        ).fillna({"qty_fulfilled": 1, "line_value": 10}),
        "raw_products": raw(
            spark,
            "raw_products",
            "sku unit_cost _ingested_at",
            ("a", 1, OLD),
            ("b", 3, NEW),
        ),
        "raw_shipments": raw(
            spark,
            "raw_shipments",
            "shipment_id order_id _ingested_at",
            (1, 4, OLD),
            (1, 5, NEW),
        ),
    }
    initial_tables = build_filtered_tables(spark, f"{INGESTED_AT} < '{NEW}'", **sources)
    new_records = {
        name: df.filter(f"{INGESTED_AT} >= '{NEW}'") for name, df in sources.items()
    }
    bronze = build_filtered_tables(spark, **sources)
    list_unchanged = load_partitioned(lake, "gold_fact_orders", initial_tables)

    fact = incremental.refresh_fact_orders(lake, bronze, new_records)
    assert_results_equal(fact.drop("is_new"), bronze.read("gold_fact_orders"))
    assert collect_sorted(fact.filter("is_new"), "order_id", "total_margin") == [
        (7, 9.0)
    ]
    assert list_unchanged() == ["order_month=2025-06"]


def test_late_events_update_daily_aggregates_idempotently(spark, lake):
    columns = "event_id event_timestamp speed_mph _ingested_at"
    times = ["2025-11-01 08:00:00", "2025-11-02 08:00:00", "2025-11-02 09:00:00", "N/A"]
    stored = raw(
        spark, "raw_iot_events", columns, *((1, time, 1.004, OLD) for time in times)
    )
    late = raw(
        spark,
        "raw_iot_events",
        columns,
        (2, times[2], 1.007, OLD),
        (2, "N/A", 1.007, None),
    )
    name = "gold_kpi_iot_summary"
    list_unchanged = load_partitioned(
        lake, name, build_filtered_tables(spark, raw_iot_events=stored)
    )
    (loaded_at,) = lake.read(name, "_loaded_at").first()

    for _ in range(2):
        mart = incremental.refresh_telemetry_summary(lake, late, "monday")
        assert collect_sorted(
            mart, "event_date", "total_events", "avg_speed_mph", "refreshed"
        ) == [
            (None, 2, 1.01, True),
            (date(2025, 11, 1), 1, 1.0, False),
            (date(2025, 11, 2), 3, 1.01, True),
        ]
    assert list_unchanged() == ["event_date=2025-11-01"]
    unchanged_df = lake.table(name).read().filter(F.col("_loaded_at") == loaded_at)
    assert collect_sorted(unchanged_df, "event_date") == [(date(2025, 11, 1),)]


def test_batches_are_ingested_once_regardless_of_ingestion_timestamps(
    spark, tmp_path, lake
):
    name = "raw_customers"
    columns = "customer_id _ingested_at"
    initial_df = raw(spark, name, columns, ("same", NEW))
    Load(lake, build_filtered_tables(spark, raw_customers=initial_df)).replace([name])
    late = records(
        columns, ("same", NEW), ("equal", NEW), ("older", OLD), ("unstamped", None)
    )
    batch = land_csv(tmp_path / "batch", raw_customers=late)
    incremental.run_incremental_load(spark, batch, lake.path)
    version = lake.table(name).version()
    incremental.run_incremental_load(spark, batch, lake.path)
    assert lake.table(name).version() == version

    for folder in ("sent", "sent again"):
        named_batch = land_csv(
            tmp_path / folder, raw_customers=records(columns, ("named", OLD))
        )
        incremental.run_incremental_load(spark, named_batch, lake.path, delivery="noon")
    customer_ids = [key for (key,) in collect_sorted(lake.read(name), "customer_id")]
    assert customer_ids == ["equal", "named", "older", "same", "same", "unstamped"]


def test_control_totals_report_appended_and_skipped_transactions(spark, tmp_path, lake):
    name = "raw_inventory_transactions"
    columns = "txn_id txn_timestamp qty_change"
    initial_df = raw(spark, name, columns, (1, "2025-01-02 08:00:00", 5))
    Load(
        lake, build_filtered_tables(spark, raw_inventory_transactions=initial_df)
    ).replace([name])
    new_rows = [
        (2, "2025-01-02 09:00:00", 2),
        (3, "2025-01-02 08:00:00", -1),
        (4, "N/A", None),
    ]
    batch = land_csv(
        tmp_path / "batch", raw_inventory_transactions=records(columns, *new_rows)
    )
    assert collect_sorted(
        incremental.run_audited_incremental_load(spark, batch, lake.path)
    ) == [
        ("movement_log", date(2025, 1, 2), 1, 2, 7.0),
        (name, date(2025, 6, 1), 1, 4, None),
        ("skipped_movements", None, 0, 1, 0.0),
        ("skipped_movements", date(2025, 1, 2), 0, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "few", [True, False], ids=["few changes", "too many to broadcast"]
)
def test_upsert_preserves_fact_clustering(
    spark, lake, sample_export, monkeypatch, capsys, few
):
    name = "gold_fact_orders"
    original_swap = Table.swap
    Load(lake, open_tables(spark, sample_export)).replace([name], clustered=True)
    before = lake.read(name)

    def explain_and_swap(table, folders, df):
        df.explain()
        original_swap(table, folders, df)

    monkeypatch.setattr(Table, "swap", explain_and_swap)
    monkeypatch.setattr(merge, "is_small", lambda _: few)
    merge.upsert(
        lake.table(name),
        before.filter("order_id % 10 = 0"),
        "order_id",
        get_table_layout(name),
    )

    assert_results_equal(lake.read(name), before)
    for column in CLUSTER_COLUMNS[name]:
        assert (
            mean_file_range_coverage(lake.read(name), F.input_file_name(), column) < 0.6
        )
    plan_above_target_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert bool(re.search(r"\bExchange", plan_above_target_scan)) != few


def test_new_records_are_not_shuffled_and_history_is_counted_in_one_scan(
    spark, tmp_path, lake, monkeypatch, capsys
):
    name = "raw_inventory_transactions"
    original_append = Table.append
    initial_df = raw(spark, name, "txn_id", (1,), (2,))
    Load(
        lake, build_filtered_tables(spark, raw_inventory_transactions=initial_df)
    ).replace([name])

    def explain_and_append(table, df, **kwargs):
        df.explain()
        original_append(table, df, **kwargs)

    monkeypatch.setattr(Table, "append", explain_and_append)
    batch = land_csv(tmp_path / "batch", raw_customers=records("customer_id", ("new",)))
    totals = incremental.run_audited_incremental_load(spark, batch, lake.path)
    append_plan = capsys.readouterr().out
    assert "FileScan csv" in append_plan and "Exchange" not in append_plan

    totals.explain()
    assert capsys.readouterr().out.count("FileScan") == 3
    counts = collect_sorted(totals, "tbl", "rows_before", "rows_after")
    assert counts == [("movement_log", 2, 2), ("raw_customers", 0, 1), (name, 2, 2)]
