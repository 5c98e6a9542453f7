"""Tests for data quality audits, business rules and the quality gate."""

from datetime import datetime, timedelta, timezone

import pytest

from strata.jobs.load import Load
from strata.plans.catalog import GOLD_TABLES, open_tables
from strata.quality import gate, rules
from strata.sources.lakehouse import Lakehouse
from tests.compare import collect_sorted
from tests.exports import create_df, records, write_export

VALID_RECORDS = {
    "raw_orders": records(
        "order_id customer_id order_date order_value", (1, "c", "2025-01-01", 0)
    ),
    "raw_customers": records("customer_id", ("c",)),
    "raw_date_dim": records("date_key", (20250101,)),
    "raw_products": records("sku", ("a",)),
    "raw_warehouses": records("warehouse_id", ("w",)),
    "raw_inventory": records("inventory_id sku", (1, "a")),
    "raw_shipments": records("shipment_id", (1,)),
    "raw_labor_shifts": records("shift_id", (1,)),
    "raw_dock_activity": records("dock_id", (1,)),
    "raw_supplier_performance": records("perf_id", ("p",)),
    "raw_returns": records("return_id", (1,)),
    "raw_iot_events": records("event_id", (1,)),
}


@pytest.fixture(scope="module")
def healthy_lake(spark, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("healthy-lake")))
    export = write_export(tmp_path_factory.mktemp("healthy"), **VALID_RECORDS)
    Load(lake, open_tables(spark, export)).replace(GOLD_TABLES)
    return lake


def test_quality_gate_passes_valid_tables(spark, healthy_lake):
    assert collect_sorted(gate.validate(spark, healthy_lake.path)) == [
        ("Business Rule Checks", 10, 0, 10, 0, "OK"),
        ("Freshness Checks", 3, 0, 3, 0, "OK"),
        ("Row Count Checks", 12, 0, 12, 0, "OK"),
    ]


def test_quality_gate_raises_or_warns_on_stale_tables(spark, healthy_lake, caplog):
    tomorrow = datetime.now(timezone.utc) + timedelta(hours=26)
    with pytest.raises(gate.DataQualityError, match="total_failures=3"):
        gate.validate(spark, healthy_lake.path, now=tomorrow)

    summary = gate.validate(spark, healthy_lake.path, fail_on_error=False, now=tomorrow)
    assert collect_sorted(summary.filter("failed > 0")) == [
        ("Freshness Checks", 0, 3, 3, 3, "WARN")
    ]
    assert "3 quality checks failed" in caplog.text


def test_freshness_check_uses_rounded_age(spark):
    now = datetime(2026, 1, 2, 6)
    ages = {
        "just": [timedelta(hours=25, seconds=179)],
        "over": [timedelta(hours=25, seconds=180)],
    }
    load_times = {
        name: create_df(spark, "at timestamp", [(now - age,) for age in load_ages])
        for name, load_ages in {**ages, "empty": []}.items()
    }
    checks = collect_sorted(
        gate.check_freshness(load_times, now), "tbl", "hours_since_load", "status"
    )
    assert checks == [
        ("empty", None, "FAIL"),
        ("just", 25.0, "PASS"),
        ("over", 25.1, "FAIL"),
    ]


def test_null_passes_range_check_but_fails_referential_integrity(spark, tmp_path):
    orders = records(
        "order_id customer_id order_date order_value",
        (1, "c", "2025-01-01", None),
        (2, None, "N/A", 5),
        (3, "C", "0224-01-01", -5),
    )
    export = write_export(tmp_path, **{**VALID_RECORDS, "raw_orders": orders})
    assert collect_sorted(rules.violating_rows(spark, export), "row_key", "rule") == [
        ("2", "no_null_customer_id"),
        ("2", "no_null_date_key"),
        ("2", "referential_integrity_customer"),
        ("2", "referential_integrity_date"),
        ("3", "date_key_format"),
        ("3", "no_negative_order_value"),
        ("3", "referential_integrity_customer"),
        ("3", "referential_integrity_date"),
    ]
