"""Check exact results against DuckDB SQL on raw samples and on edge-case and empty lakehouses."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from strata.cli import REPORTS
from strata.jobs import layers, tables
from strata.models import demand, device_usage, late_delivery
from strata.plans.catalog import GOLD_TABLES, HOURLY_TABLE, SILVER_TABLES
from strata.quality import profiling
from strata.reports import delivery, sales
from strata.sources.lakehouse import Lakehouse
from strata.streaming import alerts, devices, hourly, intake

TABLES = [*SILVER_TABLES, *GOLD_TABLES]

ESTIMATES = (
    profiling.heavy_keys,
    sales.active_customer_estimates,
    delivery.shipping_percentiles,
    late_delivery.late_delivery_scores,
    demand.warehouse_demand_forecast,
    device_usage.device_usage_clusters,
)
EXACT_REPORTS = [report for report in REPORTS if report not in ESTIMATES]
SORTED_RESULTS = (
    "row_count_checks",
    "export_freshness_checks",
    "business_rule_checks",
    "latest_windows",
    "alert_summary",
    "silver_audit",
    "gold_audit",
)

JOBS = {
    "silver_audit": layers.transform_silver,
    "gold_audit": layers.build_gold,
    "gate_summary": layers.preview_gate,
    "completed_hours": hourly.catch_up_hourly_rollup,
    "first_event_copies": intake.catch_up_deduplication,
    "arrival_counts": intake.catch_up_quarantine,
    "region_alerts": alerts.catch_up_region_alerts,
    "device_states": devices.catch_up_device_state,
    "device_sessions": devices.catch_up_device_sessions,
}


class CrossCheck(NamedTuple):
    """A dataset, the function to run on it, and the reference SQL for the expected result."""

    data: str
    sql: str
    run: Callable


def make_table_reader(table_name):
    return lambda spark, lake_dir: Lakehouse(spark, lake_dir).read(table_name)


RAW_RUNNERS = {**JOBS, **{name: getattr(tables, name) for name in TABLES}}
LAKE_RUNNERS = {
    "completed_hours": make_table_reader(HOURLY_TABLE),
    **{name: make_table_reader(name) for name in TABLES},
}
REPORT_RUNNERS = {report.__name__: report for report in EXACT_REPORTS}
CHECKS = [
    CrossCheck(dataset, query_name, runner)
    for dataset, runners in (
        ("sample", RAW_RUNNERS),
        ("odd", LAKE_RUNNERS),
        ("empty", LAKE_RUNNERS),
    )
    for query_name, runner in (runners | REPORT_RUNNERS).items()
]


def resolve_input_dir(runner, default_dir, export_dir):
    """Return the input directory. Profiling uses the raw export to see records dropped on load."""
    return export_dir if runner.__module__ == profiling.__name__ else default_dir


@pytest.mark.parametrize("report", ESTIMATES)
def test_estimate_is_empty_for_empty_input(spark, empty_lake, empty_export, report):
    assert (
        report(
            spark, resolve_input_dir(report, empty_lake.path, empty_export)
        ).collect()
        == []
    )
