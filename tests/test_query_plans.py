"""Tests for the physical plan properties that jobs need in order to scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.joins import broadcast_if_small, having_key, lacking_key, lookup
from strata.operators.merge import filter_newer_rows
from strata.plans.catalog import (
    PLANS,
    SILVER_TABLES,
    build_table,
    get_dependencies,
    open_tables,
)
from strata.quality.rules import count_violations
from strata.reports import fleet, sales, slotting
from strata.sources.schemas import SOURCES
from tests.compare import assert_results_equal


@pytest.fixture
def plan_of(settings, capsys):
    """Disable auto-broadcast joins and return a function that gets a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_table_plans_have_no_broadcast_cross_join_or_python_udf(odd_lake, plan_of):
    for name in PLANS:
        plan = plan_of(build_table(name, odd_lake))
        assert not re.search("Broadcast|Cartesian|EvalPython|InPandas", plan), name


@pytest.mark.parametrize("join", [lookup, having_key, lacking_key])
def test_skewed_join_key_is_split_across_tasks(spark, settings, plan_of, join):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    lines = spark.range(30_000).selectExpr(
        "xxhash64(id) AS line", "if(id % 3 = 0, 0, id) AS sku"
    )
    versions = spark.range(500).selectExpr("id % 400 AS sku", "id AS at")
    products = latest_per_key(versions, "sku", "at")
    joined = (
        join(lines, products, "sku")
        if join is lookup
        else join(lines, products.select("sku"))
    )
    joined.collect()
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize("count, is_broadcast", [(0, True), (20, True), (40, False)])
def test_keys_are_broadcast_only_within_size_limit(spark, plan_of, count, is_broadcast):
    keys = broadcast_if_small(spark.range(count), limit=1000)
    assert (
        "BroadcastHashJoin" in plan_of(having_key(spark.range(10**9), keys))
    ) == is_broadcast


def test_dedup_uses_partial_aggregation_before_shuffle(odd_lake, plan_of):
    plan = plan_of(build_table("silver_orders", odd_lake))
    _, before_shuffle, *extra_shuffles = plan.split("Exchange")
    assert "partial_max" in before_shuffle
    assert "PushedFilters: [IsNotNull(order_id)]" in before_shuffle
    assert not extra_shuffles


def test_fact_orders_joins_aggregates_without_reshuffling(odd_lake, plan_of):
    plan = plan_of(build_table("gold_fact_orders", odd_lake))
    keys = re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)
    assert sorted(re.sub(r"#\w+", "", key) for key in keys) == [
        *["order_id"] * 3,
        "order_id, sku",
    ]


def test_quality_rules_scan_each_table_once(odd_lake, plan_of):
    scanned_tables = re.findall(
        r"FileScan.*?/gold/(\w+)/", plan_of(count_violations(odd_lake))
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == 6


def test_report_prunes_unused_columns(spark, odd_lake, plan_of):
    plan = plan_of(sales.headline_kpis(spark, odd_lake.path))
    assert (
        "ReadSchema: struct<order_value:double,margin_pct:double,was_on_time:boolean>"
        in plan
    )


def test_time_filters_are_pushed_down(spark, odd_lake, plan_of):
    assert "GreaterThanOrEqual(window_start" in plan_of(
        fleet.alert_summary(spark, odd_lake.path)
    )
    events = odd_lake.read("raw_iot_events")
    newer = filter_newer_rows(
        events, "_ingested_at", events.select(F.min("_ingested_at").alias("first"))
    )
    assert "GreaterThan(_ingested_at" in plan_of(newer)


def test_top_n_limits_are_applied_before_shuffle(spark, odd_lake, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        fleet.latest_windows(spark, odd_lake.path)
    )
    plan = plan_of(sales.top_skus_per_warehouse(spark, odd_lake.path))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_report_on_raw_data_prunes_unused_columns(
    spark, odd_export, plan_of, monkeypatch
):
    plans = []
    original_running_totals = slotting.running_totals

    def spy_running_totals(counts, **kwargs):
        plans.append(plan_of(counts))
        return original_running_totals(counts, **kwargs)

    monkeypatch.setattr(slotting, "running_totals", spy_running_totals)
    slotting.sku_abc_classes(spark, odd_export)
    read_schemas = re.findall(r"ReadSchema: struct<(\S+)>", *plans)
    assert read_schemas == [
        "line_id:bigint,order_id:bigint,sku:string,_ingested_at:timestamp"
    ]


@pytest.mark.parametrize("name", SILVER_TABLES)
def test_raw_column_pruning_preserves_dedup_tie_breaking(
    spark, odd_export, odd_lake, name
):
    source_columns = [
        col
        for col in SOURCES[get_dependencies(name)[0]].columns
        if col in odd_lake.read(name).columns
    ]
    for columns in (source_columns[:1], source_columns[2:5]):
        pruned_df = open_tables(spark, odd_export).read(name, *columns)
        assert_results_equal(pruned_df, odd_lake.read(name, *columns))
