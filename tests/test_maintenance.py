"""Test that clustering and compaction change the file layout without changing the data."""

import pytest
from pyspark.sql import functions as F

from strata.jobs import load
from strata.jobs.maintenance import (
    cluster,
    compact,
    compact_events,
    compute_event_control_totals,
    recluster_fact_orders,
)
from strata.operators.layout import (
    MEBIBYTE,
    Layout,
    compute_file_count,
    get_input_bytes,
    cluster_by_z_order,
)
from strata.plans.catalog import open_tables
from tests.compare import assert_results_equal, mean_file_range_coverage, collect_sorted


def create_unclustered_df(spark, row_count, files):
    """Create unclustered rows with some nulls, a third of them sharing one customer and day."""
    day_expr = "date_add(DATE '2025-01-01', int(if(id % 3 = 0, 9, pmod(hash(id), 90))))"
    return spark.range(row_count, numPartitions=files).selectExpr(
        "id",
        f"if(id % 50 = 1, NULL, {day_expr}) AS day",
        "if(id % 50 = 2, NULL, 'C' || if(id % 3 = 0, 5, pmod(xxhash64(id), 900))) AS customer",
        "date_format(day, 'yyyy-MM') AS month",
    )


@pytest.mark.parametrize(
    "mebibytes, files", [(0, 1), (1, 2), (100, 8), (640, 10), (641, 11)]
)
def test_file_count_scales_with_input_size(mebibytes, files):
    assert compute_file_count(mebibytes * MEBIBYTE, per_file=64 * MEBIBYTE) == files


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_clustering_narrows_file_ranges_of_both_columns_despite_skew(
    spark, lake, partition_by
):
    table = lake.table("gold_scattered")
    table.overwrite(create_unclustered_df(spark, 12_000, files=4), partition_by)
    before = table.read()
    cluster(table, ["day", "customer"], min_files=32)

    after = table.read()
    assert_results_equal(after, before)
    assert mean_file_range_coverage(before, F.input_file_name(), "customer") > 0.9
    for column in ("day", "customer"):
        assert mean_file_range_coverage(after, F.input_file_name(), column) < 0.4
    rows_per_file = (
        after.withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 2 * 12_000 / 32


def test_clustering_computes_input_rows_once(spark, lake):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(customer):
        udf_calls.add(1)
        return customer

    df = create_unclustered_df(spark, 900, files=2).withColumn(
        "customer", count_calls("customer")
    )
    with Layout(cluster_by=("day", "customer"), rows_per_file=30).arranged(
        df
    ) as clustered_df:
        lake.table("gold_scattered").overwrite(clustered_df)
    assert udf_calls.value == 900
    assert len(lake.read("gold_scattered").inputFiles()) == 30


def test_interrupted_rewrite_preserves_original_files(spark, lake, crash):
    table = lake.table("gold_scattered")
    table.overwrite(create_unclustered_df(spark, 100, files=4))
    files = set(table.read().inputFiles())
    with crash("gold_scattered"):
        cluster(table, ["day", "customer"])
    assert set(table.read().inputFiles()) == files
    assert table.read().count() == 100


def test_compaction_reaches_target_file_size_and_is_idempotent(spark, lake):
    table = lake.table("raw_scattered")
    target_bytes = 64 * 1024
    table.overwrite(create_unclustered_df(spark, 40_000, files=40))
    before = table.read()
    compact(table, target_bytes)

    after = table.read()
    assert_results_equal(after, before)
    assert (
        target_bytes / 2
        <= get_input_bytes(after) / len(after.inputFiles())
        <= target_bytes
    )

    table.append(create_unclustered_df(spark, 30, files=3))
    compact(table, target_bytes)
    assert len(set(table.read().inputFiles()) ^ set(after.inputFiles())) == 1
    version = table.version()
    compact(table, target_bytes)
    assert table.version() == version


def test_compaction_brings_many_skewed_files_near_target_size(
    spark, lake, sample_export
):
    table = lake.table("raw_iot_events")
    target_bytes = 64 * 1024
    events = open_tables(spark, sample_export).read("raw_iot_events")
    skewed_partition_id = F.expr(
        "int(if(event_id % 4 = 0, pmod(hash(event_id), 200), 0))"
    )
    table.overwrite(events.repartitionById(200, skewed_partition_id))
    sizes = collect_sorted(table.files(), "length")
    assert (
        len(sizes) == 200
        and sizes[0][0] < target_bytes / 8
        and sizes[-1][0] > 2 * target_bytes
    )

    assert_results_equal(
        compact_events(table, target_bytes), compute_event_control_totals(events)
    )
    assert all(
        target_bytes / 2 <= size <= 2 * target_bytes
        for (size,) in collect_sorted(table.files(), "length")
    )


def test_compaction_skips_table_without_files(spark, lake):
    table = lake.table("raw_scattered")
    table.create(spark.range(0).schema)
    compact(table)
    assert table.version().number == 1


def test_compaction_skips_already_compact_partitions(spark, lake):
    table = lake.table("raw_scattered")
    df = create_unclustered_df(spark, 600, files=1)
    table.overwrite(df, "month")
    table.append(df.filter("month = '2025-02'"))
    before = table.read()
    compact(table)

    assert_results_equal(table.read(), before)
    (compacted_file,) = set(table.read().inputFiles()) - set(before.inputFiles())
    assert "month=2025-02" in compacted_file


def test_recluster_fact_orders_preserves_rows(spark, sample_export):
    clustered_df = recluster_fact_orders(spark, sample_export)
    fact = open_tables(spark, sample_export).read(
        "gold_fact_orders", *clustered_df.columns[:-1]
    )
    assert_results_equal(clustered_df.drop("file_no"), fact)
    assert (
        clustered_df.select("file_no").distinct().count()
        == len(clustered_df.inputFiles())
        >= 16
    )
    for column in ("order_date", "customer_id"):
        assert mean_file_range_coverage(clustered_df, "file_no", column) < 0.6


def test_z_order_samples_only_clustering_columns(spark, lake):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(month):
        udf_calls.add(1)
        return month

    table = lake.table("gold_scattered")
    table.overwrite(create_unclustered_df(spark, 900, files=2))
    df = table.read().withColumn("month", count_calls("month"))
    table.overwrite(cluster_by_z_order(df, ["day", "customer"], min_files=18))
    assert udf_calls.value == 900
    rows_per_file = (
        table.read().withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert collect_sorted(rows_per_file, "count") == [(50,)] * 18


def test_fact_from_single_stored_table_is_clustered_without_caching(
    lake, odd_lake, monkeypatch
):
    monkeypatch.setattr(
        "strata.operators.layout.cached", lambda _: pytest.fail("Rows were cached")
    )
    load.Load(lake, odd_lake).replace(["gold_fact_shipments"], clustered=True)
    assert_results_equal(
        lake.read("gold_fact_shipments"), odd_lake.read("gold_fact_shipments")
    )
