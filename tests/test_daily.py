"""End-to-end tests for the daily load."""

import pytest
from pyspark.sql import functions as F

from strata.jobs.daily import run_daily
from strata.operators.unions import union_all
from strata.plans.catalog import DEFAULT_AS_OF, GOLD_TABLES, SILVER_TABLES
from strata.quality.gate import DataQualityError
from strata.sources.schemas import SOURCES
from tests.compare import assert_results_equal, collect_sorted

ALL_TABLES = [*SOURCES, *SILVER_TABLES, *GOLD_TABLES]


@pytest.fixture(scope="module")
def loads(odd_lake):
    """Return (table name, load timestamp, row count) tuples for a lakehouse loaded once."""
    timestamp_dfs = (
        odd_lake.read(name, "_loaded_at").withColumn("tbl", F.lit(name))
        for name in ALL_TABLES
    )
    return collect_sorted(union_all(timestamp_dfs).groupBy("tbl", "_loaded_at").count())


def test_every_table_has_single_load_timestamp(loads):
    assert [name for name, loaded_at, _ in loads if loaded_at] == sorted(ALL_TABLES)


def test_failed_run_resumes_and_rerun_adds_no_duplicates(
    spark, lake, crash, odd_export, odd_lake, loads
):
    def run(run_id, fail_on_error=False):
        return run_daily(
            spark, odd_export, lake.path, DEFAULT_AS_OF, fail_on_error, run_id
        )

    def get_table_versions():
        return {lake.table(name).version().number for name in ALL_TABLES}

    with crash("silver_orders"):
        run("monday")
    assert set(SOURCES) <= set(lake.table_names())
    assert not {"silver_orders", *GOLD_TABLES} & set(lake.table_names())

    with pytest.raises(DataQualityError):
        run("monday", fail_on_error=True)
    assert get_table_versions() == {1}

    report = run("tuesday")
    assert get_table_versions() == {2}
    expected = [(name, count, "OK") for name, _, count in loads]
    assert (
        collect_sorted(report.filter("stage <> 'dq'"), "tbl", "rows", "status")
        == expected
    )
    assert collect_sorted(report.filter("stage = 'dq'"), "tbl", "status") == [
        ("failed_checks", "WARN")
    ]
    assert_results_equal(
        lake.read("gold_fact_orders"), odd_lake.read("gold_fact_orders")
    )
