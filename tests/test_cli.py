"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from strata.cli import REPORTS, build_parser, main
from strata.plans.catalog import HOURLY_TABLE
from tests.compare import assert_matches_sql, collect_sorted
from tests.exports import land_csv, records

AS_OF = "--as-of=2026-01-01T06:00"


def test_every_report_has_subcommand():
    parser = build_parser()
    for report in REPORTS:
        assert (
            parser.parse_args(["report", report.__name__, "somewhere"]).report is report
        )


def test_daily_jobs_run_as_individual_commands(tmp_path, lake, odd_export, capsys):
    order = records(
        "order_id order_date _ingested_at", (777, "2026-01-01", "2026-01-01 09:00:00")
    )
    for command in (
        ["bronze", odd_export, lake.path],
        ["silver", lake.path, AS_OF],
        ["gold", lake.path],
        ["rebuild", lake.path, "gold_fact_inventory", AS_OF],
        ["validate", lake.path, "--warn-only"],
        ["increment", land_csv(tmp_path / "batch", raw_orders=order), lake.path],
        ["stream", "event-log", odd_export, lake.path, "--once"],
        [
            "stream",
            "hourly",
            lake.path,
            lake.path,
            "--once",
            "--max-clock-lead=2000000",
        ],
        ["optimize", lake.path, HOURLY_TABLE, "raw_orders"],
    ):
        assert main(command) == 0
    assert_matches_sql(
        lake.read("gold_fact_inventory"), "gold_fact_inventory", odd_export
    )
    assert_matches_sql(lake.read(HOURLY_TABLE), "completed_hours", odd_export)

    capsys.readouterr()
    assert main(["expired", lake.path]) == 0
    assert capsys.readouterr().out == ""
    query = "SELECT date_key FROM gold.gold_fact_orders WHERE order_id = 777"
    assert main(["sql", lake.path, query]) == 0
    assert "20260101" in capsys.readouterr().out


def test_failed_quality_gate_returns_nonzero_exit_code(lake, empty_export, caplog):
    assert main(["daily", empty_export, lake.path]) == 1
    assert "total_failures=15" in caplog.text


def test_stage_requires_existing_lakehouse(spark, odd_export):
    with pytest.raises(FileNotFoundError, match="no lakehouse"):
        main(["silver", odd_export])


def test_report_accepts_options_and_writes_full_output(spark, tmp_path, odd_lake):
    output_path = str(tmp_path / "top")
    options = ["--top=2", "--output", output_path]
    assert main(["report", "top_skus_per_warehouse", odd_lake.path, *options]) == 0
    assert set(collect_sorted(spark.read.parquet(output_path), "sku_rank")) == {
        (1,),
        (2,),
    }
