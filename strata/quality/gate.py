"""Quality gate: passes or fails gold tables on row count, business rule and freshness checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import count_where, instant, verdict
from strata.plans.catalog import DEFAULT_AS_OF, open_tables
from strata.quality.audits import audit_gold, check_report
from strata.quality.rules import count_violations
from strata.session import checkpoint_reliably
from strata.sources.lakehouse import Lakehouse
from strata.sources.schemas import INGESTED_AT, LOADED_AT

logger = logging.getLogger(__name__)

# Daily load interval plus a one-hour grace period.
MAX_AGE_HOURS = 25

# Gold tables monitored for freshness, each mapped to its primary source.
FRESHNESS_SOURCES = {
    "gold_fact_orders": "raw_orders",
    "gold_fact_inventory": "raw_inventory",
    "gold_kpi_iot_summary": "raw_iot_events",
}


class DataQualityError(RuntimeError):
    """Raised when one or more data quality checks fail."""

    def __init__(self, failed_checks: list[str]) -> None:
        super().__init__(
            f"total_failures={len(failed_checks)}: {'; '.join(failed_checks)}"
        )
        self.failed_checks = failed_checks


def check_freshness(
    timestamps_by_table: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Check each table's age in hours, given its load timestamp column. Empty tables are stale."""
    age_seconds = F.unix_seconds(instant(as_of)) - F.unix_seconds("last_loaded")
    age_dfs = (
        df.select(
            F.lit(name).alias("tbl"), F.max(df.columns[0]).alias("last_loaded")
        ).withColumn("hours_since_load", F.round(age_seconds / 3600, 1))
        for name, df in timestamps_by_table.items()
    )
    return check_report(age_dfs, F.desc("hours_since_load"), "tbl").withColumn(
        "status", verdict(f"hours_since_load <= {MAX_AGE_HOURS}", "PASS", "FAIL")
    )


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that none of the gold tables is empty."""
    return audit_gold(open_tables(spark, data_dir), "PASS", "FAIL")


def export_freshness_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check the freshness of monitored gold tables using their sources' latest export timestamps.

    This detects a stalled feed even if gold is still rebuilt from it every day.
    """
    tables = open_tables(spark, data_dir)
    timestamps_by_table = {
        name: tables.read(source, INGESTED_AT)
        for name, source in FRESHNESS_SOURCES.items()
    }
    return check_freshness(timestamps_by_table, as_of)


def validate(
    spark: SparkSession,
    lake_dir: str,
    fail_on_error: bool = True,
    now: datetime | None = None,
) -> DataFrame:
    """Run every check on the stored gold tables, log each result and summarize them by type.

    Raises ``DataQualityError`` if a check fails, or logs a warning if ``fail_on_error`` is False.
    """
    lake = Lakehouse.open(spark, lake_dir)
    checks_df = checkpoint_reliably(
        _run_all_checks(lake, now or datetime.now(timezone.utc))
    )
    failures = []
    for check_type, subject, measurement, status in checks_df.collect():
        logger.info("%s %s, %s: %s", status, check_type, subject, measurement)
        if status == "FAIL":
            failures.append(f"{subject} ({measurement})")
    if failures and fail_on_error:
        raise DataQualityError(failures)
    if failures:
        logger.warning(
            "%d quality checks failed: %s", len(failures), "; ".join(failures)
        )

    return checks_df.groupBy("check_type").agg(
        count_where("status = 'PASS'").alias("passed"),
        count_where("status = 'FAIL'").alias("failed"),
        F.count("*").alias("total"),
        F.lit(len(failures)).cast("bigint").alias("total_failures"),
        F.lit("WARN" if failures else "OK").alias("outcome"),
    )


def _run_all_checks(lake: Lakehouse, now: datetime) -> DataFrame:
    """Return one row per check: its type, subject (table or rule), measured value and status."""
    timestamps_by_table = {
        name: lake.read(name, LOADED_AT) for name in FRESHNESS_SOURCES
    }
    reports = (
        ("Row Count Checks", audit_gold(lake, "PASS", "FAIL"), "tbl", "rows"),
        ("Business Rule Checks", count_violations(lake), "rule", "violations"),
        (
            "Freshness Checks",
            check_freshness(timestamps_by_table, now),
            "tbl",
            "hours_since_load",
        ),
    )
    check_dfs = (
        report_df.selectExpr(
            f"'{check_type}' AS check_type",
            f"{subject_column} AS subject",
            f"format_string('{metric_column}=%s', {metric_column}) AS measured",
            "status",
        )
        for check_type, report_df, subject_column, metric_column in reports
    )
    return check_report(check_dfs, "check_type", "subject")
