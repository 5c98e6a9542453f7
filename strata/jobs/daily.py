"""Daily load: build bronze, silver and gold from raw files, then run the quality gate."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.load import Load
from strata.operators.unions import union_all
from strata.plans.catalog import GOLD_TABLES, SILVER_TABLES, DerivedTables
from strata.quality.audits import audit_bronze, audit_gold, audit_silver
from strata.quality.gate import validate
from strata.session import checkpoint_reliably
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import compute_delivery_id, open_raw
from strata.sources.schemas import SOURCES

logger = logging.getLogger(__name__)

STAGES = (
    ("bronze", SOURCES, audit_bronze),
    ("silver", SILVER_TABLES, audit_silver),
    ("gold", GOLD_TABLES, audit_gold),
)


def run_daily(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    as_of: datetime | None = None,
    fail_on_error: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Load each layer from its upstream tables and audit it, then run the quality gate.

    An error aborts the run, while a non-OK audit status is only logged. If ``fail_on_error`` is
    set, a failed quality check raises ``DataQualityError``.

    The job is always safe to rerun. To resume an interrupted run and skip its completed tables,
    pass the same ``run_id`` to both attempts. ``as_of`` is the reference time for age calculations
    and defaults to now.

    Returns the ``stage``, name, row count and status of each table, plus a final row for the gate.
    """
    lake = Lakehouse(spark, lake_dir)
    raw = open_raw(spark, raw_dir)
    lake.create_layers()
    as_of = as_of or datetime.now(timezone.utc)
    load = Load(
        lake,
        DerivedTables(spark, raw.records),
        as_of,
        run_id,
        delivery=compute_delivery_id(raw),
    )

    audit_dfs = []
    for stage, tables, audit in STAGES:
        load.replace(tables, clustered=True)
        audit_df = audit(lake).selectExpr(
            f"'{stage}' AS stage", "tbl", "rows", "status"
        )
        audit_df = checkpoint_reliably(audit_df)
        for finding in audit_df.filter("status <> 'OK'").collect():
            logger.warning(
                "The audit gives %s the status %s", finding.tbl, finding.status
            )
        audit_dfs.append(audit_df)

    gate_df = validate(spark, lake_dir, fail_on_error).selectExpr(
        "'dq' AS stage",
        "'failed_checks' AS tbl",
        "total_failures AS rows",
        "outcome AS status",
    )
    return union_all([*audit_dfs, gate_df.distinct()])
