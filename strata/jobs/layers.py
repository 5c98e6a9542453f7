"""Independently runnable stages of the daily load. Each returns the audit results for its layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.load import Load
from strata.plans.catalog import (
    DEFAULT_AS_OF,
    GOLD_TABLES,
    SILVER_TABLES,
    DerivedTables,
    get_dependencies,
)
from strata.quality.audits import audit_bronze, audit_gold, audit_silver
from strata.quality.gate import validate
from strata.sources.lakehouse import Lakehouse
from strata.sources.raw import compute_delivery_id, open_raw
from strata.sources.schemas import SOURCES


def ingest_bronze(spark: SparkSession, raw_dir: str, lake_dir: str) -> DataFrame:
    """Load the 19 sources into bronze, dropping records with missing keys, and audit the keys."""
    lake = Lakehouse(spark, lake_dir)
    raw = open_raw(spark, raw_dir)
    lake.create_layers()
    Load(
        lake, DerivedTables(spark, raw.records), delivery=compute_delivery_id(raw)
    ).replace(SOURCES)
    return audit_bronze(lake)


def transform_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the 15 silver tables from bronze and audit them for null and duplicate keys."""
    load = Load.from_folder(spark, data_dir, as_of)
    load.replace(SILVER_TABLES)
    return audit_silver(load.lake)


def build_gold(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the 12 gold tables, clustering the facts and marts, and audit for empty tables.

    Gold is built from materialized silver tables; any that are missing are loaded first.
    """
    load = Load.from_folder(spark, data_dir, as_of)
    dependencies = {dep for name in GOLD_TABLES for dep in get_dependencies(name)}
    load.ensure(name for name in SILVER_TABLES if name in dependencies)
    load.replace(GOLD_TABLES, clustered=True)
    return audit_gold(load.lake)


def preview_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the quality gate in warn-only mode, loading any missing gold tables first."""
    load = Load.from_folder(spark, data_dir, as_of)
    load.ensure(GOLD_TABLES)
    return validate(spark, load.lake.path, fail_on_error=False)
