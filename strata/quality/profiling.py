"""Profiling of raw source data, before loading drops invalid rows or nulls invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_date, parse_timestamp, verdict
from strata.operators.unions import union_all
from strata.quality.audits import check_report, count_keys
from strata.session import map_concurrently
from strata.sources.csv import FIELD_PARSERS
from strata.sources.raw import open_raw
from strata.sources.schemas import DATE_TEXT, SOURCES, TIME_TEXT

# Sources that record daily operations, whose dates determine each row's reporting period.
OPERATIONAL_SOURCES = (
    "raw_orders",
    "raw_order_lines",
    "raw_shipments",
    "raw_returns",
    "raw_inventory",
    "raw_inventory_transactions",
    "raw_labor_shifts",
    "raw_dock_activity",
    "raw_iot_events",
)

# Columns that are likely to contain hot keys, by source.
SKEW_PRONE_COLUMNS = {
    "raw_iot_events": "device_id",
    "raw_order_lines": "sku",
    "raw_orders": "customer_id",
}

# With this many counters, the sketch's error is under 0.1% of the total count. A 0.75% threshold
# therefore keeps every value with a true frequency of at least 1% and none below 0.5%.
_SKETCH_COUNTERS = 3_000
_MIN_REPORTED_SHARE = 0.0075


def raw_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the records with null or duplicate primary keys in each source."""
    return count_keys(spark, open_raw(spark, raw_dir).records, SOURCES).select(
        "tbl",
        "primary_key",
        "rows",
        F.expr("rows - keyed_rows").alias("pk_nulls"),
        "distinct_keys",
        F.expr("keyed_rows - distinct_keys").alias("surplus_rows"),
        verdict("rows = distinct_keys", "OK", "FIX").alias("status"),
    )


def unreadable_date_audit(
    spark: SparkSession, raw_dir: str, sources: tuple[str, ...] = OPERATIONAL_SOURCES
) -> DataFrame:
    """Report the unparseable count and parsed date range of each date or timestamp column.

    Unparseable values would become nulls in silver.
    """
    raw = open_raw(spark, raw_dir)

    def profile_source(name: str) -> DataFrame:
        columns = SOURCES[name].columns_of(DATE_TEXT, TIME_TEXT)
        parse_exprs = {column: parse_date(column) for column in columns}
        range_aggs = "min({value}) AS earliest, max({value}) AS latest"
        return _profile_parseability(name, raw.records(name), parse_exprs, range_aggs)

    return check_report(
        map_concurrently(spark, profile_source, sources), "tbl", "column_name"
    )


def unreadable_field_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the values in each typed CSV column that would become null when parsed.

    ``example`` is the lexicographically smallest such value, as a sample for the source's owner.
    """
    raw = open_raw(spark, raw_dir)
    parsers = {**FIELD_PARSERS, DATE_TEXT: parse_date, TIME_TEXT: parse_timestamp}

    def profile_source(name: str) -> DataFrame:
        column_types = SOURCES[name].columns
        typed_columns = SOURCES[name].columns_of(*parsers)
        parse_exprs = {
            column: parsers[column_types[column]](column) for column in typed_columns
        }
        example_agg = "min(if({value} IS NULL, {text}, NULL)) AS example"
        return _profile_parseability(name, raw.fields(name), parse_exprs, example_agg)

    return check_report(
        map_concurrently(spark, profile_source, raw.text_sources), "tbl", "column_name"
    )


def _profile_parseability(
    name: str, df: DataFrame, parse_exprs: dict[str, Column], extra_aggs: str
) -> DataFrame:
    """Count missing and unparseable values in a single pass, returning one row per parsed column.

    ``extra_aggs`` is a SQL template of additional aggregates, where ``{text}`` is the raw string
    column and ``{value}`` is its parsed value.
    """
    profile_structs = ", ".join(f"""struct(
            '{column}' AS column_name,
            count(*) AS rows,
            count(*) - count({column}) AS missing,
            count({column}) - count({column}_value) AS unreadable,
            {extra_aggs.format(text=column, value=f"{column}_value")}
        )""" for column in parse_exprs)
    return (
        df.withColumns(
            {f"{column}_value": expr for column, expr in parse_exprs.items()}
        )
        .selectExpr(f"array({profile_structs}) AS profiles")
        .selectExpr(f"'{name}' AS tbl", "inline(profiles)")
    )


def heavy_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find hot keys: devices, products and customers that make up about 1% or more of their source.

    Uses a fixed-size frequent-items sketch built in a single pass, so no input rows are shuffled.
    """
    raw = open_raw(spark, raw_dir)
    top_k = int(1 / _MIN_REPORTED_SHARE) * 2
    sketches_df = union_all(
        raw.records(name)
        .filter(f"{column} IS NOT NULL")
        .selectExpr(
            f"'{name}' AS tbl",
            f"'{column}' AS column_name",
            f"approx_top_k({column}, {top_k}, {_SKETCH_COUNTERS}) AS frequent",
            "count(*) AS total_values",
        )
        for name, column in SKEW_PRONE_COLUMNS.items()
    )
    return sketches_df.select(
        "tbl",
        "column_name",
        F.inline("frequent").alias("key_value", "approx_count"),
        "total_values",
    ).filter(F.col("approx_count") >= F.col("total_values") * _MIN_REPORTED_SHARE)
