"""Compare Spark and DuckDB results by column names, column order, data types and row values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from strata.crosscheck import build_query


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a Parquet export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(export_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def query(export_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against an export and return the result as an Arrow table."""
    with connect(export_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _strip_timezones(table: pa.Table) -> pa.Table:
    """Cast UTC timestamp columns to timezone-naive timestamps."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame in ascending order, nulls first, with naive UTC timestamps."""
    rows = _to_tuples(
        _strip_timezones((df.select(*columns) if columns else df).toArrow())
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so floating-point error does not decide row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in floats_last]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that both results have the same schema and rows, including duplicates."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = _strip_timezones(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"\n{actual_table.schema}\n-- instead of --\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"

    actual_rows = _to_tuples(actual_table)
    expected_rows = _to_tuples(expected_table)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"\n{row}\n-- instead of --\n{expected_row}"


def assert_matches_sql(
    actual: DataFrame, query_name: str, export_dir: str, ordered: bool = False
) -> None:
    """Assert that a result matches the named cross-check query run against an export."""
    assert_results_equal(actual, query(export_dir, build_query(query_name)), ordered)


def mean_file_range_coverage(
    df: DataFrame, file_column: Column | str, column: str
) -> float:
    """Return the mean fraction of a column's values strictly within each file's min/max range."""
    by_file = defaultdict(list)
    for name, value in collect_sorted(df.select(file_column, column).dropna()):
        by_file[name].append(value)
    values = sorted(value for file_values in by_file.values() for value in file_values)
    counts = (
        bisect_left(values, v[-1]) - bisect_right(values, v[0])
        for v in by_file.values()
    )
    return fmean(max(0, count) / len(values) for count in counts)
