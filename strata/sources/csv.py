"""Read CSV with an explicit schema, from files or from a string column.

Fields are read as strings and then cast, so a malformed number nulls only that value rather than
the whole record. Missing trailing fields become null, and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strata.functions import parse_boolean, parse_double, parse_integer, parse_stamp
from strata.sources.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TIMESTAMP, Source

Reader = DataFrameReader | DataStreamReader

# Quotes are escaped by doubling and backslashes are literal. Fields never contain line breaks,
# so Spark can split large files across tasks.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FIELD_PARSERS = {
    INT: parse_integer,
    BIGINT: partial(parse_integer, sql_type=BIGINT),
    DOUBLE: parse_double,
    BOOLEAN: parse_boolean,
    TIMESTAMP: parse_stamp,
}


def _text_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{column}` string" for column in columns)


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """Return the header column names of a CSV file or directory, or None if it is empty."""
    first_blocks = spark.read.text(path).filter("_metadata.file_block_start = 0")
    header = first_blocks.filter("trim(value) <> ''").first()
    return (
        [name.strip(' "').lower() for name in header.value.split(",")]
        if header
        else None
    )


def read_fields(
    reader: Reader, path: str, source: Source, header: Sequence[str] | None = None
) -> DataFrame:
    """Read the declared columns of a CSV file or directory as strings, in batch or streaming mode.

    ``header`` lists the files' columns, which may be in any order and include undeclared ones. It
    defaults to the declared columns. A file with a mismatched header fails the job rather than
    loading values into the wrong columns.
    """
    header = header or list(source.columns)
    if missing := [column for column in source.columns if column not in header]:
        raise ValueError(
            f"{path} lacks these columns of {source.name}: {', '.join(missing)}"
        )
    reader = reader.schema(_text_schema(header))
    reader = reader.options(header=True, enforceSchema=False, **DIALECT)
    output_columns = [
        *source.columns,
        *(column for column in source.optional if column in header),
    ]
    return reader.csv(path).selectExpr(*(f"`{column}`" for column in output_columns))


def parse_csv_lines(df: DataFrame, column: str, source: Source) -> DataFrame:
    """Parse the CSV lines in ``column`` into string columns, one row per line."""
    record = F.from_csv(column, _text_schema(source.columns), DIALECT)
    # Expand the struct with a generator so that downstream filters do not re-parse each line.
    return df.select(F.inline(F.array(record)))


def cast_fields(df: DataFrame, source: Source) -> DataFrame:
    """Cast string columns to their declared types."""
    return df.withColumns(
        {
            column: FIELD_PARSERS[data_type](f"`{column}`")
            for column, data_type in source.columns.items()
            if data_type in FIELD_PARSERS
        }
    )
