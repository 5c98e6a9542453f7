"""Readers for raw CSV and Parquet data. Both return all records, including those with null keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from strata.session import configure
from strata.sources import csv
from strata.sources.files import Folder, list_data_files
from strata.sources.schemas import SOURCES

# Maps each source stored as CSV lines in a Parquet export to the table that contains it.
FEED_TABLES = {
    "raw_customers": "csv_feeds",
    "raw_suppliers": "csv_feeds",
    "raw_employees": "csv_feeds",
    "raw_locations": "csv_feeds",
    "raw_purchase_orders": "csv_feeds",
    "raw_supplier_performance": "csv_feeds",
    "raw_carriers": "csv_reference",
    "raw_warehouses": "csv_reference",
    "raw_date_dim": "csv_reference",
}
FEED_TABLE_DDL = "file_name string, line_no bigint, feed string, line_text string"

# By default, Spark silently skips files more than a week older than the newest one it has seen,
# such as backfill files moved in with their modification times preserved.
UNLIMITED_FILE_AGE = timedelta(days=365_000)


def stream_reader(
    spark: SparkSession,
    files_per_trigger: int | None,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
) -> DataStreamReader:
    """Create a stream reader with an optional limit on the number of new files per trigger.

    A shorter ``max_file_age`` lets the stream stop tracking old files, but also skips any
    unprocessed files older than that.
    """
    reader = spark.readStream.option(
        "maxFileAge", f"{max_file_age // timedelta(seconds=1)}s"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


def _as_glob(path: str) -> str:
    """Return a glob matching only ``path``, as file streams accept a single file only as a glob."""
    return f"{path[:-1]}[{path[-1]}]"


class CsvLanding:
    """A landing directory with a ``<source>.csv`` file or ``<source>`` subdirectory per source."""

    text_sources = tuple(SOURCES)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self._folder = Folder(spark, path)

    def path_of(self, name: str) -> str:
        """Return the path to a source's file or directory."""
        return self._folder / (
            f"{name}.csv" if self._folder.exists(f"{name}.csv") else name
        )

    def has(self, name: str) -> bool:
        """Return whether the source exists in the landing directory."""
        return self._folder.exists(f"{name}.csv") or self._folder.exists(name)

    def fields(self, name: str) -> DataFrame:
        """Read one of the ``text_sources`` with all columns as strings."""
        path = self.path_of(name)
        header = csv.read_header(self.spark, path)
        return csv.read_fields(self.spark.read, path, SOURCES[name], header)

    def records(self, name: str) -> DataFrame:
        """Read a source with its declared schema."""
        return csv.cast_fields(self.fields(name), SOURCES[name])

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a source as a file stream. Files must have exactly the declared columns."""
        raw_df = csv.read_fields(reader, _as_glob(self.path_of(name)), SOURCES[name])
        return csv.cast_fields(raw_df, SOURCES[name])


class ParquetExport:
    """A directory with ``<source>.parquet`` per large source and two feed tables of CSV lines."""

    text_sources = tuple(FEED_TABLES)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self._folder = Folder(spark, path)

    def path_of(self, name: str) -> str:
        """Return the path to an exported table's file or directory."""
        return self._folder / f"{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the source's backing table exists in the export."""
        return self._folder.exists(f"{FEED_TABLES.get(name, name)}.parquet")

    def lines(self, name: str) -> DataFrame:
        """Read a feed's ``line_text`` column, excluding header lines."""
        feed_df = self.spark.read.schema(FEED_TABLE_DDL).parquet(
            self.path_of(FEED_TABLES[name])
        )
        return feed_df.filter(f"feed = '{name}' AND line_no <> 1").select("line_text")

    def fields(self, name: str) -> DataFrame:
        """Read one of the ``text_sources`` with all columns as strings."""
        return csv.parse_csv_lines(self.lines(name), "line_text", SOURCES[name])

    def records(self, name: str) -> DataFrame:
        """Read a source with its declared schema."""
        if name in FEED_TABLES:
            return csv.cast_fields(self.fields(name), SOURCES[name])
        return self.spark.read.schema(SOURCES[name].ddl).parquet(self.path_of(name))

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a source as a file stream. Feed sources are not supported."""
        return reader.schema(SOURCES[name].ddl).parquet(_as_glob(self.path_of(name)))


RawData = CsvLanding | ParquetExport


def open_raw(spark: SparkSession, path: str) -> RawData:
    """Open a raw data directory, detecting whether it contains Parquet or CSV."""
    has_parquet = Folder(spark, path).last_name("*.parquet") is not None
    return ParquetExport(spark, path) if has_parquet else CsvLanding(spark, path)


def compute_delivery_id(raw: RawData) -> str:
    """Hash the paths, sizes and modification times of all delivered files."""
    feed_tables = FEED_TABLES if isinstance(raw, ParquetExport) else {}
    paths = {
        raw.path_of(feed_tables.get(name, name)) for name in SOURCES if raw.has(name)
    }
    hash_expr = "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return list_data_files(raw.spark, paths).selectExpr(hash_expr).first()[0]
