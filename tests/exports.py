"""Build small raw exports for tests. All names, IDs and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.sources import schemas
from strata.sources.raw import FEED_TABLES
from strata.sources.schemas import INGESTED_AT, SOURCES

Record = Mapping[str, object]

DEFAULT_INGESTED_AT = datetime(2025, 6, 1)

_ARROW_TYPES = {
    schemas.INT: pa.int32(),
    schemas.BIGINT: pa.int64(),
    schemas.DOUBLE: pa.float64(),
    schemas.BOOLEAN: pa.bool_(),
    schemas.TIMESTAMP: pa.timestamp("us", "UTC"),
}
_FEED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "feed": pa.string(),
        "line_text": pa.string(),
    }
)


def records(columns: str, *rows: Sequence[object]) -> list[Record]:
    """Build records with the space-separated ``columns``.

    Omitted columns are written as null, except for the ingestion timestamp.
    """
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame. Timestamps are UTC regardless of the system time zone."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def _to_arrow(source: str, rows: Iterable[Record]) -> pa.Table:
    dtypes = SOURCES[source].columns
    schema = pa.schema(
        {c: _ARROW_TYPES.get(dtype, pa.string()) for c, dtype in dtypes.items()}
    )
    return pa.Table.from_pylist(
        [{INGESTED_AT: DEFAULT_INGESTED_AT, **row} for row in rows], schema
    )


def raw(
    spark: SparkSession, source: str, columns: str = "", *rows: Sequence[object]
) -> DataFrame:
    """Create a DataFrame from ``records`` using the source's declared schema."""
    return spark.createDataFrame(_to_arrow(source, records(columns, *rows)))


def _to_csv_lines(source: str, rows: Iterable[Record | str]) -> list[str]:
    """Return the CSV header and one line per record. Strings are passed through unchanged."""

    def format_row(row: Record) -> str:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, list(SOURCES[source].columns), lineterminator=""
        )
        writer.writerow({INGESTED_AT: DEFAULT_INGESTED_AT, **row})
        return buffer.getvalue()

    header = ",".join(SOURCES[source].columns)
    return [header, *(row if isinstance(row, str) else format_row(row) for row in rows)]


def write_export(folder: Path, **sources: Sequence[Record | str]) -> str:
    """Write a complete Parquet export. Omitted sources are written with no records."""
    folder.mkdir(parents=True, exist_ok=True)
    feeds: dict[str, list[Record]] = {table: [] for table in FEED_TABLES.values()}
    for name in SOURCES:
        rows = sources.get(name, [])
        if name in FEED_TABLES:
            feeds[FEED_TABLES[name]] += (
                {
                    "file_name": f"{name}.csv",
                    "line_no": line_no,
                    "feed": name,
                    "line_text": line,
                }
                for line_no, line in enumerate(_to_csv_lines(name, rows), start=1)
            )
        else:
            pq.write_table(_to_arrow(name, rows), folder / f"{name}.parquet")
    for table, lines in feeds.items():
        pq.write_table(
            pa.Table.from_pylist(lines, _FEED_SCHEMA), folder / f"{table}.parquet"
        )
    return str(folder)


def land_csv(folder: Path, **sources: Sequence[Record | str]) -> str:
    """Write a new CSV file to the landing directory for each given source."""
    for name, rows in sources.items():
        source_dir = folder / name
        source_dir.mkdir(parents=True, exist_ok=True)
        temp_file = source_dir / ".partial"
        temp_file.write_text(
            "\n".join(_to_csv_lines(name, rows)) + "\n", encoding="utf-8"
        )
        temp_file.rename(source_dir / f"{len(list(source_dir.iterdir()))}.csv")
    return str(folder)


def _skewed_ids(prefix: str, count: int) -> list[str]:
    """Return IDs where the first is a hot key with case and whitespace variants."""
    ids = [f"{prefix}-{i}" for i in range(count)]
    return [*ids, *[ids[0]] * (count // 2), ids[0].lower(), f"{ids[0]} "]


_EDGE_CASE_TIMESTAMPS = (
    datetime(2024, 1, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 11, 30, 23, 59, 59, 999_999),
    datetime(2025, 12, 1),
    datetime(2025, 12, 31, 6),
)
_EDGE_CASE_DATES = (
    *(
        "2024-01-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2025-02-28",
        "2025-03-01",
    )
    * 2,
    *(
        "2023-02-28",
        "2025-06-30",
        "2025-07-01",
        "2025-11-15",
        " 2025-12-31 ",
        "2026-01-01",
    ),
    *(
        "0224-05-06",
        "1900-01-01",
        "2025-02-30",
        "0000-00-00",
        "31/12/2024",
        "N/A",
        "45678",
    ),
)
_EDGE_CASES_BY_TYPE = {
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    schemas.TEXT: (
        "plain",
        " é ",
        "tab\t",
        '"hi", then',
        "back\\",
        "倉庫",
        "～",
        "\U0001f4e6",
    ),
    schemas.INT: (0, 0, 1, 1, 2, 3, 7, 12, 40, -1, -5, 2**31 - 1, -(2**31)),
    schemas.DOUBLE: (
        0.0,
        0.25,
        0.875,
        1.0,
        12.5,
        99.75,
        100.0,
        500.0,
        -40.0,
        12_345_678.5,
    ),
    schemas.BOOLEAN: (True, False),
    schemas.TIMESTAMP: _EDGE_CASE_TIMESTAMPS,
    schemas.DATE_TEXT: _EDGE_CASE_DATES,
}
_EDGE_CASES_BY_COLUMN = {
    "order_id": [*range(40), *[0] * 20, 2**53 + 1],
    "inventory_id": [*range(30), *[0] * 15],
    "sku": _skewed_ids("SKU", 10),
    "customer_id": _skewed_ids("CUS", 60),
    "supplier_id": _skewed_ids("VN", 6),
    "employee_id": _skewed_ids("STF", 40),
    "location_id": _skewed_ids("BIN", 40),
    "warehouse_id": _skewed_ids("DC", 3),
    "origin_warehouse_id": _skewed_ids("DC", 4),
    "carrier_id": _skewed_ids("CR", 3),
    "device_id": _skewed_ids("DEV", 4),
    "po_id": _skewed_ids("PO", 60),
    "perf_id": _skewed_ids("PF", 60),
    "date_key": (20240101, 20240229, 20250228, 20250701, 20251115),
    "period_year": (2022, 2024, 2025, -(2**31)),
    "month_num": (1, 2, 12),
    "status": ("OPEN", " open ", "Cancelled", "DELIVERED", "open\t"),
    "condition": ("NEW", " like_new", "Used", "NEW\t"),
    "reason_code": (
        "DAMAGED",
        "defective",
        "WRONG_ITEM",
        " CHANGED_MIND",
        "changed_mind",
        "LATE",
    ),
    "activity_type": ("INBOUND_RECEIVE", " inbound_receive ", "OUTBOUND_LOAD"),
    "txn_type": ("PICK", " pick", "RECEIPT"),
    "event_type": ("ALERT", "IDLE", "MOVE", "alert", "MOVE ", "SCAN"),
    "device_type": ("FORKLIFT",),
    "zone": ("Z1", "Z2"),
}


def _random_edge_case_time(rng: random.Random) -> str:
    """Return a timestamp string, usually on a 5-minute mark near year end to hit exact boundaries."""
    if rng.random() < 0.1:
        return rng.choice(
            ("N/A", "08:30:00", "2025-02-30 10:00:00", "1969-12-31 23:10:00.5")
        )
    start = rng.choice((datetime(2025, 12, 24, 23), datetime(2025, 12, 31, 22)))
    timestamp = start + timedelta(minutes=5 * rng.randrange(48))
    return timestamp.isoformat(rng.choice("T ")) + rng.choice(
        ("", "", "", ".000001", ".25 ")
    )


def generate_edge_case_records(seed: int = 0) -> dict[str, list[Record | str]]:
    """Generate records for every source with many nulls, ties, duplicates, hot keys and outliers."""
    rng = random.Random(seed)

    def random_value(column: str, dtype: str) -> object:
        if column != INGESTED_AT and rng.random() < 0.08:
            return None
        if column in _EDGE_CASES_BY_COLUMN:
            return rng.choice(_EDGE_CASES_BY_COLUMN[column])
        if dtype == schemas.BIGINT:
            return rng.randrange(400)
        return (
            _random_edge_case_time(rng)
            if dtype == schemas.TIME_TEXT
            else rng.choice(_EDGE_CASES_BY_TYPE[dtype])
        )

    sources = {}
    for name, source in SOURCES.items():
        count = 400 if name in ("raw_iot_events", "raw_order_lines") else 120
        rows = [
            {c: random_value(c, dtype) for c, dtype in source.columns.items()}
            for _ in range(count)
        ]
        for row in rows[:20]:
            column, dtype = rng.choice(list(source.columns.items()))
            rows += [row, {**row, column: random_value(column, dtype)}]
        if name in FEED_TABLES:
            rows += [
                "",
                "20240301,cut short",
                "20240302" + ",n/a" * 20,
                "20240303" + ", 1.0 " * 5,
            ]
        rng.shuffle(rows)
        sources[name] = rows
    return sources
