"""Tests for CSV file and feed ingestion. The carriers and malformed rows are synthetic."""

import gzip
from datetime import datetime

import pytest

from strata.plans import gold
from strata.plans.bronze import drop_null_keys
from strata.sources.raw import CsvLanding, open_raw
from strata.sources.schemas import SOURCES
from tests.compare import assert_results_equal, collect_sorted
from tests.exports import land_csv, write_export

HEADER = ",".join(SOURCES["raw_carriers"].columns)
LINES = [
    'C1,"Fast, ""Very""", air ,7.9, 1.5 ,c:\\,YES,2025-02-30,"",0042,2025-01-02T03:04:05.000006',
    'C2,"ends in \\",,"1,250",$40,,maybe,,,,n/a',
    "",
    "C3,cut short",
    "#C4,,,,,,,,,,2025-01-02 03:04:05,surplus,fields",
    ",no key",
]
RECORDS = [
    ("#C4", *[None] * 9, datetime(2025, 1, 2, 3, 4, 5)),
    ("C1", 'Fast, "Very"', " air ", 7, 1.5, "c:\\", True, "2025-02-30", None, "0042")
    + (datetime(2025, 1, 2, 3, 4, 5, 6),),
    ("C2", "ends in \\", *[None] * 9),
    ("C3", "cut short", *[None] * 9),
]


@pytest.mark.parametrize("deliver", [land_csv, write_export])
def test_malformed_field_becomes_null_without_dropping_record(spark, tmp_path, deliver):
    source = open_raw(spark, deliver(tmp_path, raw_carriers=LINES))
    assert collect_sorted(drop_null_keys(source.records("raw_carriers"))) == RECORDS


def test_reads_gzipped_csv_with_bom_crlf_and_uppercase_header(spark, tmp_path):
    (tmp_path / "raw_carriers").mkdir()
    text = "\r\n".join([HEADER.upper(), *LINES])
    (tmp_path / "raw_carriers" / "1.csv.gz").write_bytes(
        gzip.compress(text.encode("utf-8-sig"))
    )
    assert (
        collect_sorted(
            drop_null_keys(CsvLanding(spark, tmp_path).records("raw_carriers"))
        )
        == RECORDS
    )


def test_header_is_skipped_once_when_file_spans_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "raw_carriers.csv").write_text("\n".join(["", HEADER, *LINES * 100]))
    carriers = drop_null_keys(CsvLanding(spark, tmp_path).records("raw_carriers"))
    assert collect_sorted(carriers) == sorted(RECORDS * 100)


@pytest.mark.parametrize("name", SOURCES)
def test_bronze_csv_load_preserves_all_values(spark, odd_lake, odd_export, name):
    assert_results_equal(
        odd_lake.read(name), drop_null_keys(open_raw(spark, odd_export).records(name))
    )


def test_columns_are_resolved_by_name(spark, tmp_path):
    values = {
        "warehouse_id": "DC-1",
        "zip": "04618",
        "country": "XA",
        "remark": "unused",
    }
    header = ["remark", *reversed(SOURCES["raw_warehouses"].columns), "country"]
    lines = [header, [values.get(column, "") for column in header]]
    (tmp_path / "raw_warehouses.csv").write_text("\n".join(map(",".join, lines)))

    warehouses = CsvLanding(spark, tmp_path).records("raw_warehouses")
    assert warehouses.columns == [*SOURCES["raw_warehouses"].columns, "country"]
    assert collect_sorted(warehouses, "warehouse_id", "zip") == [("DC-1", "04618")]
    assert collect_sorted(gold.dim_warehouse(warehouses), "country", "manager_id") == [
        ("XA", None)
    ]


def test_load_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "raw_carriers.csv").write_text(HEADER.replace("service_level", "level"))
    with pytest.raises(ValueError, match="service_level"):
        CsvLanding(spark, tmp_path).records("raw_carriers")


def test_load_fails_on_mismatched_headers(spark, tmp_path):
    land_csv(tmp_path, raw_carriers=LINES)
    reordered_header = ",".join(reversed(HEADER.split(",")))
    (tmp_path / "raw_carriers" / "other.csv").write_text(f"{reordered_header}\n1,2,3")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvLanding(spark, tmp_path).records("raw_carriers").collect()
