"""Table storage tests: data visible to readers during and after writes."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.sources.lakehouse import Lakehouse
from strata.sources.table import Table, partition_of, with_loaded_at
from tests.compare import assert_results_equal, collect_sorted
from tests.exports import create_df

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def table(lake):
    return lake.table("gold_numbers")


def test_missing_data_or_invalid_table_name_raises(spark, lake, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        Lakehouse.open(spark, lake.path)
    with pytest.raises(ValueError):
        lake.table("numbers")


def test_create_preserves_rows_of_existing_table(spark, table):
    df = spark.range(2)
    table.create(df.schema)
    assert (table.read().dtypes, table.read().count()) == (df.dtypes, 0)
    table.append(df)
    table.create(df.schema)
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_overwrite_from_same_table_preserves_reader_snapshot(spark, table):
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 10 AS other"))
    assert collect_sorted(table.read(), "other") == [(10,), (11,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(
            spark.range(100).filter(F.assert_true(F.col("id") < 99, "bad row").isNull())
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_append_rejects_schema_mismatch(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(ValueError, match="schema"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))


def test_swap_rejects_stale_folders(spark, table):
    table.overwrite(spark.range(2))
    stale_folders = table.version().folders
    table.overwrite(spark.range(3))
    with pytest.raises(RuntimeError, match="Another job"):
        table.swap(stale_folders, spark.range(1))


def test_swap_replaces_only_specified_partitions(spark, table):
    ddl = "day date, amount int"
    table.overwrite(
        create_df(spark, ddl, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]), "day"
    )
    old_folders = set(table.version().folders)

    updates_df = create_df(spark, ddl, [(TUESDAY, 20), (None, 30)])
    table.swap(table.folders_for(updates_df), updates_df)
    assert collect_sorted(table.read()) == [(None, 30), (MONDAY, 1), (TUESDAY, 20)]
    assert list(map(partition_of, old_folders & set(table.version().folders))) == [
        f"day={MONDAY}"
    ]


def backdate_files(table, days):
    for path in Path(table.path).rglob("*"):
        backdated_mtime = path.stat().st_mtime - timedelta(days).total_seconds()
        os.utime(path, (backdated_mtime, backdated_mtime))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_folder_expires_one_week_after_replacement(spark, table, partition_by):
    df = create_df(spark, "day date, amount int", [(MONDAY, 1), (TUESDAY, 2)])
    table.overwrite(df, partition_by)
    backdate_files(table, days=30)
    (replaced,) = table.folders_for(df.filter("amount = 1"))
    table.swap([replaced], table.read([replaced]))
    backdate_files(table, days=6)
    assert table.expired_paths() == []

    backdate_files(table, days=2)
    expired = [
        Path(table.path, name) for name in (replaced, "_versions/000000000001.json")
    ]
    assert table.expired_paths() == list(map(str, expired))
    assert all(path.exists() for path in expired)


def test_read_includes_loaded_at_only_when_requested(spark, lake, table):
    table.overwrite(with_loaded_at(spark.range(50)))
    assert lake.table_names() == ["gold_numbers"]
    assert lake.read("gold_numbers").columns == ["id"]
    assert lake.read("gold_numbers", "_loaded_at").distinct().count() == 1


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_registered_view_matches_table_after_each_write(
    spark, lake, table, partition_by
):
    df = create_df(spark, "day date, amount int", [(MONDAY, 1), (None, 2)])
    Lakehouse(spark, lake.path).register_views()
    for write in (
        lambda: table.create(df.schema, partition_by),
        lambda: table.append(df.filter("day IS NULL")),
        lambda: table.overwrite(df, partition_by),
        lambda: table.append(df),
    ):
        write()
        assert_results_equal(spark.table("gold.gold_numbers"), table.read())


def test_views_resolve_to_last_registered_lakehouse(spark, tmp_path, lake, table):
    other_lake = Lakehouse(spark, str(tmp_path / "other"))
    other_lake.table("gold_numbers").overwrite(spark.range(1))
    lake.register_views()
    other_lake.register_views()
    table.overwrite(spark.range(5))
    assert spark.table("gold.gold_numbers").count() == 1


def test_table_instance_reads_commits_from_other_writers(spark, lake, table):
    table.overwrite(spark.range(1))
    for _ in range(2):
        Lakehouse(spark, lake.path).table("gold_numbers").append(spark.range(1))
    assert table.read().count() == 3


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, lake, partition_by
):
    session = spark.newSession()
    table = Table(session, lake.table("raw_numbers").path)
    df = session.range(4).selectExpr("id", "id % 2 AS part")

    def write_and_get_codecs():
        table.overwrite(df, partition_by)
        return {file.split(".")[-2] for file in table.read().inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs() == {"snappy"}
