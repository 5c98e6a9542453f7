"""Tests for validated gold releases and change detection between two loads."""

import pytest
from pyspark.sql.types import StructType

from strata.cli import main
from strata.jobs.changes import get_changes_table_name, compare_gold_loads
from strata.jobs.release import Releases
from strata.operators.differences import find_changed_rows
from strata.plans.catalog import GOLD_TABLES
from strata.session import map_concurrently
from strata.sources.lakehouse import Lakehouse
from tests.compare import assert_results_equal, collect_sorted
from tests.exports import create_df


def copy_gold(source, target):
    def copy_table(name):
        target.table(name).overwrite(source.table(name).read())

    map_concurrently(source.spark, copy_table, GOLD_TABLES)


def with_empty_tables(lake, names=GOLD_TABLES):
    for name in names:
        lake.table(name).create(StructType.fromDDL("id int"))
    return lake


def test_rollback_restores_previous_release_and_skips_rolled_back_releases(lake):
    releases = Releases(with_empty_tables(lake))
    first, second, bad, last = (
        with_empty_tables(releases.new_candidate()) for _ in range(4)
    )
    for candidate in (first, second, bad, bad):
        releases.publish(candidate)
    assert releases.roll_back().path == releases.current().path == second.path

    releases.publish(last)
    for expected in (second, first):
        assert main(["rollback", lake.path]) == 0
        assert releases.current().path == expected.path
    with pytest.raises(FileNotFoundError, match="no earlier release"):
        releases.roll_back()
    assert releases.current().path == first.path


def test_rollback_rejects_release_with_missing_table(lake):
    releases, (missing_table, *other_tables) = Releases(lake), GOLD_TABLES
    releases.publish(with_empty_tables(releases.new_candidate(), other_tables))
    current = with_empty_tables(releases.new_candidate())
    releases.publish(current)
    with pytest.raises(FileNotFoundError, match=f"lacks {missing_table}"):
        releases.roll_back()
    assert releases.current().path == current.path


def test_find_changed_rows_matches_null_keys_and_tolerates_rounding_error(spark):
    ddl = "id int, name string, amount double"
    old = [
        (None, "a", 1.0),
        (1, "b", 1e12),
        (2, "c", None),
        (3, "d", 0.0),
        (4, "gone", 1.0),
    ]
    new = [
        (None, "A", 1.1),
        (1, "b", 1e12 + 1),
        (2, "c", 0.0),
        (3, "d", 1e-10),
        (5, None, None),
    ]
    changes = find_changed_rows(
        create_df(spark, ddl, old), create_df(spark, ddl, new), ["id"]
    )
    assert collect_sorted(
        changes, "id", "change_type", "changed_columns", "old.name", "new.amount"
    ) == [
        (None, "update", "name,amount", "a", 1.1),
        (2, "update", "amount", "c", 0.0),
        (4, "delete", None, "gone", None),
        (5, "insert", None, None, None),
    ]


def test_applying_stored_changes_to_old_load_reproduces_new_load(
    spark, tmp_path, lake, odd_lake
):
    copy_gold(odd_lake, lake)
    name = "gold_fact_labor"
    output = Lakehouse(spark, str(tmp_path / "changes"))
    shifts = lake.read(name)
    updates = {"shift_id": shifts.shift_id + shifts.shift_id % 2}
    lake.table(name).overwrite(shifts.withColumns(updates).dropDuplicates(["shift_id"]))

    counts = compare_gold_loads(spark, odd_lake.path, lake.path, output.path)
    change_types = collect_sorted(counts.select("tbl", "change_type").distinct())
    expected_changes = [
        (name, change_type) for change_type in ("insert", "update", "delete")
    ]
    assert change_types == sorted(
        [*expected_changes, *((table, "same") for table in GOLD_TABLES)]
    )
    changes = output.read(get_changes_table_name(name))
    removed, added = (
        changes.dropna(subset=side).select(f"{side}.*") for side in ("old", "new")
    )
    assert_results_equal(shifts.exceptAll(removed).union(added), lake.read(name))
