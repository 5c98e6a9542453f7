"""Change data capture between two gold loads, so downstream copies can sync incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.differences import find_changed_rows
from strata.operators.layout import rebalance
from strata.operators.unions import union_all
from strata.plans.catalog import GOLD_TABLES
from strata.plans.telemetry import DEVICE_LOCATION_COLUMNS
from strata.session import map_concurrently
from strata.sources.lakehouse import Lakehouse
from strata.sources.table import with_loaded_at

# All other tables use their first column as the primary key.
_COMPOSITE_KEYS = {"gold_kpi_iot_summary": (*DEVICE_LOCATION_COLUMNS, "event_date")}


def get_changes_table_name(name: str) -> str:
    """Return the name of the table that stores a gold table's changes."""
    return f"{name}_changes"


def compare_gold_loads(
    spark: SparkSession, old_dir: str, new_dir: str, changes_dir: str | None = None
) -> DataFrame:
    """Write the changed rows of all 12 gold tables and return counts by table and change type.

    Overwrites each changes table (see ``get_changes_table_name``) in ``changes_dir``, which
    defaults to a scratch lakehouse. Neither load is modified. Unchanged rows are counted as
    ``same`` but not written.
    """
    old_lake = Lakehouse.open(spark, old_dir)
    new_lake = Lakehouse.open(spark, new_dir)
    output_lake = (
        Lakehouse(spark, changes_dir) if changes_dir else Lakehouse.scratch(spark)
    )

    def compare_table(name: str) -> DataFrame:
        new_df = new_lake.read(name)
        changes_df = find_changed_rows(
            old_lake.read(name), new_df, _COMPOSITE_KEYS.get(name, new_df.columns[:1])
        )
        output_lake.table(get_changes_table_name(name)).overwrite(
            rebalance(with_loaded_at(changes_df))
        )
        written_df = output_lake.read(
            get_changes_table_name(name), "change_type", "changed_columns"
        )
        # The unchanged count is the new load's row count minus inserts and updates.
        count_dfs = [
            written_df.selectExpr("*", "1 AS rows"),
            new_df.selectExpr("'same' AS change_type", "1 AS rows"),
            written_df.filter("change_type <> 'delete'").selectExpr(
                "'same' AS change_type", "-1 AS rows"
            ),
        ]
        return union_all(count_dfs).withColumn("tbl", F.lit(name))

    return (
        union_all(map_concurrently(spark, compare_table, GOLD_TABLES))
        .groupBy("tbl", "change_type", "changed_columns")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 0")
    )
