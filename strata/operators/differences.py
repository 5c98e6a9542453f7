"""Row-level diff between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so two loads may differ in the last digits.
RELATIVE_TOLERANCE = 1e-9


def find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted rows. Keys must be unique; comparisons are null-safe.

    The result has the key, ``change_type``, comma-separated ``changed_columns`` for updates, and the
    full ``old`` and ``new`` rows as structs. A column missing from one side is treated as null.
    """
    dtypes = dict(new_df.dtypes) | dict(old_df.dtypes)
    schema_df = new_df.limit(0).unionByName(old_df.limit(0), allowMissingColumns=True)

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        aligned = schema_df.unionByName(df, allowMissingColumns=True)
        return aligned.select(F.struct(*key).alias("key"), F.struct("*").alias(name))

    def name_if_changed(column: str) -> str:
        before = f"old.`{column}`"
        after = f"new.`{column}`"
        is_equal = f"{before} <=> {after}"
        if dtypes[column] == "double":
            tolerance = (
                f"{RELATIVE_TOLERANCE} * greatest(1, abs({before}), abs({after}))"
            )
            is_equal += f" OR abs({before} - {after}) <= {tolerance}"
        return f"if({is_equal}, NULL, '{column}')"

    change_type = (
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' END"
    )
    changed_columns = f"concat_ws(',', {', '.join(map(name_if_changed, dtypes))})"
    return (
        pack_rows(old_df, "old")
        .join(pack_rows(new_df, "new"), "key", "full")
        .selectExpr(
            "key.*",
            f"nvl({change_type}, 'update') AS change_type",
            f"if(change_type = 'update', {changed_columns}, NULL) AS changed_columns",
            "old",
            "new",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
