"""Expressions for normalizing and assigning labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_label(text: str) -> Column:
    """Trim and uppercase a label so that its variants group together."""
    return F.expr(f"upper(trim({text}))")


def tier(value: str, thresholds: Mapping[str, float], otherwise: str) -> Column:
    """Return the label of the highest threshold that ``value`` meets. Nulls get ``otherwise``."""
    value_col = F.expr(value)
    labels_desc = sorted(thresholds, key=thresholds.__getitem__, reverse=True)
    cases = [F.when(value_col >= thresholds[label], label) for label in labels_desc]
    return F.coalesce(*cases, F.lit(otherwise))


def grouped_label(
    code: str, groups: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Map ``code`` to the label of its group. Null and unmapped codes get ``otherwise``."""
    code_col = F.expr(code)
    cases = [F.when(code_col.isin(*codes), label) for label, codes in groups.items()]
    return F.coalesce(*cases, F.lit(otherwise))


def verdict(condition: str, pass_label: str, fail_label: str) -> Column:
    """Return the status label of a check. A null condition counts as a failure."""
    return F.when(F.expr(condition), pass_label).otherwise(fail_label)
