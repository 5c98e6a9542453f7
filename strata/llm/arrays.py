"""Column expressions for arrays, each costing at most O(n log n) per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum.

    The stride doubles on each pass. Appending to an accumulator instead would copy the whole array
    for each element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values, lambda arr: F.aggregate(_power_of_two_strides(arr), arr, scan_step)
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check if an ascending array contains ``value``, using binary search.

    Both arguments are evaluated repeatedly, so they must be cheap expressions.
    """

    def advance(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, idx + stride) <= value, idx + stride
        ).otherwise(idx)

    idx = F.aggregate(F.reverse(_power_of_two_strides(sorted_array)), F.lit(0), advance)
    return F.get(sorted_array, idx).eqNullSafe(value)


def _power_of_two_strides(values: Column) -> Column:
    """Return the strides 1, 2, 4, ... until their sum covers the array length."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
