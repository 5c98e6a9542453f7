"""Column expressions shared by the tables and reports.

Arguments are column names or SQL expressions. Every result is a ``Column`` composed of Spark's
built-in functions, which avoids Python UDF overhead.
"""

from strata.functions.calendar import date_key, days_before, instant, month_label
from strata.functions.labels import grouped_label, tidy_label, tier, verdict
from strata.functions.measures import (
    count_where,
    ratio,
    rounded_mean,
    sum_or_zero,
    sum_where,
)
from strata.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_double,
    parse_integer,
    parse_stamp,
    parse_timestamp,
)

__all__ = [
    "count_where",
    "date_key",
    "days_before",
    "grouped_label",
    "instant",
    "month_label",
    "parse_boolean",
    "parse_date",
    "parse_double",
    "parse_integer",
    "parse_stamp",
    "parse_timestamp",
    "ratio",
    "rounded_mean",
    "sum_or_zero",
    "sum_where",
    "tidy_label",
    "tier",
    "verdict",
]
