"""Tests for column expressions. The malformed input strings are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest

from strata import functions as fn
from tests.compare import collect_sorted
from tests.exports import create_df


def evaluate(spark, data_type, values, expression):
    """Evaluate ``expression`` on a column ``x`` and map each input value to its result."""
    df = create_df(spark, f"place int, x {data_type}", enumerate(values)).select(
        "place", expression
    )
    return dict(zip(values, (result for _, result in collect_sorted(df))))


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def any_sql_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_date(spark):
    invalid = (
        "2025-02-30 0000-00-00 0000-01-01 31/12/2024 N/A 45678 2025 2025-12".split()
    )
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "  2024-02-29 ": date(2024, 2, 29),
        "0224-05-06": date(224, 5, 6),
        "2025-12-31T23:59:59.999": date(2025, 12, 31),
        **dict.fromkeys(
            [*invalid, "2025-12-31 soon", "2025-12   ", "2025-12-31T25:00:00", "", None]
        ),
    }
    assert evaluate(spark, "string", expected, fn.parse_date("x")) == expected


def test_parse_timestamp(spark):
    expected = {
        "2025-12-31T08:30:15": datetime(2025, 12, 31, 8, 30, 15),
        " 2025-12-31 08:30:15.000250 ": datetime(2025, 12, 31, 8, 30, 15, 250),
        "2025-12-31T08:30:15.1234567": datetime(2025, 12, 31, 8, 30, 15, 123_456),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "2025-12-31": datetime(2025, 12, 31),
        **dict.fromkeys(
            ["08:30:15.250", "T08:30:15.25", "2025-12-31 24:00:00", "now", "", None]
        ),
    }
    assert evaluate(spark, "string", expected, fn.parse_timestamp("x")) == expected


def test_parse_stamp_requires_time_and_rejects_time_zone(spark):
    expected = {
        " 2025-12-31T08:30:15.5 ": datetime(2025, 12, 31, 8, 30, 15, 500_000),
        **dict.fromkeys(
            ["2025-12-31", "2025-12-31 08:30:15+02:00", "2025-02-30 08:30:15", None]
        ),
    }
    assert evaluate(spark, "string", expected, fn.parse_stamp("x")) == expected


def test_parse_double(spark):
    expected = {
        **{"12.5": 12.5, " -3 ": -3.0, "+.5": 0.5, "7.": 7.0, "007": 7.0, "1.0E7": 1e7},
        **{"1.7E308": 1.7e308, "-1.5e+100": -1.5e100, "4.9E-324": 4.9e-324},
        **dict.fromkeys(
            ["1,250", "$40", "n/a", "NaN", "Infinity", "5d", "0x1p3", "1e999", "7\t"]
        ),
    }
    assert evaluate(spark, "string", expected, fn.parse_double("x")) == expected


def test_parse_integer_truncates_fractional_part(spark):
    expected = {
        **{
            "7": 7,
            " 7.0 ": 7,
            "-7.9": -7,
            "+07": 7,
            ".9": 0,
            "2147483647.9": 2**31 - 1,
        },
        **{"1e2": 100, "-1.259E2": -125, "1e10": None, "1e300": None},
        **dict.fromkeys(
            ["2147483648", "1,250", "7.5.1", "7.x1", "1 2", "\t7", "-", "", None]
        ),
    }
    assert evaluate(spark, "string", expected, fn.parse_integer("x")) == expected


def test_parse_integer_preserves_bigint_precision(spark):
    expected = {"9007199254740993": 2**53 + 1, "9223372036854775807.0": 2**63 - 1}
    assert (
        evaluate(spark, "string", expected, fn.parse_integer("x", "bigint")) == expected
    )


def test_parse_boolean(spark):
    expected = {
        **dict.fromkeys(["True", "T", " yes ", "Y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "No", "n", " 0"], False),
        **dict.fromkeys(["maybe", "2", "1.0", "yes\t", "", None]),
    }
    assert evaluate(spark, "string", expected, fn.parse_boolean("x")) == expected


def test_tidy_label_trims_spaces_but_not_tabs(spark):
    expected = {" open ": "OPEN", "société": "SOCIÉTÉ", "open\t": "OPEN\t", None: None}
    assert evaluate(spark, "string", expected, fn.tidy_label("x")) == expected


def test_tier_lower_bound_is_inclusive(spark):
    expected = {500.0: "high", 499.99: "mid", 100.0: "mid", -1.0: "low", None: "low"}
    tier = fn.tier("x", {"mid": 100, "high": 500}, otherwise="low")
    assert evaluate(spark, "double", expected, tier) == expected


@pytest.mark.parametrize("fallback", [None, 0.0])
def test_ratio_requires_positive_denominator(spark, fallback):
    expected = {4: 0.75, 0: fallback, -4: fallback, None: fallback}
    assert (
        evaluate(spark, "int", expected, fn.ratio("1 + 2", "x", fallback)) == expected
    )


def test_verdict_treats_null_as_failure(spark):
    expected = {0: "PASS", 1: "FAIL", None: "FAIL"}
    assert (
        evaluate(spark, "int", expected, fn.verdict("x = 0", "PASS", "FAIL"))
        == expected
    )


def test_date_key_and_month_label_handle_mistyped_years(spark):
    dates = [date(2024, 2, 29), date(224, 5, 6), None]
    keys = evaluate(spark, "date", dates, fn.date_key("x"))
    labels = evaluate(spark, "date", dates, fn.month_label("x"))
    assert list(keys.values()) == [20240229, 2240506, None]
    assert list(labels.values()) == ["2024-02", "0224-05", None]


def test_days_before_counts_utc_calendar_days(spark):
    new_year_in_utc = datetime(2025, 12, 31, 20, tzinfo=timezone(timedelta(hours=-5)))
    expected = {datetime(2025, 12, 31, 23, 59): 1, datetime(2026, 1, 3): -2, None: None}
    assert (
        evaluate(spark, "timestamp", expected, fn.days_before(new_year_in_utc, "x"))
        == expected
    )


def test_rounded_mean_at_midpoint_is_independent_of_summation_order(spark):
    expected = {
        10.7: 2.68,
        10.699999999999998: 2.68,
        -10.7: -2.68,
        10.6999: 2.67,
        None: None,
    }
    assert evaluate(spark, "double", expected, fn.rounded_mean("x", "4", 2)) == expected
