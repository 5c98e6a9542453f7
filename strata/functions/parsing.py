"""Parse exported strings into typed values. Invalid input becomes null and never fails a job.

A plain cast is too lenient: it accepts ``45678`` as a date, ``08:30`` as a timestamp for today
and ``NaN`` or ``5d`` as numbers. The format is therefore validated before casting. A regular
expression costs several times as much as the cast, so common formats take a fast path without one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats used by the exports. The maximum exponent of a double is 308.
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d*)?"
BARE_FRACTION_PATTERN = r"[+-]?\.\d+"
EXPONENT_PATTERN = r"[eE](?:-\d+|\+?[0-2]?\d\d?|\+?30[0-8])"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def _full_match_sql(text: str, pattern: str) -> str:
    """Build a SQL predicate that ``text`` fully matches ``pattern``, ignoring space padding."""
    return rf"{text} RLIKE r'^ *(?:{pattern}) *\z'"


def _has_no_tab_sql(text: str) -> str:
    """Build a SQL predicate rejecting tabs: casts trim them, but only spaces are valid padding."""
    return rf"NOT contains({text}, '\t')"


def _when_date_like(text: str, value: str) -> Column:
    """Return ``value`` if ``text`` is long enough for a date and starts with a four-digit year."""
    trimmed = f"trim({text})"
    is_date_like = f"octet_length({trimmed}) >= 10 AND instr({trimmed}, '-') = 5 AND {trimmed} NOT LIKE '0000%'"
    return F.expr(f"if({is_date_like}, {value}, NULL)")


def parse_timestamp(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with ``T`` or a space and optional fractional seconds."""
    return _when_date_like(text, f"try_cast({text} AS timestamp)")


def parse_stamp(text: str) -> Column:
    """Parse an export timestamp. It orders versions, so bare dates and UTC offsets are rejected."""
    return F.when(
        F.expr(_full_match_sql(text, TIMESTAMP_PATTERN)), parse_timestamp(text)
    )


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a valid time."""
    # Casting directly to date is cheaper, but would ignore invalid text after the date.
    via_timestamp = f"date(try_cast({text} AS timestamp))"
    return _when_date_like(
        text,
        f"if(octet_length({text}) = 10, try_cast({text} AS date), {via_timestamp})",
    )


def parse_double(text: str) -> Column:
    """Parse a double. The only letter allowed is an exponent, since JVM exporters write 1.0E7."""
    is_plain = f"lower({text}) = upper({text}) AND {_has_no_tab_sql(text)}"
    is_number = _full_match_sql(
        text, f"(?:{DECIMAL_PATTERN}|{BARE_FRACTION_PATTERN})(?:{EXPONENT_PATTERN})?"
    )
    return F.expr(f"if({is_plain} OR {is_number}, try_cast({text} AS double), NULL)")


def parse_integer(text: str, sql_type: str = "int") -> Column:
    """Parse the integer part of any ``parse_double`` number; null if it overflows ``sql_type``.

    The fraction is stripped from the string, since casting via double would corrupt 64-bit ids.
    """
    fast_path = f"if({_has_no_tab_sql(text)}, try_cast({text} AS {sql_type}), NULL)"
    fallback = f"""CASE
        WHEN {_full_match_sql(text, DECIMAL_PATTERN)} THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
        WHEN {_full_match_sql(text, BARE_FRACTION_PATTERN)} THEN 0
        WHEN {_full_match_sql(text, f"(?:{DECIMAL_PATTERN}|{BARE_FRACTION_PATTERN}){EXPONENT_PATTERN}")}
            THEN try_cast(try_cast({text} AS decimal(38, 19)) AS {sql_type})
    END"""
    return F.expr(f"coalesce(if(contains({text}, '.'), NULL, {fast_path}), {fallback})")


def parse_boolean(text: str) -> Column:
    """Parse true/t/yes/y/1 as true and false/f/no/n/0 as false, case-insensitively."""
    normalized = f"lower(trim({text}))"
    return F.expr(
        f"CASE WHEN {normalized} IN {TRUE_VALUES} THEN true WHEN {normalized} IN {FALSE_VALUES} THEN false END"
    )
