"""Incremental, gap-based sessionization of events by key.

A *partial session* runs from ``session_start`` to ``session_end`` with no gap above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_partial_sessions(
    events: DataFrame,
    key: str,
    timestamp_column: str,
    gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate events into one partial session per key and tumbling window of length ``gap``.

    Events in the same window cannot be more than ``gap`` apart, so a plain aggregation is enough.
    Each key produces at most one row per window, regardless of its event count.
    """
    window = F.window(
        timestamp_column, f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        events.groupBy(key, window)
        .agg(*_session_bounds(timestamp_column, timestamp_column), *measures)
        .drop("window")
    )


def merge_sessions(
    sessions: DataFrame, key: str, gap: timedelta, measures: Sequence[Column]
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        sessions.withColumn("_opens", idle_micros > gap // timedelta(microseconds=1))
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*_session_bounds("session_start", "session_end"), *measures)
        .drop("_session")
    )


def _session_bounds(start: str, end: str) -> tuple[Column, Column]:
    return F.min(start).alias("session_start"), F.max(end).alias("session_end")
