"""Column expressions for finding, merging, formatting and redacting text spans.

A span is a struct of ``kind``, ``start`` and exclusive ``end``, with 0-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.arrays import let, make_struct, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match is a span with its ``value`` and the unmatched text ``before`` and ``after`` it.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: make_struct(
                kind=F.lit(kind),
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=gaps[i],
                after=gaps[i + 1],
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda gaps: build_matches(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def as_span(match: Column) -> Column:
    """Convert a match to a span by dropping its text fields."""
    return make_struct(kind=match["kind"], start=match["start"], end=match["end"])


def find_valid_spans(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans for matches that pass ``is_valid``. Invalid matches still consume their text."""
    matches = find_matches(text, kind, pattern)
    if is_valid is not None:
        matches = F.filter(matches, lambda match: is_valid(match["value"]))
    return F.transform(matches, as_span)


def add_uncovered_spans(confirmed: Column, candidates: Column) -> Column:
    """Return all confirmed spans plus candidates not contained in another span, sorted by start.

    Among candidates with identical offsets, the first in the array is kept.
    """

    def drop_covered(sorted_entries: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: entry["is_certain"]
                | (entry["span"]["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
            )["span"]

        return let(prefix_scan(sorted_entries["span"]["end"], F.greatest), filter_spans)

    def add_sort_keys(spans: Column, is_confirmed: bool) -> Column:
        return F.transform(
            spans,
            lambda span, i: make_struct(
                start=span["start"],
                longest_first=-span["end"],
                precedence=F.lit(-1) if is_confirmed else i,
                is_certain=F.lit(is_confirmed),
                span=span,
            ),
        )

    return let(
        F.sort_array(
            F.concat(add_sort_keys(confirmed, True), add_sort_keys(candidates, False))
        ),
        drop_covered,
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Returns null for a null text.

    ``spans`` must be sorted by start offset. Overlapping spans collapse into one placeholder.
    """

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        def slice_after_span(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i), F.lit(0))
            segment = F.substring(utf32, start * 4 + 1, (end - start) * 4)
            return F.when(
                start <= end,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32"),
            )

        segments = F.transform(
            spans,
            lambda span, i: F.concat(
                slice_after_span(i - 1, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_after_span(F.size(spans) - 1, F.length(text)),
        )

    inputs = make_struct(
        points=F.encode(text, "UTF-32"), reach=prefix_scan(spans["end"], F.greatest)
    )
    redacted = let(
        inputs, lambda inputs: build_redacted_text(inputs["points"], inputs["reach"])
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
