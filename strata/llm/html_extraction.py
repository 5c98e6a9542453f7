"""Extract the main text of web pages using line-based text density.

After stripping the markup, line lengths are summed over a sliding window. The sum rises sharply
where an article begins and drops to zero where it ends, while notices and teasers produce only
small peaks. Each page is processed within its own row, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import make_struct
from strata.llm.frames import text_or_empty, with_struct_fields
from strata.llm.html_lines import Line, extract_page_lines

WINDOW = 3
SURGE_SHARE = 0.4

# A line's length is multiplied by this weight for each landmark that encloses it.
_LANDMARK_WEIGHT = 8


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    window: int = WINDOW,
    surge_share: float = SURGE_SHARE,
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, joined by single spaces.

    Lengths are summed over ``window`` lines, and a region is dense if a sum reaches ``surge_share``
    of the page's maximum. Short articles are thus still found, and tied regions are all kept.

    Null pages, empty pages and pages without an article yield an empty string. Pages are never
    truncated, and malformed or incomplete markup is parsed on a best-effort basis.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py(), window, surge_share) for page in batch),
            pa.string(),
        )

    return with_struct_fields(pages, make_struct(text=extract(text_or_empty(html))))


def main_text(html: str, window: int = WINDOW, surge_share: float = SURGE_SHARE) -> str:
    """Extract the article text from a single page.

    An ad or section break ends a dense region, and a short paragraph after it may not reach the
    threshold again. Lines in the same flow as the longest line are therefore kept as well.
    """
    lines = extract_page_lines(html)
    positions = []
    lengths = []
    if not lines:
        return ""
    for line in lines:
        lengths += [0] * window * line.is_set_apart + [_weighted_length(line)]
        positions.append(len(lengths) - 1)
    regions = find_dense_regions(lengths, window, surge_share)
    dense_positions = {
        position for start, end in regions for position in range(start, end)
    }
    main_flow = max(lines, key=_weighted_length).flow
    return " ".join(
        line.text
        for line, position in zip(lines, positions)
        if position in dense_positions
        or (main_flow is not None and line.flow == main_flow)
    )


def _weighted_length(line: Line) -> int:
    return max(len(line.text) - line.linked_chars, 1) * _LANDMARK_WEIGHT**line.landmarks


def find_dense_regions(
    lengths: Sequence[int], window: int, surge_share: float
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each run of nonzero window sums that hits the threshold."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths) + 1)
    ]
    threshold = max(surge_share * max(window_sums), 1)
    start, is_dense = 0, False
    for i, window_sum in enumerate(window_sums):
        is_dense |= window_sum >= threshold
        if window_sum == 0:
            if is_dense:
                yield start, i
            start, is_dense = i + 1, False
