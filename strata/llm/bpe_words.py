"""Pre-tokenization regex that splits text into the words byte-level BPE encodes separately."""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pattern used to train the vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SURROGATES = range(0xD800, 0xE000)


@cache
def word_pattern() -> re.Pattern[str]:
    """Compile ``SPLIT_PATTERN`` with explicit ranges for letters, numbers and whitespace.

    Regex engines use different Unicode versions, and a letter that only one of them recognizes
    changes the surrounding tokens. Arrow's Unicode tables are used because they match tiktoken's.
    """
    code_points = np.r_[: _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    letters, numbers = (
        _format_char_ranges(
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        )
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    char_classes = {
        r"[^\s\p{L}\p{N}]": f"[^{_WHITE_SPACE}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{_WHITE_SPACE}]",
        r"\S": f"[^{_WHITE_SPACE}]",
    }
    class_pattern = "|".join(map(re.escape, char_classes))
    return re.compile(
        re.sub(class_pattern, lambda match: char_classes[match[0]], SPLIT_PATTERN)
    )


def _format_char_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as the ranges of a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
