"""Detect keys and passwords, using regexes for known formats and Shannon entropy for the rest.

Entropy is computed over a sliding window. Each step updates the counts of the incoming and outgoing
characters and the sum of c·log2(c), so its cost is independent of the window size.
Averaging over the whole string would let a long, low-entropy prefix mask a key. All logic runs per
row using built-in Spark functions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import let, make_struct
from strata.llm.frames import text_or_empty, with_struct_fields
from strata.llm.spans import add_uncovered_spans, find_matches, find_valid_spans

PATTERN_KINDS = ("assign", "access", "hex")

# Patterns reported regardless of entropy: an assignment to a credential-like name, an access key
# id, and a long run of hexadecimal digits.
_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
_MIN_ASSIGNED_CHARS = 12


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding ``window`` size and entropy threshold in ``bits`` per character."""

    name: str
    alphabet: str
    window: int
    bits: float


# Smallest alphabet first. About 95% of uniformly random windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=20, bits=3.0),
    CharacterClass("base32", string.ascii_uppercase + "234567", window=20, bits=3.5),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", window=20, bits=3.8
    ),
)

# Common false positives. Entropy candidates that match any of these patterns are not reported.
ALLOW_LIST = (
    r"^[0-9_/+-]++$",  # numbers and dates
    r"^[A-Z_/-]++$",  # constants
    r"^(?:[A-Z]?[a-z]{2,}+|[_/-](?:[a-z]?[0-9]++|[a-z]\b)?)++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",  # documentation placeholders
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
) -> DataFrame:
    """Add the secrets detected in each text as arrays of spans sorted by start offset.

    ``pattern_spans`` holds matches of known formats (``PATTERN_KINDS``), which the allow-list never
    suppresses. ``spans`` also includes other high-entropy strings, labelled ``entropy_<class>`` by
    the first class whose threshold they meet. Use ``spans.redact_spans`` to redact them.

    A null or empty text has no spans. Texts and candidates are never truncated, and the entropy
    threshold is inclusive.
    """
    full_text = text_or_empty(text)

    def combine_spans(pattern_spans: Column) -> Column:
        entropy_spans = _find_entropy_spans(full_text, classes, allow_list)
        return make_struct(
            pattern_spans=pattern_spans,
            spans=add_uncovered_spans(pattern_spans, entropy_spans),
        )

    return with_struct_fields(docs, let(_find_pattern_spans(full_text), combine_spans))


def _find_pattern_spans(text: Column) -> Column:
    def has_long_value(assignment: Column) -> Column:
        return F.length(F.regexp_extract(assignment, _ASSIGN, 2)) >= _MIN_ASSIGNED_CHARS

    pattern_spans = F.concat(
        find_valid_spans(text, "assign", _ASSIGN, has_long_value),
        find_valid_spans(text, "access", _ACCESS),
        find_valid_spans(text, "hex", _HEX),
    )
    return F.array_sort(
        pattern_spans, lambda left, right: left["start"] - right["start"]
    )


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def is_not_allow_listed(candidate: Column) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return ~candidate["value"].rlike(allow_pattern) if allow_list else F.lit(True)

    def classify(candidate: Column) -> Column:
        kinds = (
            F.when(_has_high_entropy(candidate["value"], c), f"entropy_{c.name}")
            for c in classes
        )
        return make_struct(
            kind=F.coalesce(*kinds), start=candidate["start"], end=candidate["end"]
        )

    alphabet = "".join(c.alphabet for c in classes)
    candidate_pattern = (
        _build_run_pattern(alphabet, min(c.window for c in classes)) + "={0,2}"
    )
    candidates = F.filter(
        find_matches(text, "candidate", candidate_pattern), is_not_allow_listed
    )
    return F.filter(
        F.transform(candidates, classify), lambda span: span["kind"].isNotNull()
    )


def _has_high_entropy(candidate: Column, character_class: CharacterClass) -> Column:
    pattern = _build_run_pattern(character_class.alphabet, character_class.window)
    runs = F.regexp_extract_all(candidate, F.lit(pattern), 0)
    return F.exists(
        runs,
        lambda run: max_window_entropy(run, character_class) >= character_class.bits,
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    escaped_chars = "".join(
        f"\\x{code:02x}" for code in sorted(set(alphabet.encode("ascii")))
    )
    return f"[{escaped_chars}]{{{min_length},}}"


def max_window_entropy(run: Column, character_class: CharacterClass) -> Column:
    """Return the maximum window entropy of a run of the class's characters, in bits per character.

    A window's entropy is log2(w) - sum(c·log2(c)) / w over its character counts c, so the
    minimum sum gives the maximum entropy. Returns null if the run is shorter than the window.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    c_log_c = F.lit(
        [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        count = F.element_at(counts, symbol)
        before = F.slice(counts, 1, symbol - 1)
        after = F.slice(counts, symbol + 1, len(alphabet))
        return make_struct(
            counts=F.concat(before, F.array(count + delta), after),
            sum=state["sum"] - c_log_c[count] + c_log_c[count + delta],
            least=state["least"],
        )

    def find_min_sum(symbols: Column) -> Column:
        def advance_window(state: Column, end_index: Column) -> Column:
            updated = state.withField("least", F.least(state["least"], state["sum"]))
            next_state = let(
                updated, lambda s: update_count(s, symbols[end_index - window + 1], -1)
            )
            return F.when(end_index >= window - 1, next_state).otherwise(state)

        def step(state: Column, i: Column) -> Column:
            return let(
                update_count(state, symbols[i], +1),
                lambda state: advance_window(state, i),
            )

        initial_state = make_struct(
            counts=F.array_repeat(F.lit(0), len(alphabet)),
            sum=F.lit(0.0),
            least=F.lit(None).cast("double"),
        )
        return F.aggregate(F.transform(symbols, lambda _, i: i), initial_state, step)[
            "least"
        ]

    characters = F.regexp_extract_all(run, F.lit("."), 0)
    symbols = F.transform(
        characters, lambda character: F.position(character, F.lit(alphabet))
    )
    # Round so that floating-point drift in the running sum cannot flip a result at the threshold.
    return F.round(math.log2(window) - let(symbols, find_min_sum) / window, 6)
