"""Line-level quality filtering: drop non-prose lines, then flag documents that lose too much text.

All logic runs per row using built-in Spark functions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import WORD_PATTERN, let, make_struct, total
from strata.llm.frames import text_or_empty, with_struct_fields

# Sentence-ending punctuation in Latin, CJK, Arabic and Devanagari scripts.
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?:\s|\z)|[。！？؟।]"""
# Symbols that are rare in prose, and separators used between menu entries.
_SYMBOL = r"[!#$%&*+<=>?@\\^_{|}~]"
_SEPARATORS = ("|", "›", "→", "•", "·", " > ", " » ", " / ")
_MIN_SYMBOLS = 4
_MIN_SEPARATORS = 2

# Common link and button labels.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "share this",
    "skip to content",
    "contact us",
    "about us",
)
# Phrases found in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

_COUNTED_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents.

    A line fails ``navigation`` if it is one of ``navigation_labels``, or has two or more
    separators and averages at most ``max_menu_entry_chars`` characters per entry. It fails
    ``boilerplate`` if it contains one of ``boilerplate_phrases`` and has at most
    ``max_notice_chars`` characters; longer lines are assumed to just mention the phrase. It fails
    ``punctuation`` if it has no sentence terminator, or if four or more symbols make up more than
    ``max_symbol_share`` of it. Labels and phrases must be lowercase.
    """

    max_symbol_share: float = 0.12
    max_menu_entry_chars: int = 25
    max_notice_chars: int = 300
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality rules.

    Adds these metrics for the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line), ``n_repeat_words`` (words covered by
    a repeated trigram) and ``base_failed`` (too few words or too many repeated words).
    Also adds the cleaning results: ``clean_text``, the number of lines removed by each rule
    (``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``), ``lost_share``
    (fraction of characters removed) and ``kept`` (false if ``base_failed`` is true or
    ``lost_share`` exceeds its threshold).

    A null text is treated as empty: all counts are 0 and it is not kept. Blank lines are
    preserved, texts are never truncated, and a value exactly at a threshold passes.
    """

    def evaluate_document(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        base_failed = (words["n_words"] < rules.min_words) | (
            100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
        )
        return make_struct(
            n_words=words["n_words"],
            word_chars=words["word_chars"],
            n_symbols=F.regexp_count(full_text, F.lit(_COUNTED_SYMBOL)).cast("long"),
            n_dup_lines=lines["n_dup_lines"],
            n_repeat_words=words["n_repeat_words"],
            base_failed=base_failed,
            clean_text=lines["clean_text"],
            **{f"n_{rule}_lines": lines[rule] for rule in _LINE_RULES},
            lost_share=lines["lost_share"],
            kept=~base_failed & (lines["lost_share"] <= rules.max_lost_share),
        )

    full_text = text_or_empty(text)
    line_results = F.transform(
        F.split(full_text, "\n"), lambda line: _evaluate_line_rules(line, rules)
    )
    metrics = make_struct(
        words=let(
            F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0),
            _compute_word_metrics,
        ),
        lines=let(line_results, lambda lines: _compute_line_metrics(lines, full_text)),
    )
    return with_struct_fields(docs, let(metrics, evaluate_document))


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def is_menu(n_separators: Column) -> Column:
        has_short_entries = (
            F.length(line) <= (n_separators + 1) * rules.max_menu_entry_chars
        )
        return (n_separators >= _MIN_SEPARATORS) & has_short_entries

    def count_occurrences(separator: str) -> Column:
        removed_bytes = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit(separator))
        )
        return removed_bytes / len(separator.encode())

    label = F.lower(F.regexp_replace(line, r"^\P{L}+|\P{L}+\z", ""))
    is_label = (F.length(line) <= rules.max_menu_entry_chars) & label.isin(
        *rules.navigation_labels
    )
    return is_label | let(sum(map(count_occurrences, _SEPARATORS)), is_menu)


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        F.lower(line), lambda lower: F.exists(phrases, lambda p: lower.contains(p))
    )
    return (F.length(line) <= rules.max_notice_chars) & has_phrase


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    max_symbols = F.greatest(
        F.length(line) * rules.max_symbol_share, F.lit(_MIN_SYMBOLS - 1)
    )
    return ~line.rlike(_SENTENCE_END) | (
        F.regexp_count(line, F.lit(_SYMBOL)) > max_symbols
    )


_LINE_RULES: dict[str, Callable[[Column, QualityRules], Column]] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "punctuation": _is_badly_punctuated,
}


def _evaluate_line_rules(line: Column, rules: QualityRules) -> Column:
    """Return a struct of ``line``, ``has_word`` and the first ``failed`` rule (null if none)."""
    failures = (
        F.when(predicate(line, rules), rule) for rule, predicate in _LINE_RULES.items()
    )
    has_word = line.rlike(WORD_PATTERN)
    return make_struct(
        line=line, has_word=has_word, failed=F.when(has_word, F.coalesce(*failures))
    )


def _compute_line_metrics(lines: Column, full_text: Column) -> Column:
    def filter_lines(condition: Callable[[Column], Column]) -> Column:
        return F.filter(lines, condition)["line"]

    def count_failures(rule: str) -> Column:
        return F.size(filter_lines(lambda line: line["failed"] == rule)).cast("long")

    non_blank_lines = filter_lines(lambda line: line["has_word"])
    removed_lines = filter_lines(lambda line: line["failed"].isNotNull())
    return make_struct(
        n_dup_lines=(
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        clean_text=F.array_join(
            filter_lines(lambda line: line["failed"].isNull()), "\n"
        ),
        lost_share=F.length(F.array_join(removed_lines, "\n"))
        / F.greatest(F.length(full_text), F.lit(1)),
        **{rule: count_failures(rule) for rule in _LINE_RULES},
    )


def _compute_word_metrics(words: Column) -> Column:
    return make_struct(
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_repeat_words=let(_find_repeated_window_starts(words), _count_covered_words),
    )


def _find_repeated_window_starts(words: Column) -> Column:
    """Return the start indices of word windows that occur more than once, in ascending order.

    Sorting makes duplicates adjacent. A cheap first pass sorts longs that pack a 32-bit hash (high
    bits) and the start index (low bits). Only windows that share a hash are then sorted by text.
    """

    def get_window_words(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def encode_window(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_window_words(start)), 32).bitwiseOR(start)

    def decode_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return make_struct(
            words=F.concat_ws(" ", *get_window_words(start)), start=start
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(first_words, encode_window), lambda x: F.shiftright(x, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, decode_window), lambda x: x["words"]
    )
    return F.sort_array(duplicates["start"])


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. The key must be a prefix of the sort order."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_same_key(value: Column, i: Column) -> Column:
            return key(value).eqNullSafe(key(F.get(sorted_values, i)))

        return F.filter(
            sorted_values,
            lambda value, i: has_same_key(value, i - 1) | has_same_key(value, i + 1),
        )

    return let(F.sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at sorted ``starts``, counting overlaps once."""
    width = F.lit(_REPEAT_WINDOW)
    return total(
        F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
    )
