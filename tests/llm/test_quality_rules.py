"""Test quality metrics against a Python reference and line filters on synthetic noisy text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.llm.quality_rules import QualityRules, apply_quality_rules
from strata.llm.queries import document_quality
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    generate_sentence,
    read_corpus_rows,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def _expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_corpus_metrics_match_reference(spark, corpus):
    expected = [_expected_metrics(*row[:2]) for row in read_corpus_rows(corpus)]
    quality_df = document_quality(spark, corpus).filter("NOT (base_failed AND kept)")
    assert_same_rows(quality_df.select(*METRIC_COLUMNS), expected)


def test_random_text_metrics_match_reference(spark):
    fragments = ["a ", "b ", "A\t", "a", "\n", "\r\n", "😀 ", "#", "\u00a0", "\x0b"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(250)
    ]
    quality_df = apply_quality_rules(create_docs_df(spark, texts))
    assert_same_rows(
        quality_df.select(*METRIC_COLUMNS),
        [_expected_metrics(*row) for row in enumerate(texts)],
    )


def test_each_rule_removes_matching_lines(spark):
    expected_failures = {
        "Home | News | Contact.": (1, 0, 0),
        "Shop > Garden > Tools": (1, 0, 0),
        " Read more... ": (1, 0, 0),
        "This site uses cookies.": (0, 1, 0),
        "cheap shoes best shoes buy shoes": (0, 0, 1),
        "WIN!! BIG!! NOW!!": (0, 0, 1),
        "a### b$$$ c.%%% d.": (0, 0, 1),
        "Oh!": (0, 0, 0),
        '"It costs $5 & more," she said. And then': (0, 0, 0),
        "今日は晴れです。": (0, 0, 0),
        f"{generate_sentence(1)} The court read the privacy policy.": (0, 0, 0),
        " ": (0, 0, 0),
    }
    quality_df = apply_quality_rules(create_docs_df(spark, list(expected_failures)))
    failure_counts = F.struct(
        "n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"
    )
    assert collect_by_doc_id(quality_df, failure_counts) == list(
        expected_failures.values()
    )
    assert collect_by_doc_id(quality_df, "clean_text") == [
        "" if any(counts) else line for line, counts in expected_failures.items()
    ]


def test_rejects_document_when_too_much_text_is_removed(spark):
    sentence = "x" * 68 + "."
    texts = [
        f"{sentence}\n{'y' * 30}",
        f"{sentence}\n{'y' * 31}",
        f"{sentence}\n\n{sentence}",
        None,
    ]
    quality_df = apply_quality_rules(
        create_docs_df(spark, texts), QualityRules(min_words=1)
    )
    assert collect_by_doc_id(quality_df, "kept") == [True, False, True, False]
    assert collect_by_doc_id(quality_df, "clean_text") == [
        sentence,
        sentence,
        texts[2],
        "",
    ]


def test_kept_flag_agrees_with_quality_labels(spark, sample_corpus):
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
    is_high_quality = {label["doc_id"]: label["quality"] == 1 for label in labels}
    rows = document_quality(spark, sample_corpus).filter("NOT base_failed").collect()
    matches = [
        row.kept == is_high_quality[row.doc_id]
        for row in rows
        if row.doc_id in is_high_quality
    ]
    assert sum(matches) > 0.98 * len(matches) > 200
