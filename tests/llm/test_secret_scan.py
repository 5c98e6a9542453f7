"""Test secret scanning against a Python reference. All keys and passwords are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import spans
from strata.llm.queries import document_secrets
from strata.llm.secret_scan import CHARACTER_CLASSES, max_window_entropy, scan_secrets
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    read_corpus_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_SECRET = "q7Zr2LmX9vKd4TbN8sWy1HcF"


def _pattern_spans(text: str) -> list[str]:
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda item: item[1].start())
    ]


def test_corpus_counts_and_digests_match_reference(spark, corpus):
    def build_expected_row(doc_id, text, *_):
        expected_spans = _pattern_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )

    expected = [build_expected_row(*row) for row in read_corpus_rows(corpus)]
    assert_same_rows(document_secrets(spark, corpus).drop("spans"), expected)


def test_pattern_spans_are_preserved_on_random_text(spark):
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABC1234",
        "c0ffee12",
        "😀",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=120)) for seed in range(300)
    ]
    scanned_df = scan_secrets(create_docs_df(spark, texts))
    actual = collect_by_doc_id(
        scanned_df,
        F.array(*(spans.format_spans(F.col(c)) for c in ("pattern_spans", "spans"))),
    )
    for text, (pattern_spans, all_spans) in zip(texts, actual):
        assert pattern_spans == ",".join(_pattern_spans(text))
        assert set(_pattern_spans(text)) <= set(all_spans.split(","))


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_max_window_entropy_matches_brute_force(spark, character_class):
    alphabet = character_class.alphabet
    window_size = character_class.window
    rng = random.Random(0)

    def compute_max_entropy(text: str) -> float:
        windows = (
            Counter(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        return max(
            -sum(c / window_size * math.log2(c / window_size) for c in w.values())
            for w in windows
        )

    texts = [
        "".join(rng.choices(alphabet[-size:], k=window_size + size - 1))
        for size in range(1, 70)
    ]
    actual = collect_by_doc_id(
        create_docs_df(spark, texts), max_window_entropy(F.col("text"), character_class)
    )
    assert actual == pytest.approx(
        [compute_max_entropy(text) for text in texts], abs=1e-6
    )


def test_detects_high_entropy_spans_unless_allow_listed(spark):
    expected = {
        f"😀 {FAKE_SECRET}== end": "entropy_base64:2:28",
        "9F86D081884C7D659A2FEAA0C55AD015": "entropy_hex:0:32",
        "JBSWY3DPEHPK3PXPQ2LM7ZRT": "entropy_base32:0:24",
        "0" * 3 + "z" * 20_000 + FAKE_SECRET: "entropy_base64:0:20027",
        f"password={FAKE_SECRET}": "assign:0:33",
        "password=example-placeholder": "assign:0:28",
        "quickbrownfoxjumpsoverthelazydog": "",
        "getBackgroundColorWithFlux org/project/quick-views/v2": "",
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301": "",
        f"sha256-{FAKE_SECRET} {FAKE_SECRET}EXAMPLE": "",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1": "",
        None: "",
    }
    docs = create_docs_df(spark, list(expected))
    assert collect_by_doc_id(
        scan_secrets(docs), spans.format_spans(F.col("spans"))
    ) == list(expected.values())
    unfiltered_spans = collect_by_doc_id(
        scan_secrets(docs, allow_list=()), spans.format_spans(F.col("spans"))
    )
    assert unfiltered_spans[6] == "entropy_base64:0:32"


def test_redaction_merges_overlaps_and_handles_many_spans(spark):
    digest = "0123456789abcdef"
    texts = [
        f"😀 token='{digest}'\ufeff {digest}\ufeffé",
        "clean",
        None,
        f"{digest} " * 20_000,
    ]
    redacted = spans.redact_spans(F.col("text"), F.col("spans"))
    expected = ["😀 [ASSIGN]'\ufeff [HEX]\ufeffé", "clean", None, "[HEX] " * 20_000]
    assert (
        collect_by_doc_id(scan_secrets(create_docs_df(spark, texts)), redacted)
        == expected
    )
