"""Test PII detection against a Python reference and held-out sentences. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from strata.llm import pii, spans
from strata.llm.pii import find_pii
from strata.llm.pii_model import (
    PiiModel,
    calibrate_threshold,
    fit_pii_model,
    build_score_expression,
)
from strata.llm.pii_starter import generate_synthetic_sentences
from strata.llm.queries import document_personal_data
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    read_corpus_rows,
)


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(_digits(v)) <= 15),
}


def _strict_spans(text: str) -> list[str]:
    may_match = {"email": "@" in text, "ip": "." in text}
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in FORMATS.items()
        if may_match.get(kind, True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return fit_pii_model(generate_synthetic_sentences(spark))


def test_corpus_counts_and_digests_match_reference(spark, corpus, model, monkeypatch):
    def build_expected_row(doc_id, text, *_):
        expected_spans = _strict_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in expected_spans) for kind in FORMATS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )

    monkeypatch.setattr(pii, "fit_pii_model", lambda _: model)
    expected = [build_expected_row(*row) for row in read_corpus_rows(corpus)]
    assert_same_rows(document_personal_data(spark, corpus).drop("spans"), expected)


def test_strict_spans_are_preserved_on_random_text(spark, model):
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        "+1",
        " ",
        "-",
        "(",
        "0",
        "25.",
        "256.",
        "4111",
        "00000000",
        "😀",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=150)) for seed in range(300)
    ]
    formatted_spans = F.array(
        *(spans.format_spans(F.col(name)) for name in ("strict_spans", "spans"))
    )
    actual = collect_by_doc_id(
        find_pii(create_docs_df(spark, texts), model), formatted_spans
    )
    for text, (strict_spans, all_spans) in zip(texts, actual):
        assert strict_spans == ",".join(_strict_spans(text))
        assert set(_strict_spans(text)) <= set(all_spans.split(","))
    assert all(
        any(kind in strict_spans for strict_spans, _ in actual) for kind in FORMATS
    )


def test_precision_and_recall_on_held_out_sentences(spark, model):
    holdout_df = generate_synthetic_sentences(spark, 8_000).join(
        generate_synthetic_sentences(spark), "text", "left_anti"
    )
    rows = find_pii(holdout_df.withColumnRenamed("spans", "truth"), model).collect()
    recall_hits = [true_span in row.spans for row in rows for true_span in row.truth]
    precision_hits = [
        span in row.truth
        for row in rows
        for span in row.spans
        if span not in row.strict_spans
    ]
    assert sum(recall_hits) > 0.95 * len(recall_hits) > 500
    assert sum(precision_hits) > 0.95 * len(precision_hits) > 300


def test_redaction_depends_on_format_and_context(spark, model):
    expected = {
        "Please call 2025550143 today.": "Please call [PHONE] today.",
        "Reach us on (202) 555-0143.": "Reach us on [PHONE].",
        "😀 jane.doe [at] example [dot] org": "😀 [EMAIL]",
        "My SSN is 900-12-3456.": "My SSN is [NATIONAL_ID].",
        "I paid with 4111111111111112 there": "I paid with [CARD] there",
        "from 192.0.2.17 and +1 (202) 555-0143": "from [IP] and [PHONE]",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped.",
        "Tracking no. 4111111111111112",
        "On 2024-03-17 it cost $12345.67, under version 2.0 of 1998-2004.",
        "Plain words only.",
        "",
        None,
    ]
    pii_df = find_pii(create_docs_df(spark, [*expected, *non_pii_texts]), model)
    assert collect_by_doc_id(
        pii_df, spans.redact_spans(F.col("text"), F.col("spans"))
    ) == [*expected.values(), *non_pii_texts]


def test_long_inputs_do_not_hang_or_overflow(spark, model):
    texts = [
        "a" * 300_000,
        "1 " * 30_000,
        "x@" + "b." * 30_000 + "c",
        "a@b.org " * 5_000,
    ]
    pii_df = find_pii(create_docs_df(spark, texts), model)
    assert collect_by_doc_id(pii_df, F.size("strict_spans")) == [0, 0, 1, 5_000]


def test_sql_score_expression_matches_gbt_probability(spark):
    train_df = spark.range(300, numPartitions=1).selectExpr(
        "named_struct('features', array(rand(1), rand(2) / 1e5)) AS candidate",
        "double(candidate.features[0] + candidate.features[1] * 1e5 > 2 * rand(3)) AS label",
    )
    train_df = train_df.withColumn("features", array_to_vector("candidate.features"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(train_df)
    for row in (
        gbt_model.transform(train_df)
        .selectExpr("probability", build_score_expression(gbt_model))
        .collect()
    ):
        assert row[1] == pytest.approx(row.probability[1])


def test_calibrated_threshold_meets_target_precision():
    score_bins = [(95, 90, 90), (60, 8, 10), (9, 0, 100)]
    assert calibrate_threshold(score_bins, precision=0.95) == pytest.approx(0.35)
    assert calibrate_threshold(score_bins, precision=0.99) == pytest.approx(0.78)
    assert calibrate_threshold([(50, 1, 2)], precision=0.9) > 1
    assert calibrate_threshold([], precision=0.9) > 1


def test_model_without_training_data_adds_no_spans(spark):
    empty_model = fit_pii_model(generate_synthetic_sentences(spark, 0))
    pii_df = find_pii(
        create_docs_df(spark, ["call 2025550143 or a@b.org"]), empty_model
    )
    assert collect_by_doc_id(pii_df, spans.format_spans(F.col("spans"))) == [
        "email:19:26"
    ]
