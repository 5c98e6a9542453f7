"""Tests for raking and sampling to target token proportions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import raking
from strata.llm.mixing import MarginalTarget, TemperatureTarget, mix_to_targets
from strata.llm.profiles import with_profile
from strata.llm.queries import MIX_COLUMNS, document_mix
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    read_corpus_rows,
    split_words,
)

UNIFORM_MARGINAL = MarginalTarget({"0": 1, "1": 1})


def _rake_two_by_two(
    spark, token_counts, keep_share, source=UNIFORM_MARGINAL, lang=UNIFORM_MARGINAL
) -> np.ndarray:
    """Return sampling probabilities for a 2x2 source-by-language grid of row-major token counts."""
    rows = [(i, i // 2, i % 2, count) for i, count in enumerate(token_counts)]
    docs = spark.createDataFrame(rows, "doc_id int, source int, lang int, n_tokens int")
    mix = mix_to_targets(docs, {"source": source, "lang": lang}, keep_share)
    return np.array(collect_by_doc_id(mix, "probability"))


def _assert_tempered(mix, columns, exponent, keep_share):
    """Assert that each value meets its temperature-scaled target, capped at its available tokens."""
    expected_tokens = mix.n_tokens * mix.probability
    assert expected_tokens.sum() == pytest.approx(
        keep_share * mix.n_tokens.sum(), rel=1e-4
    )
    for column in columns:
        available = mix.n_tokens.groupby(mix[column], dropna=False).sum()
        allocated = expected_tokens.groupby(mix[column], dropna=False).sum()
        target = available**exponent * (allocated / available**exponent).max()
        assert list(allocated) == pytest.approx(
            list(np.minimum(target, available)), rel=1e-3
        )


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    token_counts = [400, 100, 100, 100]
    retained_tokens = _rake_two_by_two(spark, token_counts, 120 / 700) * token_counts
    assert retained_tokens == pytest.approx([40, 20, 20, 40], rel=1e-4)


def test_rare_value_is_fully_sampled_and_shortfall_is_redistributed(spark):
    assert _rake_two_by_two(spark, [450, 450, 50, 50], 0.5) == pytest.approx(
        [4 / 9, 4 / 9, 1, 1]
    )
    assert _rake_two_by_two(spark, [450, 50, 450, 50], 0.5) == pytest.approx(
        [4 / 9, 1, 4 / 9, 1]
    )


def test_conflicting_targets_prioritize_first_and_warn(spark, caplog):
    source = MarginalTarget({"0": 9, "1": 1})
    lang = MarginalTarget({"0": 1, "1": 9})
    probabilities = _rake_two_by_two(spark, [100, 0, 0, 100], 0.2, source, lang)
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert probabilities[[0, 3]] == pytest.approx([0.36, 0.04])
    assert "conflict" in caplog.text


@pytest.mark.parametrize("keep_share", [0, 1])
def test_keep_share_boundary_values(spark, keep_share):
    assert (
        list(_rake_two_by_two(spark, [400, 100, 10, 1], keep_share)) == [keep_share] * 4
    )


def test_rejects_oversized_grid(spark, monkeypatch):
    monkeypatch.setattr(raking, "MAX_GRID_CELLS", 1)
    with pytest.raises(ValueError, match="most values first"):
        _rake_two_by_two(spark, [1, 1, 1, 1], 0.5)


def test_sample_matches_target_proportions(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 10 < 6 AND id % 7 > 0 OR id % 7 > 3, 'en', 'de') AS lang",
        "id % 3 AS topic",
        "100 + id % 101 AS n_tokens",
    )
    targets = {
        "source": MarginalTarget({"web": 1, "books": 1}),
        "lang": MarginalTarget({"en": 0.6}, rest=0.4),
        "topic": MarginalTarget({"0": 0.5, "1": 0.3, "2": 0.2}),
    }
    sampled_df = mix_to_targets(docs, targets, keep_share=0.25).where("sampled")
    rows = sampled_df.collect()
    token_counts = Counter()
    for row in rows:
        token_counts.update(
            dict.fromkeys(["all", row.source, row.lang, row.topic], row.n_tokens)
        )
    assert token_counts["all"] == pytest.approx(0.25 * 60_000 * 150, rel=0.02)
    expected_shares = {
        "all": 1,
        "web": 0.5,
        "books": 0.5,
        "en": 0.6,
        "de": 0.4,
        0: 0.5,
        1: 0.3,
        2: 0.2,
    }
    assert {
        name: count / token_counts["all"] for name, count in token_counts.items()
    } == pytest.approx(expected_shares, abs=0.015)
    assert_same_rows(
        mix_to_targets(docs.repartition(3), targets, 0.25).where("sampled"), rows
    )


def test_temperature_target_includes_rare_and_null_values(spark):
    source_sizes = [
        ("a", 400),
        ("b", 100),
        ("c", 9),
        (None, 16),
        ("d", None),
        ("e", -5),
    ]
    rows = [(doc_id, *source_size) for doc_id, source_size in enumerate(source_sizes)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, n_tokens int")
    mix = mix_to_targets(docs, {"source": TemperatureTarget(0.5)}, keep_share=37 / 525)
    assert collect_by_doc_id(mix, "probability") == pytest.approx(
        [20 / 400, 10 / 100, 3 / 9, 4 / 16, 0, 0]
    )


def test_skewed_high_cardinality_sources_meet_targets(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, -1, int(3000 * pow(id / 90000, 3))) AS source",
        "IF(pmod(hash(id), 10) < 4, pmod(source, 4), pmod(hash(id, 1), 5)) AS lang",
        "int(sqrt(pmod(hash(id, 2), 36))) AS topic",
        "1 + pmod(hash(id, 3), 200) AS n_tokens",
    )
    mix = mix_to_targets(
        docs, dict.fromkeys(MIX_COLUMNS, TemperatureTarget(0.7)), keep_share=0.5
    )
    _assert_tempered(mix.toPandas(), MIX_COLUMNS, 0.7, 0.5)


def test_sample_corpus_expected_tokens_meet_all_targets(spark, sample_corpus):
    _assert_tempered(
        document_mix(spark, sample_corpus).toPandas(), MIX_COLUMNS, 0.7, 0.6
    )


def test_input_columns_do_not_collide_with_internal_columns(spark):
    columns = ["labels", "tokens", "cell", "weight", "probability"]
    docs = spark.range(4).selectExpr(
        "id AS doc_id",
        "id % 2 AS value",
        "10 AS n_tokens",
        *(f"'own' AS {column}" for column in columns),
    )
    mix = mix_to_targets(docs, {"value": MarginalTarget({}, rest=1)}, keep_share=0.5)
    assert_same_rows(mix.select(columns), [("own", "own", "own", "own", 0.5)] * 4)


def test_every_document_has_sampling_probability(spark, corpus):
    mix = document_mix(spark, corpus).where(
        "probability BETWEEN 0 AND 1 AND sampled IS NOT NULL"
    )
    expected = [
        (doc_id, len(split_words(text)))
        for doc_id, text, *_ in read_corpus_rows(corpus)
    ]
    assert_same_rows(mix.select("doc_id", "n_tokens"), expected)


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "weather and Harbours, harbours.",
        "harbours or weather",
        "too short 123456789",
        None,
    ]
    profiles = collect_by_doc_id(
        with_profile(create_docs_df(spark, texts)), F.struct("keyword", "topic")
    )
    assert profiles[0] == profiles[1] and profiles[0].keyword == "harbours"
    assert profiles[2] == profiles[3] == (None, None)
