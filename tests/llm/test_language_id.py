"""Tests for language identification: held-out accuracy, Bloom filter scoring and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.language_id import (
    LanguageFilters,
    estimate_ngram_hits,
    fit_language_filters,
    identify_language,
)
from strata.llm.queries import document_languages
from tests.llm.corpora import (
    collect_by_doc_id,
    make_document,
    create_docs_df,
    generate_sentence,
    read_corpus_rows,
    write_corpus,
)


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def _fit_filters(spark, examples) -> LanguageFilters:
    return fit_language_filters(
        spark.createDataFrame(examples, "lang string, text string")
    )


def test_held_out_accuracy(spark, sample_corpus):
    labels = {doc_id: lang for doc_id, _, lang, _, _ in read_corpus_rows(sample_corpus)}
    rows = document_languages(spark, sample_corpus).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == _is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_excludes_held_out_rows_from_training(spark, tmp_path):
    docs = [
        make_document(n, generate_sentence(n), "hidden" if _is_held_out(n) else "shown")
        for n in range(30)
    ]
    predictions_df = document_languages(spark, write_corpus(tmp_path, docs))
    assert {row.lang_pred for row in predictions_df.collect()} == {"shown"}


def test_supports_multi_byte_language_masks(spark):
    # Synthetic languages with disjoint alphabets.
    alphabets = [
        "".join(chr(0x4E00 + 10 * n + i) for i in range(10)) for n in range(11)
    ]

    def generate_text(seed: int, alphabet: str) -> str:
        return (
            generate_sentence(seed)
            .lower()
            .translate(str.maketrans("aeioulnrst", alphabet))
        )

    filters = _fit_filters(
        spark,
        [(f"l{n}", generate_text(1, letters)) for n, letters in enumerate(alphabets)],
    )
    docs_df = create_docs_df(
        spark, [generate_text(2, letters) for letters in alphabets]
    )
    assert collect_by_doc_id(identify_language(docs_df, filters), "lang_pred") == [
        f"l{n}" for n in range(11)
    ]


def test_corrects_for_false_positives_in_saturated_filter():
    is_set = np.random.default_rng(0).random((1, 2**16)) < 0.7
    noise_filters = LanguageFilters(
        ("noise",), is_set.astype(np.uint8), np.array([0.7**2])
    )
    random_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9F00, 20_000))
    )
    hits, probe_counts = estimate_ngram_hits(pa.array([random_text]), noise_filters)
    assert hits[0, 0] < 0.02 * probe_counts[0]


def test_handles_ties_non_alphabetic_text_and_long_documents(spark):
    examples = [
        ("b", "same bbb"),
        ("b", "same bbb"),
        ("a", "same äää"),
        (None, "x"),
        ("c", None),
    ]
    texts = ["same", None, "", "12 ?!", "ÄÄÄ", "bbb " * 100_000 + "äää " * 120_000]
    predictions_df = identify_language(
        create_docs_df(spark, texts), _fit_filters(spark, examples)
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "b",
        "und",
        "und",
        "und",
        "a",
        "a",
    ]
    assert collect_by_doc_id(predictions_df, F.round("score", 6))[:4] == [0, 0, 0, 0]


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_language(
        create_docs_df(spark, ["hello"]), _fit_filters(spark, [])
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["und"]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_filters(
            spark.range(600).selectExpr("string(id) AS lang", "'x' AS text")
        )


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    rows = document_languages(spark, odd_corpus).collect()
    assert len(rows) == len(read_corpus_rows(odd_corpus))
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 7, None}
    assert document_languages(spark, empty_corpus).isEmpty()
