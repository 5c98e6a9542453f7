"""Test stages individually and end to end on synthetic data with known noise and duplicates."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from strata.llm.frames import read_table, materialize
from tests.llm.corpora import (
    assert_same_rows,
    make_document,
    generate_sentence,
    read_corpus_rows,
    write_corpus,
)

FOOTER = "Thanks for visiting our made-up site."
CLEAN = {n: generate_sentence(n, 120) for n in range(300)}

# Document IDs retained by each stage when run directly on the edge-case corpus.
EDGE_CASE_IDS = [
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    None,
    None,
    None,
    10,
    10,
    10,
    11,
    12,
    13,
    -14,
]
EDGE_CASE_RETAINED_IDS = {
    "quality_rules": [8, 9, None, None, 10, 10, 10, 12],
    "line_dedup": EDGE_CASE_IDS,
    "ngram_jaccard_join": [1, 2, 3, 4, 6, 7, 8, None, None, 10, 10, 11, 12, 13, -14],
    "byte_level_bpe": EDGE_CASE_IDS,
}


def test_chained_stages_produce_expected_outputs(spark, tmp_path):
    texts = {
        doc_id: f"Home | News | Shop\n{text}\n{FOOTER}" if doc_id % 2 else text
        for doc_id, text in CLEAN.items()
    }
    texts |= {
        300: "Too short.",
        301: generate_sentence(301).replace(" ", "### "),
        302: "buy this now " * 40,
    }
    texts |= {303: CLEAN[0], 304: CLEAN[2] + " Also this."}
    documents = [
        make_document(doc_id, text, source="big" if doc_id % 5 else "small")
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents)
    outputs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    for output in outputs[1:-1]:
        assert tuple(output.columns) == DOCUMENT_COLUMNS
        assert output.filter("n_chars <> length(text)").isEmpty()

    filtered, without_boilerplate, deduplicated, sampled = (
        dict(df.select("doc_id", "text").collect()) for df in outputs[1:-1]
    )
    assert (
        set(filtered) == {*CLEAN, 303, 304} and filtered[1] == f"{CLEAN[1]}\n{FOOTER}"
    )
    assert without_boilerplate == CLEAN | {303: texts[303], 304: texts[304]}
    assert deduplicated == CLEAN
    assert sampled.items() < CLEAN.items() and 150 < len(sampled) < 210
    assert sum(doc_id % 5 == 0 for doc_id in sampled) / len(sampled) > 0.2
    tokenized_df = outputs[-1].filter("decodes_to_text AND n_tokens > 120")
    assert_same_rows(tokenized_df.select("doc_id"), [(doc_id,) for doc_id in sampled])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_documents(spark, odd_corpus, name, stage):
    rows = stage(
        spark, read_table(spark, odd_corpus, "documents"), odd_corpus
    ).collect()
    if name in EDGE_CASE_RETAINED_IDS:
        assert Counter(row.doc_id for row in rows) == Counter(
            EDGE_CASE_RETAINED_IDS[name]
        )
    else:
        input_counts = Counter(read_corpus_rows(odd_corpus))
        assert rows and all(
            input_counts[row] == count
            for row, count in Counter(map(tuple, rows)).items()
        )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    tokenized_df = run(spark, empty_corpus)
    assert tokenized_df.isEmpty() and "token_ids" in tokenized_df.columns
