"""Test bit-sliced top-k search against brute-force matrix multiplication."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import bit_slices
from strata.llm.queries import nearest_embeddings
from strata.llm.top_k_search import build_index, quantise_vectors, search
from tests.llm.corpora import assert_same_rows, run_reference_sql


def _vectors(spark, rows):
    return quantise_vectors(
        spark.createDataFrame(rows, "key long, x array<double>"), "key", "x", scale=1
    )


def test_nearest_embeddings_match_reference_sql(spark, corpus):
    assert_same_rows(
        nearest_embeddings(spark, corpus),
        run_reference_sql("nearest_embeddings", corpus),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 7)] * 5), min_size=1, max_size=150),
    st.integers(1, 9),
)
def test_bit_sliced_sums_and_top_k_match_numpy(rows, k):
    columns = np.array(rows).T[:, None]
    row_indices = np.arange(len(rows))
    addends = (
        (bit, bit_slices.pack_bits(column >> bit & 1))
        for column in columns
        for bit in range(3)
    )
    slices = bit_slices.add(addends)
    expected_sums = np.sum(rows, axis=1)
    assert list(bit_slices.decode_values(slices, row_indices * 0, row_indices)) == list(
        expected_sums
    )
    top_k_mask = bit_slices.get_top_k_mask(
        slices, bit_slices.pack_bits(np.ones((1, len(rows)), bool)), k
    )
    assert list(np.flatnonzero(top_k_mask)) == sorted(
        np.argsort(-expected_sums, kind="stable")[:k]
    )


@pytest.mark.parametrize("magnitude", [2, 10**9])
def test_multi_block_search_returns_exact_ranking(spark, magnitude):
    matrix = np.random.default_rng(0).integers(-magnitude, magnitude, (300, 7))
    matrix[100:200] = matrix[0]
    vectors = _vectors(spark, list(enumerate(matrix.astype(float).tolist())))
    actual = search(
        build_index(vectors, block_rows=70),
        vectors.filter("id % 3 = 0"),
        5,
        block_queries=40,
    )
    expected = []
    for query_id in range(0, 300, 3):
        scores = matrix @ matrix[query_id]
        top_ids = [
            row_id
            for row_id in np.argsort(-scores, kind="stable")
            if row_id != query_id
        ][:5]
        expected += [
            (query_id, rank, row_id, scores[row_id])
            for rank, row_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(actual, expected)


def test_handles_ragged_duplicate_and_out_of_range_vectors(spark):
    long_vector = [1.0, 0.0, 0.0, 0.0, 5.0]
    vectors = _vectors(
        spark,
        [
            (1, [2.0]),
            (1, [2.0]),
            (2, long_vector),
            (3, []),
            (4, [1e30]),
            (5, [-0.5, 9.0]),
        ],
    )
    index = build_index(vectors, block_rows=1)
    queries = vectors.filter("id = 1")
    assert_same_rows(
        search(index, queries, 9), [(1, 1, 2, 2), (1, 2, 3, 0), (1, 3, 5, -2)]
    )
    assert_same_rows(
        search(index, vectors.filter("id = 2"), 1, skip_own_id=False), [(2, 1, 2, 26)]
    )
