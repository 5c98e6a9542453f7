"""Exact top-k search by inner product on a bit-sliced index.

Quantised vectors are hash-partitioned into blocks, each stored as one bitmap per bit of each
component. Each pair of query block and index block is processed in one task, which sums the slices
selected by the query weights and extracts the top-scoring rows. Each pair emits at most k rows per
query and nothing is broadcast, so both the index and the query set can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import bit_slices
from strata.llm.frames import materialize

_INDEX_SCHEMA = "block int, ids binary, least binary, width int, slices binary"
# Squared norms below this limit guarantee that inner products fit in a long.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)
_COMPONENTS_PER_GROUP = 4
_QUERY_BATCH_SIZE = 32


def quantise_vectors(
    rows: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    """Quantise each component to floor(``scale`` * component), returning ``id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large (over
    3e9 after scaling) that a score could overflow 64 bits.
    """
    quantised = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(F.col(id_col).isNotNull() & is_finite)
    vectors = valid_rows.select(
        F.col(id_col).cast("long").alias("id"), quantised.alias("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(squared_norm < _MAX_SQUARED_LENGTH)


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Index the output of ``quantise_vectors``, with one row per block of about ``block_rows``.

    Blocks are assigned by hash, so identical vectors do not cause skew. Rows are deduplicated on
    id and vector.
    """
    distinct = materialize(vectors.distinct())
    n_blocks = max(1, math.ceil(distinct.count() / block_rows))
    block = F.pmod(F.xxhash64("id", "vector"), n_blocks).cast("int")
    by_block = distinct.withColumn("block", block).groupBy("block")
    return materialize(by_block.applyInArrow(_build_index_block, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_queries: int = 512,
) -> DataFrame:
    """Find up to ``k`` rows with the highest inner product per query from ``quantise_vectors``.

    Returns ``query_id``, a 1-based ``rank``, ``id`` and ``score``. Ties are broken by ascending id.
    ``skip_own_id`` excludes rows with the query's own id. Shorter vectors are zero-padded. Queries
    are deduplicated on id and vector; those that share only an id are ranked separately. An empty
    index returns no rows.
    """
    queries = materialize(
        queries.distinct().withColumn("variant", F.xxhash64("id", "vector"))
    )
    n_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    last_block = index.agg(F.max("block")).first()[0] or 0

    replicated_queries = queries.select(
        "*",
        F.pmod("variant", n_query_blocks).cast("int").alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(last_block))).alias("block"),
    )
    replicated_index = index.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        columns = ["query_id", "variant", "id", "score"]
        results = [np.empty((len(columns), 0), np.int64)]
        if len(query_block) and len(index_block):
            results += _search_block(
                query_block, index_block.to_pylist()[0], k, skip_own_id
            )
        return pa.table(list(np.hstack(results)), columns)

    tile_keys = ("query_block", "block")
    top_k_per_block = (
        replicated_queries.groupBy(*tile_keys)
        .cogroup(replicated_index.groupBy(*tile_keys))
        .applyInArrow(search_tile, "query_id long, variant long, id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "id"
    )
    ranked = top_k_per_block.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _to_padded_matrix(vectors: pa.ChunkedArray, least_columns: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to a multiple of the component group size."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    n_groups = math.ceil(max(lengths.max(), least_columns) / _COMPONENTS_PER_GROUP)
    matrix = np.zeros((len(vectors), n_groups * _COMPONENTS_PER_GROUP), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_index_block(rows: pa.Table) -> pa.Table:
    """Build one index row, storing each component as a non-negative offset from its minimum."""
    rows = rows.sort_by("id")
    components = _to_padded_matrix(rows["vector"], least_columns=1).T
    mins = components.min(axis=1)
    offsets = components - mins[:, None]
    width = max(1, int(offsets.max()).bit_length())
    slices = np.stack(
        [bit_slices.pack_bits(offsets >> bit & 1) for bit in range(width)], axis=1
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["id"].to_numpy().tobytes()],
            "least": [mins.tobytes()],
            "width": pa.array([width], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    queries: pa.Table, block: dict, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield query ids, variants, row ids and scores for each query's top k rows in one block."""
    ids = np.frombuffer(block["ids"], np.int64)
    mins = np.frombuffer(block["least"], np.int64)
    shape = (
        len(mins) // _COMPONENTS_PER_GROUP,
        _COMPONENTS_PER_GROUP,
        block["width"],
        -1,
    )
    sums = [
        _compute_subset_sums(group)
        for group in np.frombuffer(block["slices"], "<u8").reshape(shape)
    ]

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["id"].to_numpy()
        variants = batch["variant"].to_numpy()
        weights = _to_padded_matrix(batch["vector"], len(mins))[:, : len(mins)]
        scores, constants = _compute_weighted_sums(sums, weights)
        is_eligible = (ids != query_ids[:, None]) | (not skip_own_id)
        query_idx, row_idx = np.nonzero(
            bit_slices.get_top_k_mask(scores, bit_slices.pack_bits(is_eligible), k)
        )
        exact_scores = (
            bit_slices.decode_values(scores, query_idx, row_idx)
            + (constants + weights @ mins)[query_idx]
        )
        yield np.stack(
            [query_ids[query_idx], variants[query_idx], ids[row_idx], exact_scores]
        )


def _compute_subset_sums(group: np.ndarray) -> list[np.ndarray]:
    """Precompute the bit-sliced sum of each subset of a component group for reuse across queries."""
    subsets = np.arange(2 ** len(group), dtype=np.uint64)[:, None]
    return bit_slices.add(
        (bit_pos, bitmap & (subsets >> component & 1) * bit_slices.ALL_ONES)
        for component, slices in enumerate(group)
        for bit_pos, bitmap in enumerate(slices)
    )


def _compute_weighted_sums(
    subset_sums: list[list[np.ndarray]], weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each query's bit-sliced scores and the constant offset to add to them.

    Each weight bit selects a subset of every group, whose sum is shifted by that bit's position.
    The sign bit has negative weight, so its terms are subtracted using -b = (NOT b) - 1.
    """
    sign_bit = int(np.abs(weights).max()).bit_length()
    grouped = weights.reshape(len(weights), -1, _COMPONENTS_PER_GROUP)

    def iter_addends() -> Iterator[tuple[int, np.ndarray]]:
        for bit in range(sign_bit + 1):
            subset_masks = (grouped >> bit & 1) @ (
                1 << np.arange(_COMPONENTS_PER_GROUP)
            )
            for subset, slices in zip(subset_masks.T, subset_sums):
                for bit_pos, bitmaps in enumerate(slices):
                    yield bit + bit_pos, (
                        ~bitmaps[subset] if bit == sign_bit else bitmaps[subset]
                    )

    all_ones = sum(2 ** len(slices) - 1 for slices in subset_sums)
    return bit_slices.add(iter_addends()), np.full(len(weights), -all_ones) << sign_bit
