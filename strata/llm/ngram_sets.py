"""Build the word n-gram set of each distinct text, ordered by ascending document frequency.

Document frequencies are computed over the whole corpus without a broadcast or a row-level join.
Texts are hash-partitioned into blocks, and n-grams into the same number of buckets. Each block
sends one packed list of counts to each bucket, and receives totals only for n-grams that occur in
more than one text. This shuffles about four bytes per n-gram, and an n-gram that occurs in every
text costs one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import (
    lengths_to_offsets,
    release_memory,
    split_words,
    count_values,
)

SIGNATURE_WORDS = 4

_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SETS_SCHEMA = "class binary, size int, shared array<long>, signatures array<long>"
_HASH_BITS = 56
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SEEN_CLASSES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their n-gram sets is at least ``threshold``.

    Texts are split on ASCII whitespace and ASCII-lowercased, and ``words`` is the n-gram length. A
    shorter text yields a single n-gram. A null or wordless text has no n-grams and matches nothing.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "An n-gram needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def hash_text(text_col: str) -> Column:
    """Return a 128-bit digest identifying each class of identical texts, treating null as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def build_ngram_sets(
    docs: DataFrame, text_col: str, similarity: SimilarityConfig, num_blocks: int
) -> DataFrame:
    """Return one row per ``class`` of identical texts, with the ``size`` of its n-gram set.

    Prefix filtering relies on matching sets sharing an n-gram within their prefixes, the first
    size - ceil(threshold * size) + 1 n-grams of each. N-grams unique to one text sort first and are
    omitted, since they cannot match. ``shared`` holds the rest, encoded as integers that increase
    with frequency. It is empty if none of them is in the prefix, which is the case for most texts.

    For each shared n-gram in the prefix, ``signatures`` holds a parity bitmap of the suffix starting
    there, stored as ``SIGNATURE_WORDS`` longs. N-grams are hashed into 256 bins, and a bit is set if
    the suffix has an odd number of n-grams in that bin.
    """

    def count_block_ngrams(texts: pa.Table) -> pa.Table:
        _, ngram_sets = _hash_distinct_ngrams(texts, similarity.words)
        release_memory()
        keys, counts = count_values(
            _compute_count_keys(np.concatenate(ngram_sets), num_blocks)
        )
        buckets, sizes = count_values(keys >> 32)
        blocks = np.full(len(buckets), texts["block"][0].as_py())
        return _pack_counts(blocks, buckets, lengths_to_offsets(sizes), keys, counts)

    def build_block_sets(texts: pa.Table, shared_counts: pa.Table) -> pa.Table:
        text_hashes, ngram_sets = _hash_distinct_ngrams(texts, similarity.words)
        release_memory()
        keys, frequencies, _ = _unpack_counts(shared_counts.sort_by("bucket"))
        threshold = Fraction(*similarity.ratio)
        results = [
            _get_shared_ngrams_and_signatures(
                ngrams, keys, frequencies, num_blocks, threshold
            )
            for ngrams in ngram_sets
        ]
        shared, signatures = (
            pa.array(values, pa.list_(pa.int64())) for values in zip(*results)
        )
        sizes = pa.array(map(len, ngram_sets), pa.int32())
        return pa.table(
            [text_hashes, sizes, shared, signatures],
            ["class", "size", "shared", "signatures"],
        )

    by_block = (
        docs.select(hash_text(text_col).alias("class"), F.col(text_col).alias("text"))
        .mapInArrow(_deduplicate_within_task, "class binary, text string")
        .withColumn("block", F.pmod(F.xxhash64("class"), num_blocks).cast("int"))
        .groupBy("block")
    )
    counts = by_block.applyInArrow(count_block_ngrams, _COUNTS_SCHEMA)
    shared_counts = counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    return by_block.cogroup(shared_counts.groupBy("block")).applyInArrow(
        build_block_sets, _SETS_SCHEMA
    )


def _deduplicate_within_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within a task, so a heavily duplicated text does not skew its block."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_SEEN_CLASSES:
            seen.clear()
        new_rows = {
            key: row
            for row, key in enumerate(batch["class"].tolist())
            if key not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int32()))
    release_memory()


def _hash_distinct_ngrams(texts: pa.Table, n: int) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a block's distinct text hashes and the distinct n-gram hashes of each text."""
    text_hashes = texts["class"].unique()
    first_rows = pc.index_in(text_hashes, texts["class"].combine_chunks())
    words, text_ids = split_words(
        pc.ascii_lower(texts["text"].take(first_rows)).combine_chunks()
    )
    vocabulary = words.dictionary.cast(pa.binary()).tolist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]

    ngrams = hashes * _HASH_MULTIPLIER
    for offset in range(1, n):
        extended = (
            (ngrams ^ ngrams >> 32)[:-offset] + hashes[offset:]
        ) * _HASH_MULTIPLIER
        np.copyto(
            ngrams[:-offset], extended, where=text_ids[:-offset] == text_ids[offset:]
        )
    ngrams >>= 64 - _HASH_BITS
    bounds = pairwise(
        lengths_to_offsets(np.bincount(text_ids, minlength=len(text_hashes))).tolist()
    )
    return text_hashes, [
        count_values(ngrams[a:b][: max(b - a - n + 1, 1)])[0] for a, b in bounds
    ]


def _compute_count_keys(ngrams: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build each n-gram's aggregation key from its bucket and the low 32 bits of its hash.

    The few n-grams whose keys collide are counted together. This overestimates their frequency, but
    the ordering stays consistent across texts, which is all that exact results require.
    """
    return (ngrams >> 32) % num_buckets << 32 | ngrams & 0xFFFFFFFF


def _pack_counts(
    blocks: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    def pack_slices(values: np.ndarray) -> pa.Array:
        values_u32 = values.astype(np.uint32)
        return pa.array(
            [values_u32[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
        )

    id_columns = [pa.array(np.asarray(ids, np.int32)) for ids in (blocks, buckets)]
    packed_columns = [pack_slices(keys), pack_slices(np.minimum(counts, 0xFFFFFFFF))]
    table = pa.table(id_columns + packed_columns, ["block", "bucket", "keys", "counts"])
    return table.filter(np.diff(offsets) > 0)


def _unpack_counts(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack all rows into flat arrays of aggregation keys and counts, plus row offsets."""
    keys, counts = (
        np.frombuffer(b"".join(lists[c].to_pylist()), np.uint32)
        for c in ("keys", "counts")
    )
    sizes = pc.binary_length(lists["keys"]).to_numpy() // 4
    buckets = np.repeat(lists["bucket"].to_numpy().astype(np.uint64), sizes)
    return buckets << 32 | keys, counts, lengths_to_offsets(sizes)


def _aggregate_bucket_counts(lists: pa.Table) -> pa.Table:
    """Return, per block, the total counts of its n-grams that occur in more than one text."""
    keys, counts, offsets = _unpack_counts(lists)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    blocks = lists["block"].to_numpy()
    buckets = lists["bucket"].to_numpy()
    return _pack_counts(
        blocks,
        buckets,
        lengths_to_offsets(is_shared)[offsets],
        keys[is_shared],
        totals[is_shared],
    )


def _get_shared_ngrams_and_signatures(
    ngrams: np.ndarray,
    shared_keys: np.ndarray,
    frequencies: np.ndarray,
    num_buckets: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's sorted shared n-grams and signatures, given its block's ``shared_keys``."""
    empty = np.empty(0, np.int64)
    if not len(shared_keys):
        return empty, empty
    ngram_keys = _compute_count_keys(ngrams, num_buckets)
    key_indices = np.searchsorted(shared_keys[:-1], ngram_keys)
    is_shared = shared_keys[key_indices] == ngram_keys
    min_overlap = math.ceil(threshold * len(ngrams))
    shared_prefix_length = np.count_nonzero(is_shared) - min_overlap + 1
    if shared_prefix_length <= 0:
        return empty, empty

    # Quantize the frequency to four levels per doubling, to fit the seven bits above the hash.
    levels = np.minimum(4 * np.log2(frequencies[key_indices[is_shared]]), 127).astype(
        np.uint64
    )
    shared = np.sort(levels << _HASH_BITS | ngrams[is_shared])
    bits = np.zeros((len(shared), SIGNATURE_WORDS), np.uint64)
    bits[np.arange(len(shared)), (shared >> 6) % SIGNATURE_WORDS] = 1 << (shared & 63)
    signatures = np.bitwise_xor.accumulate(bits[::-1])[::-1][:shared_prefix_length]
    return shared.view(np.int64), signatures.ravel().view(np.int64)
