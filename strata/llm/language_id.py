"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored side by side, one bit per language in each slot. The AND of an n-gram's
slots is therefore a bitmask of all the languages that contain it. Hits are counted per text and
language and corrected for expected false positives, and the language with the most is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import iter_chunks, lengths_to_offsets, count_values
from strata.llm.frames import materialize, text_or_empty, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 5
_SLOTS_PER_NGRAM = 8
# Odd multipliers: one to mix a character into an n-gram's hash, and one per Bloom filter probe.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_CHUNK_BYTES = 2**17
_COUNTING_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[g, slot]`` holds one bit for each language in ``languages[8 * g : 8 * g + 8]``.
    ``false_positive_rates`` holds each filter's probability of matching an n-gram never inserted.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    texts_per_language: int = 10_000,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit one Bloom filter per language, ignoring rows with a null text or language.

    About ``texts_per_language`` texts per language are sampled by hash and deduplicated. An n-gram
    is added to a language's filter if its relative frequency there is at least ``min_rate`` and at
    least ``min_relative_rate`` times its highest frequency in any language. This keeps quotations
    and mislabelled rows from polluting a filter.

    A filter therefore holds at most 1 / ``min_rate`` n-grams (512 KiB by default), regardless of
    corpus size. More than ``MAX_LANGUAGES`` distinct labels suggests that the wrong column was
    passed and raises ``ValueError``.
    """
    examples = (
        labelled_df.select(language_col, text_col).toDF("language", "text").dropna()
    )
    language_counts = (
        examples.groupBy("language").count().orderBy(F.desc("count"), "language")
    )
    sizes = dict(language_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_col} has more than {MAX_LANGUAGES} different values"
        )
    if not sizes:
        return _build_bloom_filters({})

    size = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col("language")
    ]
    sample = examples.filter(
        F.pmod(F.xxhash64("text"), size) < texts_per_language
    ).distinct()
    ngram_counts = materialize(
        sample.mapInArrow(_count_ngrams, "language string, ngram long, count long")
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    profiles = (
        ngram_counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("count") / F.col("total"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(F.col("rate") >= min_relative_rate * F.col("highest"))
        .groupBy("language")
        .agg(F.collect_list("ngram"))
    )
    ngrams = {
        name: np.array(hashes, np.uint32) for name, hashes in profiles.toLocalIterator()
    }
    return _build_bloom_filters(
        {name: ngrams[name] for name in sizes if name in ngrams}
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and a ``score`` from 0 to 1, without a shuffle.

    The score is the margin between the top two hit counts, divided by the top count. A tie scores 0
    and goes to the language with more training rows. Texts are never truncated. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if ``filters`` is empty.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_filters = LanguageFilters(**broadcast_filters.value)
        for batch in batches:
            for texts in iter_chunks(batch, _CHUNK_BYTES):
                yield _predict_languages(texts, local_filters)

    return with_struct_fields(docs, identify(text_or_empty(text_col)))


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated lowercase code points (0 for non-letters) and each text's start offset.

    Each text is padded with non-letters to a multiple of eight, so it is byte-aligned in a bitmap.
    """
    padded = [
        f" {text}" + " " * (8 - (len(text) + 1) % 8) for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    return (
        char_map[code_points],
        lengths_to_offsets([len(text) for text in padded])[:-1],
    )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a validity mask.

    An n-gram is valid if it lies within one word, counting the word boundaries as characters.
    """
    is_letter = code_points != 0
    hashes = code_points * _HASH_MULTIPLIER
    is_within_word = np.ones(len(code_points), bool)
    yield hashes, is_letter
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(code_points, -offset)
        ) * _HASH_MULTIPLIER
        ends_in_letter = np.roll(is_letter, -offset)
        yield hashes, is_within_word if offset > 1 else is_letter | ends_in_letter
        is_within_word = is_within_word & ends_in_letter


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["language"], language))
            for texts in iter_chunks(language_texts, _COUNTING_CHUNK_BYTES):
                for hashes, is_valid in _hash_ngrams(_to_code_points(texts)[0]):
                    ngrams, counts = count_values(hashes[is_valid])
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "ngram", "count"])


def _hash_to_slots(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    return [
        hashes * probe >> (33 - slot_count.bit_length()) for probe in _PROBE_MULTIPLIERS
    ]


def _build_bloom_filters(ngrams: dict[str, np.ndarray]) -> LanguageFilters:
    max_ngrams = max(map(len, ngrams.values()), default=1)
    slot_count = 2 ** math.ceil(math.log2(max_ngrams * _SLOTS_PER_NGRAM))
    masks = np.zeros((math.ceil(len(ngrams) / 8), slot_count), np.uint8)
    fill_ratios = np.zeros(len(ngrams))
    for index, hashes in enumerate(ngrams.values()):
        group = masks[index // 8]
        bit = np.uint8(1 << index % 8)
        group[np.concatenate(_hash_to_slots(hashes, slot_count))] |= bit
        fill_ratios[index] = np.count_nonzero(group & bit) / slot_count
    return LanguageFilters(tuple(ngrams), masks, fill_ratios ** len(_PROBE_MULTIPLIERS))


def estimate_ngram_hits(
    texts: pa.Array, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's estimated n-gram hits per language and its total n-gram count."""
    code_points, starts = _to_code_points(texts)

    def count_set_bits(bits: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.bitwise_count(np.packbits(bits)), starts // 8, dtype=np.int64
        )

    hits = np.zeros((len(texts), len(filters.languages)), np.int64)
    ngram_counts = np.zeros(len(texts), np.int64)
    for hashes, is_valid in _hash_ngrams(code_points):
        ngram_counts += count_set_bits(is_valid)
        masks = is_valid * np.uint8(255)
        for slots in _hash_to_slots(hashes, filters.masks.shape[1]):
            masks = masks & filters.masks.take(slots, axis=1)
        for index in range(len(filters.languages)):
            hits[:, index] += count_set_bits(
                masks[index // 8] & np.uint8(1 << index % 8)
            )
    # Correct for false positives: a filter also matches a known fraction of non-member n-grams.
    fp_rates = filters.false_positive_rates
    return (
        np.maximum((hits - np.outer(ngram_counts, fp_rates)) / (1 - fp_rates), 0),
        ngram_counts,
    )


def _predict_languages(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    hits, ngram_counts = estimate_ngram_hits(texts, filters)
    hits = np.pad(hits, ((0, 0), (0, 2)))
    second_best, best = np.sort(hits)[:, -2:].T
    best_indices = np.where(
        ngram_counts > 0, hits.argmax(axis=1), len(filters.languages)
    )
    predictions = pa.array([*filters.languages, UNDETERMINED]).take(best_indices)
    margins = np.divide(
        best - second_best, best, out=np.zeros(len(best)), where=best > 0
    )
    return pa.StructArray.from_arrays(
        [predictions, pa.array(margins)], ["lang_pred", "score"]
    )
