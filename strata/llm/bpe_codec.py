"""Byte-level BPE implemented as queries against a per-task, in-memory DuckDB database."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.batches import iter_chunks, lengths_to_offsets

# Two tokens can merge if their concatenated bytes form a token. That token's id is the merge rank.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = substring(whole.hex, 1, whole.cut)
JOIN vocabulary AS tail ON tail.hex = substring(whole.hex, whole.cut + 1)
"""

# Each row holds one token of a word, its byte range (start to stop) and the next token. Each step
# finds every word's leftmost lowest-rank pair, packed into one integer. It drops the pair's left
# row, replaces its right row with the merged token, and updates the preceding row's next token.
MERGE_WORDS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS is_final FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN state.start = best.stop THEN best.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = best.stop THEN best.merged ELSE state.token END,
        CASE WHEN state.stop = best.start THEN best.merged ELSE state.following END,
        best.merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            min(merged::BIGINT * 4294967296 + start * 65536 + stop) AS packed,
            (packed >> 32)::INTEGER AS merged,
            (packed >> 16 & 65535)::INTEGER AS start,
            (packed & 65535)::INTEGER AS stop
        FROM state JOIN merges USING (token, following)
        WHERE NOT is_final
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT state.is_final AND state.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE is_final ORDER BY word, start
"""

DECODE_SQL = """
SELECT
    text,
    CASE WHEN count(hex) = count(*) THEN unhex(array_to_string(list(hex ORDER BY place), '')) END
        AS bytes
FROM text_tokens LEFT JOIN vocabulary USING (id)
GROUP BY text
"""

# Each merge takes one recursive step, so longer words are encoded in segments and then combined.
_SEGMENT_BYTES = 256
_ROWS_PER_QUERY = 2**16
_BYTES_PER_SPLIT = 2**15
# Frequent words appear early, so each task caches the first words it encodes, up to this size.
_REMEMBERED_BYTES = 2**23
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays.

    ``ranks`` maps each token to its id and must include all 256 single bytes. ``pattern`` is the
    result of ``word_pattern``, passed in because it is too slow to build in every task.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: re.Pattern[str]) -> None:
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(ranks.keys(), pa.binary())
        ids = pa.array(ranks.values(), pa.int32())
        self._known = pa.table(
            {"word": tokens, "ids": _build_list_array(ids, np.ones(len(ids), int))}
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = pattern
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        entries = pa.table({"id": ids, "hex": [token.hex() for token in ranks]})
        self._database.register("entries", entries)
        self._database.execute("CREATE TABLE vocabulary AS SELECT * FROM entries")
        self._database.execute(MERGE_TABLE_SQL)

    def close(self) -> None:
        """Close the database connection."""
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Repeated fragments and words are processed once."""
        fragments, fragment_counts = _split_fragments(texts)
        words, word_counts = self._split(fragments.dictionary)
        word_tokens = self._encode_words(words.dictionary).take(words.indices)
        fragment_tokens = _concat_lists(word_tokens, word_counts)
        return _concat_lists(fragment_tokens.take(fragments.indices), fragment_counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        return pa.concat_arrays(
            [self._decode(chunk) for chunk in iter_chunks(ids, _ROWS_PER_QUERY)]
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        columns = {
            "text": pc.list_parent_indices(ids),
            "place": np.arange(len(flat_ids)),
            "id": flat_ids,
        }
        decoded = self._query(DECODE_SQL, "text_tokens", columns)
        text_bytes = decoded["bytes"].take(
            pc.index_in(np.arange(len(ids)), decoded["text"].combine_chunks())
        )
        is_empty = pc.equal(ids.value_lengths(), 0)
        return pc.if_else(is_empty, b"", text_bytes.combine_chunks().cast(pa.binary()))

    def _split(self, fragments: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words and the count per fragment. Chunking limits Python strings in memory."""
        word_list_type = pa.list_(pa.binary())
        parts = [
            pa.array(
                map(self._pattern.findall, chunk.tolist()),
                word_list_type,
                size=len(chunk),
            )
            for chunk in iter_chunks(fragments, _BYTES_PER_SPLIT)
        ]
        word_lists = pa.chunked_array(parts, word_list_type).combine_chunks()
        return (
            word_lists.flatten().dictionary_encode(),
            word_lists.value_lengths().to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, running merges only for those not in the vocabulary or cache."""
        match_indices = pc.index_in(self._known["word"], words)
        cached_indices = match_indices.drop_null().to_numpy()
        is_uncached = np.ones(len(words), bool)
        is_uncached[cached_indices] = False
        is_long = is_uncached & (pc.binary_length(words).to_numpy() > _SEGMENT_BYTES)
        is_short = is_uncached & ~is_long
        parts = [
            *self._known["ids"].filter(match_indices.is_valid()).chunks,
            *map(
                self._merge_and_remember,
                iter_chunks(words.filter(is_short), _ROWS_PER_QUERY),
            ),
            self._merge_long(words.filter(is_long).tolist()),
        ]
        indices = np.concatenate(
            [cached_indices, np.flatnonzero(is_short), np.flatnonzero(is_long)]
        )
        return pa.concat_arrays(parts).take(np.argsort(indices))

    def _merge_and_remember(self, words: pa.Array) -> pa.ListArray:
        ids = self._merge(words)
        if self._known.nbytes < _REMEMBERED_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": words, "ids": ids})]
            )
        return ids

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_bytes_and_offsets(words)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        columns = {
            "word": word_indices,
            "start": starts,
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(MERGE_WORDS_SQL, "word_bytes", columns)
        return _build_list_array(
            merged["token"].combine_chunks(), np.bincount(merged["word"].to_numpy())
        )

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        @lru_cache(maxsize=1024)
        def encode_word(word: bytes) -> list[int]:
            return self._merge(pa.array([word]))[0].as_py()

        def reencode(ids: list[int]) -> list[int]:
            return encode_word(b"".join(self._bytes_of[token_id] for token_id in ids))

        word_segments = [
            [
                word[start : start + _SEGMENT_BYTES]
                for start in range(0, len(word), _SEGMENT_BYTES)
            ]
            for word in words
        ]
        unique_segments = pa.array(set(chain.from_iterable(word_segments)), pa.binary())
        merged = (
            self._merge(chunk).tolist()
            for chunk in iter_chunks(unique_segments, _ROWS_PER_QUERY)
        )
        ids_by_segment = dict(
            zip(unique_segments.tolist(), chain.from_iterable(merged))
        )
        encodings = [list(ids_by_segment[segments[0]]) for segments in word_segments]
        for ids, segments in zip(encodings, word_segments):
            for segment in segments[1:]:
                _merge_encodings(ids, ids_by_segment[segment], reencode)
        return pa.array(encodings, pa.list_(pa.int32()))

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def _merge_encodings(
    left: list[int], right: list[int], reencode: Callable[[list[int]], list[int]]
) -> None:
    """Extend ``left`` in place to the encoding of its bytes followed by those of ``right``.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is. So it is enough
    to re-encode a window around the boundary, widening it until its outermost tokens are unchanged.
    """
    radius = 4
    while True:
        window = left[-radius:] + right[:radius]
        merged = reencode(window)
        is_left_stable = radius >= len(left) or merged[0] == window[0]
        is_right_stable = radius >= len(right) or merged[-1] == window[-1]
        if is_left_stable and is_right_stable:
            left[-radius:] = merged + right[radius:]
            return
        radius *= 2


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space not followed by whitespace; return fragments and counts per text.

    The split pattern always starts a new word there, so it only needs to run on distinct fragments.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = True
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return fragments.dictionary_encode(), np.diff(np.searchsorted(bounds, offsets))


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    all_values = _build_list_array(values.cast(pa.binary()), [len(values)])
    data = np.frombuffer(pc.binary_join(all_values, b"")[0].as_py(), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(values).to_numpy())


def _build_list_array(items: pa.Array, lengths: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def _concat_lists(
    lists: pa.ListArray, group_sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Concatenate consecutive lists, using ``group_sizes[i]`` of them for output list ``i``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )
