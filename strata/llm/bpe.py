"""Byte-level BPE encoding and decoding, compatible with the tiktoken library.

Each partition is processed in bounded batches by its own in-process database (see ``bpe_codec``).
Only the vocabulary is broadcast, and there is no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import iter_chunks, release_memory
from strata.llm.bpe_codec import BpeCodec
from strata.llm.bpe_words import word_pattern
from strata.llm.frames import text_or_empty, with_struct_fields

_CHUNK_SIZE = 2**20


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line is a base64 token and its rank (the token id)."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some single byte, so it cannot encode every text"
        )
    return ranks


def encode(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text into ``token_ids``. There are no special tokens; ties merge left to right.

    Ids are returned as an array or, if ``packed``, as little-endian 32-bit integers for training.
    ``with_decoded`` also adds ``decoded``, as ``decode`` would, without a second Python round trip.

    Null or empty text produces no tokens. Long texts and words are never truncated.
    """

    def encode_chunk(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        decoded = [codec.decode(token_ids)] if with_decoded else []
        return [_pack_token_ids(token_ids) if packed else token_ids, *decoded]

    fields = {"token_ids": "binary" if packed else "array<int>"}
    fields |= {"decoded": "binary"} if with_decoded else {}
    return _apply_codec(docs_df, ranks, text_or_empty(text_col), encode_chunk, fields)


def decode(
    docs_df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. An empty array decodes to
    empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """

    def decode_chunk(codec: BpeCodec, token_ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(token_ids)]

    return _apply_codec(
        docs_df, ranks, F.col(ids_col), decode_chunk, {"decoded": "binary"}
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )


def _apply_codec(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    input_col: Column,
    convert: Callable[[BpeCodec, pa.Array], list[pa.Array]],
    fields: dict[str, str],
) -> DataFrame:
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (ranks, word_pattern())
    )

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BpeCodec(*broadcast_vocab.value)) as codec:
            for batch in batches:
                for chunk in iter_chunks(batch, _CHUNK_SIZE):
                    yield pa.StructArray.from_arrays(
                        convert(codec, chunk), list(fields)
                    )
                release_memory()
        release_memory()

    return with_struct_fields(docs_df, convert_batches(input_col))
