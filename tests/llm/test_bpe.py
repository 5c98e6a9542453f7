"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random
import string
import struct
from contextlib import closing

import pyarrow as pa
import pytest
import tiktoken

from strata.llm import bpe, bpe_codec
from strata.llm.bpe_codec import BpeCodec
from strata.llm.bpe_words import SPLIT_PATTERN, word_pattern
from strata.llm.queries import document_tokens, load_production_ranks
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    read_corpus_rows,
)


def _build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _assert_matches_tiktoken(ranks: dict[bytes, int], texts: list[str]) -> None:
    with closing(BpeCodec(ranks, word_pattern())) as codec:
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == _build_tiktoken_encoding(ranks).encode_ordinary_batch(
            texts
        )
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_production_ranks()


def test_corpus_digests_match_tiktoken(spark, corpus, ranks):
    encoding = _build_tiktoken_encoding(ranks)

    def build_expected_row(doc_id, text, *_):
        ids = encoding.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (packed, decoded)),
        )

    assert_same_rows(
        document_tokens(spark, corpus),
        [build_expected_row(*row) for row in read_corpus_rows(corpus)],
    )


def test_encodes_mixed_whitespace_scripts_and_contractions(ranks):
    pieces = [
        *" " * 6,
        *"\n\t\r\x1c\x85\xa0\u1680\u2003\u3000\x00",
        *"'sS1²é€…あ世😀\u0301.",
        "'ll",
        "the",
    ]
    texts = [
        "".join(random.Random(seed).choices(pieces, k=seed % 60))
        for seed in range(2000)
    ]
    _assert_matches_tiktoken(ranks, [*texts, "<|endoftext|>"])


def test_encodes_letters_and_digits_from_recent_unicode_versions(ranks):
    recent_chars = (
        "\u1c89\u088f\ua7ce\U000105c0\U00010940\U00010d40\U00011de0\U000323b0"
    )
    _assert_matches_tiktoken(
        ranks, [f"a{char}'s 1{char}'ll {char}." for char in recent_chars]
    )


@pytest.mark.parametrize("lead", ["a", "1", "!"])
def test_word_boundaries_match_tiktoken_for_every_character(lead):
    # With these ranks, the leading character stays unmerged only if a word boundary follows it.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = [*byte_tokens, *(lead.encode() + byte_token for byte_token in byte_tokens)]
    encoding = _build_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    pairs = [
        lead + chr(code_point)
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    pattern = word_pattern()
    assert not [
        pair
        for pair in pairs
        if (encoding.encode_ordinary(pair)[0] == ord(lead))
        != (pattern.match(pair)[0] == lead)
    ]


def test_encodes_very_long_words(ranks):
    letters = "".join(random.Random(0).choices(string.ascii_letters, k=8_000))
    texts = [
        letters,
        " " + "a" * 200_001,
        " " * 50_000 + "x",
        "-" * 9_999,
        "ab" * 5_000,
        "世界" * 3_000,
    ]
    _assert_matches_tiktoken(ranks, texts)


@pytest.mark.parametrize("seed", range(3))
def test_encodes_with_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    merged = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged]
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 9)] * 30 + [700, 1500]
    ]
    _assert_matches_tiktoken({token: rank for rank, token in enumerate(tokens)}, texts)


@pytest.mark.parametrize("remembered_bytes", [0, 2**23])
def test_encodes_successive_batches_with_and_without_cache(
    ranks, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe_codec, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    encoding = _build_tiktoken_encoding(ranks)
    words = ["".join(rng.choices("aeknrtü", k=rng.randint(1, 12))) for _ in range(400)]
    with closing(BpeCodec(ranks, word_pattern())) as codec:
        for size in (100, 0, 300, 300):
            texts = [
                " ".join(rng.choices([*words, "z" * 300], k=size)) for _ in range(3)
            ]
            assert codec.encode(
                pa.array(texts)
            ).tolist() == encoding.encode_ordinary_batch(texts)


def test_encodes_batch_of_empty_strings(ranks):
    _assert_matches_tiktoken(ranks, ["", ""])


def test_round_trip_through_spark(spark, ranks):
    decoded_df = bpe.decode(
        bpe.encode(create_docs_df(spark, ["Grüße 😀", "", None]), ranks), ranks
    )
    assert collect_by_doc_id(decoded_df, "decoded") == ["Grüße 😀".encode(), b"", b""]


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    token_id_lists = [[ranks[b"\xc3"]], None, [10**6], [ranks[b"a"], None], []]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id int, token_ids array<int>"
    ).coalesce(1)
    assert collect_by_doc_id(bpe.decode(df, ranks), "decoded") == [
        b"\xc3",
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        bpe.load_ranks(tmp_path / "short.tiktoken")
