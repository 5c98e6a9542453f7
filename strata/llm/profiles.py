"""Derive a token count and an approximate topic for documents that lack this metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import iter_chunks, release_memory, split_words
from strata.llm.frames import with_struct_fields

_MIN_KEYWORD_LENGTH = 7
_CHUNK_BYTES = 2**21


def with_profile(docs: DataFrame, topics: int = 8, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (the word count), ``keyword`` and a ``topic`` id in ``[0, topics)``.

    The keyword is the most frequent lowercased word of seven or more letters, with ties broken by
    first occurrence. The topic is a hash bucket of the keyword, so texts with the same keyword
    share a topic. Both are null if no word qualifies. A null text has a token count of 0.
    """

    @F.arrow_udf("n_tokens long, keyword string")
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(_profile_texts, iter_chunks(batch, _CHUNK_BYTES))
        release_memory()

    topic = F.when(
        F.isnotnull("keyword"), F.pmod(F.xxhash64("keyword"), topics).cast("int")
    )
    return with_struct_fields(docs, profile(F.col(text))).withColumn("topic", topic)


def _profile_texts(texts: pa.Array) -> pa.StructArray:
    words, doc_indices = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.dictionary, ".,;:!?\"'()"))
    is_long = pc.greater_equal(pc.utf8_length(normalized), _MIN_KEYWORD_LENGTH)
    terms = pc.if_else(
        pc.and_(is_long, pc.utf8_is_alpha(normalized)), normalized, None
    ).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy()[words.indices.to_numpy()]

    doc_term_keys = (doc_indices << 32 | term_ids)[term_ids >= 0]
    doc_term_keys, first_indices, term_counts = np.unique(
        doc_term_keys, return_index=True, return_counts=True
    )
    ranked_keys = doc_term_keys[np.lexsort((first_indices, -term_counts))]
    docs_with_keyword, top_indices = np.unique(ranked_keys >> 32, return_index=True)
    keyword_ids = np.full(len(texts), -1)
    keyword_ids[docs_with_keyword] = ranked_keys[top_indices] & 0xFFFFFFFF

    keywords = terms.dictionary.take(pa.array(keyword_ids, mask=keyword_ids < 0))
    token_counts = pa.array(np.bincount(doc_indices, minlength=len(texts)))
    return pa.StructArray.from_arrays([token_counts, keywords], ["n_tokens", "keyword"])
