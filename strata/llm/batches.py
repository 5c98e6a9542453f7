"""Helpers for the Arrow arrays that a task is given."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes of text, or list items. No value is cut."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    chunk_of_value = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    starts = np.flatnonzero(np.diff(chunk_of_value, prepend=-1))
    for start, stop in pairwise([*starts, len(values)]):
        yield values.slice(start, stop - start)


def release_memory() -> None:
    """Hand freed buffers back. A worker outlives its task and would keep them."""
    pa.default_memory_pool().release_unused()
    # This pool is the C heap, from which numpy and Python take their larger buffers too.
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each item begins if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space, in order, and for each the index of its text."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    owners = pc.list_parent_indices(pieces).filter(is_word)
    return words.filter(is_word).dictionary_encode(), owners.to_numpy()


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)
