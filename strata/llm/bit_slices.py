"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A numeric column is stored as one bitmap per bit position, least significant first, with one bit per
row. Bitmaps are arrays of 64-bit words; any leading axes index independent columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

ALL_ONES = np.uint64(2**64 - 1)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis, one boolean per row, into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def unpack_bits(bitmap: np.ndarray) -> np.ndarray:
    """Unpack the last axis into one boolean per row."""
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def add(addends: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """Sum ``(bit position, bitmap)`` pairs and return the bit slices of the result.

    A carry-save adder eagerly reduces three bitmaps at the same position to a sum and a carry, so
    each addend costs five bitwise operations on average and at most two are pending per position.
    Bit positions must be contiguous from zero.
    """
    pending: dict[int, list[np.ndarray]] = {}

    def accumulate(position: int, bitmap: np.ndarray) -> None:
        operands = pending.setdefault(position, [])
        if len(operands) < 2:
            operands.append(bitmap)
            return
        left, right = operands
        partial_sum = left ^ right
        operands[:] = [partial_sum ^ bitmap]
        accumulate(position + 1, left & right | partial_sum & bitmap)

    for position, bitmap in addends:
        accumulate(position, bitmap)
    slices: list[np.ndarray] = []
    while operands := pending.get(len(slices)):
        if len(operands) == 2:
            accumulate(len(slices), np.zeros_like(operands[0]))
        slices.append(operands[0])
    return slices


def get_top_k_mask(
    slices: Sequence[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a boolean mask of the ``k`` eligible rows with the largest values.

    Scanning from the most significant slice, ``selected`` accumulates rows guaranteed to be in the
    top k, while ``tied`` narrows to rows that tie with the k-th value. Remaining slots are filled
    from the tied rows in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in reversed(slices):
        ones = tied & bit_slice
        within_k = np.bitwise_count(selected | ones).sum(axis=-1, keepdims=True) <= k
        selected = np.where(within_k, selected | ones, selected)
        tied = np.where(within_k, tied ^ ones, ones)
    slots_left = k - np.bitwise_count(selected).sum(
        axis=-1, keepdims=True, dtype=np.int32
    )
    is_tied = unpack_bits(tied)
    return unpack_bits(selected) | is_tied & (
        is_tied.cumsum(axis=-1, dtype=np.int32) <= slots_left
    )


def decode_values(
    slices: Sequence[np.ndarray], columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the values at the given column and row indices, modulo 2**64."""
    values = np.zeros(len(rows), np.uint64)
    bit_offsets = (rows % 64).astype(np.uint64)
    for position, bit_slice in enumerate(slices[:64]):
        values |= (bit_slice[columns, rows // 64] >> bit_offsets & 1) << position
    return values.view(np.int64)
