"""Varint (LEB128) encoding for lists of small non-negative integers, used to store and shuffle word ids."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa

from tunekin.llm.arrays import (
    from_binary,
    apply_in_blocks,
    lengths_to_offsets,
    run_sums,
    to_binary,
)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `values` into lists at `offsets` and varint-encode each list as one binary value."""
    sizes = apply_in_blocks(_encoded_sizes, values)
    return to_binary(
        apply_in_blocks(_encode, values, sizes),
        lengths_to_offsets(run_sums(sizes, np.diff(offsets))),
    )


def from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into the flattened values and the length of each list."""
    data, sizes = from_binary(encoded)
    ends = np.flatnonzero(data < 128)
    return apply_in_blocks(partial(_decode, data), ends), np.diff(
        np.searchsorted(ends, lengths_to_offsets(sizes))
    )


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative ones: 0, -1, 1, -2, ... become 0, 1, 2, 3, ..."""
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return values >> 1 ^ -(values & 1)


def _encoded_sizes(values: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    return sizes


def _encode(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data


def _decode(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode each varint by reading backwards from its last byte until the end of the previous varint."""
    values = data[ends].astype(np.int64)
    indices = np.arange(len(ends))
    positions = ends
    while len(remaining := np.flatnonzero((prev_bytes := data[positions - 1]) > 127)):
        indices = indices[remaining]
        positions = positions[remaining] - 1
        values[indices] = values[indices] << 7 | prev_bytes[remaining] & 127
    return values
