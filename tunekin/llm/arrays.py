"""Small NumPy and Arrow helpers for batches of texts and lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorised code uses tens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
_BLOCK_SIZE = 1 << 15

# After freeing a large block, glibc serves similar allocations from its heap instead of requesting new kernel pages.
np.empty(31 << 20, np.uint8)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of `texts` within both limits. A text longer than `max_bytes` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                max_bytes + (end_offsets[start - 1] if start else 0),
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_in_blocks(
    function: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a multi-step element-wise `function` in blocks small enough to fit in the CPU cache."""
    starts = range(0, max(len(columns[0]), 1), _BLOCK_SIZE)
    return np.concatenate(
        [
            function(*(column[start : start + _BLOCK_SIZE] for column in columns))
            for start in starts
        ],
        -1,
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of non-negative keys, using a much faster plain sort if key and index fit 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    return packed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the rows that differ from the previous row in any column."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_new)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of `values` with the given `lengths`. Runs may be empty."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
        )
    return sums


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def to_lists(
    values: np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=is_null
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of `values` into a binary array at `offsets`, which count elements rather than bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value lengths of a string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the word dictionary, each occurrence's index in it and word counts per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    lengths = pc.list_value_length(word_lists).to_numpy()
    # Leading or trailing whitespace produces an empty word.
    if (empty_code := words.index("").as_py()) >= 0:
        is_word = codes != empty_code
        codes = codes[is_word]
        lengths = run_sums(is_word, lengths)
        words = pa.concat_arrays([words[:empty_code], words[empty_code + 1 :]])
        codes = codes - (codes > empty_code)
    return words, codes, lengths


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_buckets(strings: pa.Array, num_buckets: int) -> np.ndarray:
    """Assign each string to a bucket by hashing its bytes and their positions. The hash is stable across processes."""

    def hash_strings(block: pa.Array) -> np.ndarray:
        data, lengths = from_binary(block)
        return run_sums(
            mix64(span_indices(np.zeros_like(lengths), lengths) * 256 + data).view(
                np.int64
            ),
            lengths,
        )

    return apply_in_blocks(hash_strings, strings) % num_buckets
