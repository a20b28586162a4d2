"""Compressed integer sequences that support vectorised, in-place random access.

Each sequence is stored as a flat array of 64-bit words, so it can be backed by a slice of a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from tunekin.llm.arrays import lengths_to_offsets, run_starts, stable_argsort


class PackedInts:
    """Fixed-width bit-packed integers, stored as offsets from the minimum. Reading one element past the end is safe."""

    def __init__(self, words: np.ndarray):
        self._least, self._width = map(int, words[:2])
        self._words = words[2:].view(np.uint64)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min())
        width = (int(values.max()) - min_value).bit_length()
        deltas = (values - min_value).astype(np.uint64)
        bit_offsets = np.arange(len(values)) * width
        word_idx = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        first_idx = run_starts(word_idx)
        last_idx = np.append(first_idx[1:], len(values)) - 1
        words = np.zeros(word_idx[-1] + 3, np.uint64)
        words[word_idx[first_idx]] = np.bitwise_or.reduceat(deltas << shifts, first_idx)
        words[word_idx[last_idx] + 1] |= (
            deltas[last_idx] >> np.uint64(1) >> (np.uint64(63) - shifts[last_idx])
        )
        return np.concatenate([[min_value, width], words.view(np.int64)])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        word_idx = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = self._words[word_idx] >> shifts | self._words[1:][word_idx] << np.uint64(
            1
        ) << (np.uint64(63) - shifts)
        return (bits.view(np.int64) & (1 << self._width) - 1) + self._least


class EliasFano:
    """A sorted integer sequence encoded in about 2 + log2(max / count) bits per value (Elias, 1974; Fano, 1971).

    The low bits of each value are bit-packed, and the high bits select a bucket. Bucket sizes are unary-coded in a bit
    vector: a zero starts each bucket, followed by a one for each value in it.
    """

    def __init__(self, words: np.ndarray):
        self._largest, self._low_bits, n_high_words = map(int, words[:3])
        self._highs = words[3 : 3 + n_high_words].view(np.uint64)
        self._lows = PackedInts(words[3 + n_high_words :])
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = np.arange(n_high_words + 1) * 64 - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        largest = int(values[-1])
        low_bits = max((largest // len(values)).bit_length() - 1, 0)
        bits = np.zeros(
            (((largest >> low_bits) + len(values) + 2) // 64 + 1) * 64, bool
        )
        bits[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        highs = np.packbits(bits, bitorder="little").view("<i8")
        return np.concatenate(
            [
                [largest, low_bits, len(highs)],
                highs,
                PackedInts.encode(values & (1 << low_bits) - 1),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, ones=True) - positions - 1 << self._low_bits
            | self._lows[positions]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        buckets, lows = targets >> self._low_bits, targets & (1 << self._low_bits) - 1
        first_idx = run_starts(buckets)
        buckets, repeats = buckets[first_idx], np.diff(first_idx, append=len(targets))
        starts, ends = (
            (self._select(rank, ones=False) - rank).repeat(repeats)
            for rank in (buckets, buckets + 1)
        )

        # Binary search the low bits within each bucket. The largest buckets sort first and need the most iterations.
        sizes = ends - starts
        sort_idx = stable_argsort(sizes)[::-1]
        positions = starts[sort_idx]
        sizes = sizes[sort_idx]
        target_lows = lows[sort_idx]
        while n_active := np.count_nonzero(sizes > 1):
            sizes, half = sizes[:n_active], sizes[:n_active] >> 1
            positions[:n_active] += half * (
                self._lows[positions[:n_active] + half - 1] < target_lows[:n_active]
            )
            sizes -= half
        starts[sort_idx] = positions
        diffs = np.where(starts < ends, self._lows[starts] - lows, 1)
        return starts + (diffs < 0), diffs == 0

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the 1-bits (or 0-bits if `ones` is false) with the given zero-based `ranks`.

        Only the words from the lowest to the highest rank are read, so batching nearby ranks is more efficient.
        """
        if not len(ranks):
            return ranks
        prefix_counts = self._ones_before if ones else self._zeros_before
        first, last = (
            np.searchsorted(prefix_counts, [ranks.min(), ranks.max()], side="right") - 1
        )
        words = (
            self._highs[first : last + 1] if ones else ~self._highs[first : last + 1]
        )
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        return np.flatnonzero(bits)[ranks - prefix_counts[first]] + first * 64
