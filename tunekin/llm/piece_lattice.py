"""Forward filtering and backward sampling over the lattice of all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunekin.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    run_starts,
    span_indices,
    stable_argsort,
    text_slices,
)
from tunekin.llm.piece_model import PieceModel

_BATCH_BYTES = 1 << 16
_PROBABILITY_ONE = 2**32 - 1


class Lattice(NamedTuple):
    """The concatenated, forward-filtered lattices of a batch of words, with one node at the end of each byte.

    Nodes that no piece spans, marked by `ends_stretch`, split the lattices into independent chunks. A node's incoming
    edges are stored contiguously from its `first_edge`. Each edge has a `piece`, a `length` and a `threshold`, which is
    the cumulative probability of the node's edges up to and including it, in 32-bit fixed point.
    """

    ends_stretch: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, alpha: float, words: pa.Array) -> Lattice:
        batches = text_slices(words, _BATCH_BYTES, _BATCH_BYTES)
        parts = [
            _filter_forward(model, alpha, *from_binary(words[rows])) for rows in batches
        ]
        for part, edge_offset in zip(
            parts, lengths_to_offsets([len(part.piece) for part in parts])
        ):
            part.first_edge[:] += edge_offset
        return cls(*map(np.concatenate, zip(*parts)))

    def sample_backward(self, nodes: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Return the id of the sampled piece ending at each byte, or -1. `nodes` maps each byte to its lattice node.

        Sampling is vectorised across chunks. The random draw at each byte depends only on its counter.
        """
        piece_ids = np.full(len(nodes), -1, np.int32)
        is_chunk_end = self.ends_stretch[nodes]
        positions = np.flatnonzero(is_chunk_end)
        while len(positions):
            draws = mix64(counters[positions]).astype(np.uint32)
            edges = self.first_edge[nodes[positions]].astype(np.intp)
            pending = np.flatnonzero(draws > self.threshold[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[
                    np.flatnonzero(draws[pending] > self.threshold[next_edges])
                ]
            piece_ids[positions] = self.piece[edges]
            positions -= self.length[edges]
            positions = positions[np.flatnonzero(~is_chunk_end[positions])]
        return piece_ids


def _filter_forward(
    model: PieceModel, alpha: float, word_bytes: np.ndarray, word_lengths: np.ndarray
) -> Lattice:
    """Run the forward pass, summing the path weights into each node one depth at a time across all chunks."""
    starts, lengths, pieces, max_lengths = _edges(model, word_bytes, word_lengths)
    end_offsets = np.arange(1, len(word_bytes) + 1)
    is_chunk_end = np.maximum.accumulate(end_offsets - 1 + max_lengths) == end_offsets
    chunk_lengths = np.diff(end_offsets[is_chunk_end], prepend=0)
    depths = span_indices(np.zeros_like(chunk_lengths), chunk_lengths)

    ends = starts + lengths - 1
    order = stable_argsort(depths[ends] * len(word_bytes) + ends)
    starts = starts[order]
    ends = ends[order]
    lengths = lengths[order]
    pieces = pieces[order]
    bounds = np.append(run_starts(ends), len(ends))
    nodes = ends[bounds[:-1]]
    degrees = np.diff(bounds)
    targets = np.arange(len(nodes)).repeat(degrees)
    layers = [*run_starts(depths[nodes]).tolist(), len(nodes)]

    edge_weights = alpha * model.log_probabilities[pieces]
    log_forward = np.zeros(len(word_bytes) + 1)
    for low, high in zip(layers, layers[1:]):
        edges = slice(bounds[low], bounds[high])
        layer = nodes[low:high]
        path_scores = log_forward[starts[edges]] + edge_weights[edges]
        layer_targets = targets[edges] - low
        max_scores = np.full(high - low, -np.inf)
        np.maximum.at(max_scores, layer_targets, path_scores)
        masses = np.exp(path_scores - max_scores[layer_targets])
        totals = np.bincount(layer_targets, masses)
        edge_weights[edges] = masses / totals[layer_targets]
        log_forward[layer + 1] = (max_scores + np.log(totals)) * ~is_chunk_end[layer]

    # Integer sums are exact, so a word's thresholds do not depend on the preceding words.
    cumulative = lengths_to_offsets((edge_weights * _PROBABILITY_ONE).astype(np.int64))
    thresholds = (cumulative[1:] - cumulative[bounds[:-1]][targets]).astype(np.uint32)
    thresholds[bounds[1:] - 1] = _PROBABILITY_ONE
    first_edge = np.zeros(len(word_bytes), np.int32)
    first_edge[nodes] = bounds[:-1]
    return Lattice(is_chunk_end, first_edge, pieces, lengths, thresholds)


def _edges(
    model: PieceModel, word_bytes: np.ndarray, word_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the start, length and id of every piece within a word, longest first, and the maximum length per start."""
    has_next = np.ones(len(word_bytes), bool)
    has_next[np.cumsum(word_lengths) - 1] = False
    char_starts = np.flatnonzero(word_bytes & 0xC0 != 0x80)
    char_widths = np.zeros(len(word_bytes), np.int16)
    char_widths[char_starts] = np.diff(char_starts, append=len(word_bytes))

    matches = []
    max_lengths = np.ones(len(word_bytes), np.int16)
    ends = char_starts
    nodes = np.zeros(len(char_starts), np.intp)
    length = 1
    while len(ends):
        nodes = model.children(nodes, word_bytes[ends])
        pieces = model.spelled[nodes]
        hits = np.flatnonzero(pieces >= 0)
        starts = ends[hits] - (length - 1)
        matches.append((starts, np.full(len(hits), length, np.int16), pieces[hits]))
        max_lengths[starts] = length
        char_widths[starts] *= char_widths[starts] != length
        active = np.flatnonzero((nodes > 0) & has_next[ends])
        ends = ends[active] + 1
        nodes = nodes[active]
        length = length + 1

    # Characters whose width is still non-zero have no single-character piece, so they use byte fallback.
    fallback = span_indices(np.flatnonzero(char_widths), char_widths[char_widths > 0])
    matches.insert(
        0,
        (
            fallback,
            np.ones(len(fallback), np.int16),
            model.byte_ids[word_bytes[fallback]],
        ),
    )
    return [*map(np.concatenate, zip(*reversed(matches))), max_lengths]
