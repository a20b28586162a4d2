"""A memory-mapped Elias-Fano trie that stores the n-grams of one shard (Pibiri and Venturini, 2017).

Each level has three sequences: monotone pointers from parent nodes to their children, the children's word ids, and
their quantised values. Each word id is offset by the last encoded value of the previous node's children, which makes
the whole level monotone. A child lookup is then a successor search relative to the base offset of its context.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tunekin.llm.arrays import (
    apply_in_blocks,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
)
from tunekin.llm.ngrams.elias_fano import EliasFano, PackedInts


class LevelNodes(NamedTuple):
    """An uncompressed trie level: the parent index and word id of each node, sorted by (parent, word)."""

    parents: np.ndarray
    words: np.ndarray


def build_levels(columns: Sequence[np.ndarray]) -> tuple[list[LevelNodes], np.ndarray]:
    """Return the trie levels and the leaf index of each n-gram, given one column of word ids per n-gram position."""
    levels = []
    nodes = np.zeros(len(columns[0]), np.int64)
    rows = np.arange(len(columns[0]), dtype=np.int32)
    for words in columns:
        bits = int(words.max()).bit_length()
        nodes <<= bits
        nodes |= words[rows]
        order = stable_argsort(nodes)
        keys, rows = nodes[order], rows[order]
        starts = run_starts(keys)
        keys = keys[starts]
        nodes = np.arange(len(starts)).repeat(np.diff(starts, append=len(rows)))
        levels.append(LevelNodes(keys >> bits, keys & (1 << bits) - 1))
    leaves = np.empty_like(nodes)
    leaves[rows] = nodes
    return levels, leaves


def write_trie(
    directory: str, levels: Sequence[LevelNodes], values: Sequence[np.ndarray]
) -> tuple[str, int]:
    """Write a trie file and return its name and size in bytes. Names are unique, so task attempts never collide."""
    sections = []
    for (parents, words), level_values in zip(levels, values):
        pointers = lengths_to_offsets(np.bincount(parents))
        deltas = np.diff(words, prepend=0)
        deltas[pointers[:-1]] = words[pointers[:-1]] + 1
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(lengths_to_offsets(deltas)),
            PackedInts.encode(level_values),
        ]
    content = np.concatenate(
        [[len(sections)], list(map(len, sections)), *sections]
    ).astype("<i8")

    name = f"{uuid.uuid4().hex}.trie"
    filesystem, path = _resolve_path(directory, name)
    with filesystem.open_output_stream(path) as stream:
        stream.write(content)
    return name, content.nbytes


class Trie:
    """A trie file reader. Local files are memory-mapped; remote files are read into memory and stay compressed."""

    def __init__(self, directory: str, name: str):
        filesystem, path = _resolve_path(directory, name)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            content = np.frombuffer(source.read_buffer(), "<i8")
        header_size = 1 + content[0]
        sections = np.split(content[header_size:], np.cumsum(content[1:header_size]))
        self._levels = [
            _Level(*sections[start : start + 3]) for start in range(0, content[0], 3)
        ]

    def longest_matches(
        self, query_levels: Sequence[LevelNodes], defaults: np.ndarray
    ) -> np.ndarray:
        """Return the value of the longest stored prefix for each leaf of `query_levels`, or its root's default."""
        matched_nodes = np.zeros(1, np.int64)
        results = None
        for (parents, words), level in zip(query_levels, self._levels):
            fallbacks = defaults if results is None else results[parents]
            matched_nodes, results = apply_in_blocks(
                level.descend, matched_nodes[parents], words, fallbacks
            )
        return results


class _Level:
    def __init__(self, pointers: np.ndarray, children: np.ndarray, values: np.ndarray):
        self._pointers = EliasFano(pointers)
        self._children = EliasFano(children)
        self._values = PackedInts(values)

    def descend(
        self, parents: np.ndarray, words: np.ndarray, defaults: np.ndarray
    ) -> np.ndarray:
        """Look up each (parent, word) pair. Return two rows, child indices and values, or -1 and the default on a miss."""
        active = np.flatnonzero(parents >= 0)
        starts = run_starts(parents[active])
        contexts = parents[active[starts]]
        run_lengths = np.diff(starts, append=len(active))
        bases = self._children[self._pointers[contexts]]
        ends = self._pointers[contexts + 1]

        # The children sequence has a leading 0 as the first context's base, so node n is at position n + 1.
        positions, is_equal = self._children.successor(
            bases.repeat(run_lengths) + words[active] + 1
        )
        found = np.flatnonzero(is_equal & (positions <= ends.repeat(run_lengths)))
        nodes, values = result = np.stack([np.full(len(words), -1), defaults])
        nodes[active[found]], values[active[found]] = (
            positions[found] - 1,
            self._values[positions[found] - 1],
        )
        return result


def _resolve_path(directory: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{directory}/{name}".replace("s3a://", "s3://", 1))
