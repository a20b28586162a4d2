"""An array-backed SentencePiece vocabulary for vectorised lookups on executors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: each piece's bytes and log-probability, the byte-fallback ids, and a trie of the normal pieces.

    The trie's root is node 0. `steps[n]` is the transition into node n + 1, encoded as parent * 256 + byte.
    `spelled[n]` is the id of the piece that ends at node n, or -1.
    """

    surfaces: pa.BinaryArray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    spelled: np.ndarray
    within_words: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model with byte fallback. Executors do not need the file.

        A unigram model's scores are log-probabilities. A BPE model has only merge ranks, so its log-probabilities
        are estimated from those using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("Lossless decoding needs a model with byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }

        transitions, node_to_piece = {}, {}
        for piece, surface in surfaces.items():
            node = 0
            for byte in surface:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            node_to_piece[node] = piece

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.all(scores == np.round(scores)):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(len(processor), scores.min())
        log_probabilities[normal_ids] = scores

        within_words = not any(
            b" " in surface.lstrip(b" ") for surface in surfaces.values()
        )
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece, b"") for piece in range(len(processor))]
            ),
            log_probabilities=log_probabilities,
            byte_ids=np.array(byte_ids, np.int32),
            steps=np.array(list(transitions)),
            spelled=np.array(
                [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)],
                np.int32,
            ),
            within_words=within_words,
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if the trie has no such transition."""
        offsets, table = self._transitions
        return table[
            offsets[nodes * 16 + (next_bytes >> 4)] + (next_bytes & 15)
        ].astype(np.intp)

    @cached_property
    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for `steps` by high and low nibble, which use a tenth of the memory of a byte-indexed table."""
        prefixes, row_numbers = np.unique(self.steps >> 4, return_inverse=True)
        offsets = np.zeros((len(self.steps) + 1) * 16, np.intp)
        table = np.zeros((len(prefixes) + 1) * 16, np.int32)
        offsets[prefixes] = np.arange(1, len(prefixes) + 1) * 16
        table[(row_numbers + 1) * 16 + (self.steps & 15)] = np.arange(
            1, len(self.steps) + 1
        )
        return offsets, table
