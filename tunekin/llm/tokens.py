"""Tokenize whole documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tunekin.llm.arrays import (
    lengths_to_offsets,
    run_sums,
    span_indices,
    split_words,
    text_slices,
    to_binary,
    to_lists,
)
from tunekin.llm.documents import valid_text
from tunekin.llm.workers import Batches, map_batches

_SPLIT_BATCH_LIMITS = {"max_bytes": 8 << 20, "max_rows": 10_000}
_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_BYTES = 64 << 20
_WORDS_PER_CALL = 200
_SEPARATOR = "~"
_PUNCTUATION = ".,;:!?"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of `capacity` ids. Only the last may be shorter.

    The output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian 32-bit integers. A null or empty text yields only `end_id`. Duplicate rows each produce their own
    pieces, and other columns are ignored. Executors do not need the `tokenizers` file.

    Use `by_word` with tokenizers that lowercase, drop whitespace, and encode each word and its trailing punctuation
    independently. Each distinct word is then encoded once, which gives the same ids several times faster.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenize = partial(
        _tokenize_into_pieces,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        by_word,
        capacity,
        end_id,
    )
    texts = docs.select("doc_id", valid_text())
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_into_pieces(
    definition: str, by_word: bool, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = _get_encoder(definition)
    limits = _SPLIT_BATCH_LIMITS if by_word else {}
    for batch in batches:
        for row_slice in text_slices(batch["text"], **limits):
            texts = batch["text"][row_slice].fill_null("")
            ids, lengths = (
                encoder.encode_by_word(texts)
                if by_word
                else encoder.encode(texts.to_pylist())
            )
            ids = np.insert(ids, lengths_to_offsets(lengths)[1:], end_id)
            lengths = lengths + 1

            piece_counts = -(-lengths // capacity)
            text_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = span_indices(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                lengths[text_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binary(ids, lengths_to_offsets(piece_lengths)),
                }
            )


class _Encoder:
    """A tokenizer wrapper with a bounded word cache. Returns flattened token ids and the token count per text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, lengths = split_words(texts.cast(pa.string()))
        parts = pa.concat_arrays(_split_trailing_punctuation(words)).dictionary_encode()
        interleaved_ids = self._recall(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        ids_per_word = pa.ListArray.from_arrays(
            interleaved_ids.offsets[::2], interleaved_ids.values
        ).take(codes)
        return ids_per_word.flatten().to_numpy(), run_sums(
            pc.list_value_length(ids_per_word).to_numpy(), lengths
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding only the cache misses."""
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        all_ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses).to_pylist())]
        )
        if len(all_ids) <= _MAX_CACHED_WORDS and all_ids.nbytes <= _MAX_CACHED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Words are encoded in separator-joined batches unless the separator is ambiguous."""
        separator_ids, _ = self.encode([_SEPARATOR])
        encoded_batches = [self.encode([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = self.encode([f" {_SEPARATOR} ".join(batch)])
            if (
                len(separator_ids) == 1
                and len(ends := np.flatnonzero(ids == separator_ids)) == len(batch) - 1
            ):
                encoded_batches.append(
                    (
                        ids[ids != separator_ids],
                        np.diff(ends, prepend=-1, append=len(ids)) - 1,
                    )
                )
            else:
                encoded_batches.append(self.encode(batch))
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        return to_lists(ids, lengths_to_offsets(lengths))


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split ASCII alphabetic words into a lowercase stem and trailing punctuation. Other words are left unchanged."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.ascii_is_alpha(stems)
    punctuation = pc.ascii_ltrim(words, string.ascii_letters)
    return [
        pc.if_else(is_alpha, pc.ascii_lower(stems), words),
        pc.if_else(is_alpha, punctuation, ""),
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the encoder shared by a worker's tasks. Parallelism defaults to off, as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
