"""Reproducible sampling of SentencePiece segmentations (Kudo, 2018), with lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths up to each
position; backward sampling then draws the pieces from last to first, which gives each path its exact probability.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    span_indices,
    text_slices,
    to_binary,
    to_lists,
)
from tunekin.llm.piece_lattice import Lattice
from tunekin.llm.piece_model import PieceModel
from tunekin.llm.workers import batch_udf, text_udf

_SPACE = ord(" ")
# Forward filtering uses large batches so that more words are deduplicated. Sampling is fastest in small batches.
_FILTER_BATCH_LIMITS = {"max_bytes": 8 << 20, "max_rows": 10_000}
_SAMPLE_BATCH_BYTES = 1 << 17


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add the `ids` of a sampled segmentation of the full `text`, and a `lossless` flag for whether they round-trip.

    A segmentation is sampled in proportion to its probability to the power `alpha`: 0 is uniform, and large values
    approach the most likely one. The sample depends only on the text, `seed` and the nullable `key_col`, so duplicate
    rows get the same ids. Texts are not normalised, and out-of-vocabulary characters use byte fallback. Empty text
    gives an empty array, and null text gives null ids. Both new columns replace any existing ones with the same name.
    """

    def sample_and_verify(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = _sample(model, alpha, texts, keys)
        lossless = pc.equal(
            _decode(model.surfaces, ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    sample_udf = text_udf(
        docs.sparkSession,
        sample_and_verify,
        "ids array<int>, lossless boolean",
        **_FILTER_BATCH_LIMITS,
    )
    sampled = sample_udf("text", F.xxhash64(F.lit(seed).cast("long"), key_col))
    return docs.withColumns({"ids": sampled["ids"], "lossless": sampled["lossless"]})


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column with that name. Null ids give null."""
    decode_udf = batch_udf(df.sparkSession, partial(_decode, model.surfaces), "binary")
    return df.withColumn("decoded", decode_udf("ids").cast("string"))


def _sample(
    model: PieceModel, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.ListArray:
    # Prepend a space to every non-empty text, as SentencePiece does.
    padded = pc.if_else(
        pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " ")
    ).fill_null("")
    data, sizes = from_binary(padded)
    offsets = lengths_to_offsets(sizes)
    if not len(data):
        return to_lists(np.zeros(0, np.int32), offsets, texts.is_null())

    # If no piece crosses a word boundary, all occurrences of a word can share one forward pass.
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == _SPACE) & (data[:-1] != _SPACE) if model.within_words else False
    )
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    words = to_binary(data, word_starts).dictionary_encode()
    lattice, (_, lengths) = Lattice.of(model, alpha, words.dictionary), from_binary(
        words.dictionary
    )
    node_offsets = lengths_to_offsets(lengths)
    word_offsets = np.searchsorted(word_starts, offsets)

    def sample_batch(rows: slice) -> pa.ListArray:
        codes = words.indices[
            word_offsets[rows.start] : word_offsets[rows.stop]
        ].to_numpy()
        # Each byte position in a text has its own RNG counter, so the result does not depend on batching.
        counters = span_indices(
            mix64(keys[rows].to_numpy()).view(np.int64), sizes[rows]
        )
        piece_ids = lattice.sample_backward(
            span_indices(node_offsets[codes], lengths[codes]), counters
        )
        ends = np.flatnonzero(piece_ids >= 0)
        return to_lists(
            piece_ids[ends],
            np.searchsorted(ends, lengths_to_offsets(sizes[rows])),
            texts[rows].is_null(),
        )

    return pa.concat_arrays(
        [sample_batch(rows) for rows in text_slices(padded, _SAMPLE_BATCH_BYTES)]
    )


def _decode(surfaces: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    texts = pc.binary_join(
        to_lists(surfaces.take(ids.flatten()), offsets, ids.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
