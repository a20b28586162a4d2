"""Test token pieces against the reference tokenizer, and distributed best-fit packing against sequential best-fit."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import sort_null_safe, documents, odd_rows, tokenizer_path
from tunekin.llm.packing import assemble_sequences, pack_best_fit, packing_plan
from tunekin.llm.tokens import token_pieces

pytestmark = pytest.mark.side_by_side


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_lengths(packed_rows, capacity):
    """Return the length of each sequence, asserting that it fits `capacity` and its pieces have no gaps or overlaps."""
    length_by_sequence = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == length_by_sequence[row.sequence_id]
        length_by_sequence[row.sequence_id] += row.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pieces_frame(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    return df.selectExpr(
        "*", "'mine' AS id", "'mine' AS size", "'mine' AS row", "'old' AS offset"
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    pieces_df = token_pieces(
        documents(spark, odd_rows()), tokenizer_path(name), 64, 1, by_word
    )
    assert sort_null_safe(pieces_df.collect()) == sort_null_safe(
        reference_pieces(odd_rows(), name, 64)
    )


def test_case_and_punctuation_encoding_matches_reference_tokenizer(spark):
    rng = random.Random(4)
    fragments = [
        "ka",
        "Lo",
        "J",
        "\N{COMBINING CARON}",
        "É",
        "'s",
        "7",
        "<|endoftext|>",
        *".,;:!?~-",
        *" " * 8,
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    pieces_df = token_pieces(
        documents(spark, rows), tokenizer_path("word_bpe_49k.json"), 64, 1, by_word=True
    )
    assert sort_null_safe(pieces_df.collect()) == sort_null_safe(
        reference_pieces(rows, "word_bpe_49k.json", 64)
    )


def test_edge_case_documents_are_packed_exactly_once(spark):
    packed_rows = packing_plan(documents(spark, odd_rows()), capacity=512).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(odd_rows(), "word_bpe_49k.json", 512)
    ]
    assert sort_null_safe(row[:5] for row in packed_rows) == sort_null_safe(expected)
    lengths = sequence_lengths(packed_rows, 512)
    assert len(lengths) <= sum(lengths) / 512 + 4


LENGTHS = {
    "long-tailed": lambda rng: min(1 + int(rng.lognormvariate(5, 1)), 1000),
    "uniform": lambda rng: rng.randint(1, 1000),
    "a third are one token": lambda rng: rng.choice(
        [1, rng.randint(1, 600), rng.randint(1, 600)]
    ),
    "all tiny": lambda rng: 3,
    "just over a third": lambda rng: 334,
}


@pytest.mark.parametrize("kind", LENGTHS)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(spark, kind):
    rng = random.Random(kind)
    lengths = [LENGTHS[kind](rng) for _ in range(3000)]
    packed_rows = pack_best_fit(pieces_frame(spark, lengths), 1000).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert {(row.id, row.size, row.row) for row in packed_rows} == {("mine",) * 3}
    assert len(sequence_lengths(packed_rows, 1000)) <= 1.01 * sequential_best_fit(
        lengths, 1000
    )


def test_assigns_pieces_to_best_fit_and_breaks_ties_by_rank(spark):
    packed_rows = pack_best_fit(
        pieces_frame(spark, [60, 70, 80, 25, 25, 20]), 100
    ).collect()
    sequence_ids = [row.sequence_id for row in sorted(packed_rows)]
    assert sequence_ids[3:] == [sequence_ids[1], sequence_ids[0], sequence_ids[2]]


def test_assembled_sequences_concatenate_their_pieces(spark):
    rows = [(i, "ka lo mi " * i) for i in range(12)]
    pieces_df = token_pieces(
        documents(spark, rows), tokenizer_path("word_bpe_49k.json"), 16, 1
    )
    expected = {
        piece[:2]: piece[4] for piece in reference_pieces(rows, "word_bpe_49k.json", 16)
    }
    for sequence in assemble_sequences(pack_best_fit(pieces_df, 16)).collect():
        assert sequence.ids == b"".join(
            expected.pop((piece.doc_id, piece.piece)) for piece in sequence.pieces
        )
    assert not expected


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 100"):
        pack_best_fit(pieces_frame(spark, [5, length]), 100)


def test_empty_input_returns_no_rows(spark):
    assert packing_plan(documents(spark, [])).count() == 0
