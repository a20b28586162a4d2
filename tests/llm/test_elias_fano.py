"""Test compressed integer sequences and tries against uncompressed arrays and dictionaries."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tunekin.llm.ngrams.elias_fano import EliasFano, PackedInts
from tunekin.llm.ngrams.trie import Trie, build_levels, write_trie
from tunekin.llm.ngrams.varints import from_varints, to_varints

NUMBERS = st.integers(0, 50).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits), min_size=1, max_size=300)
)
MANY_CASES = settings(max_examples=150, deadline=None, database=None)


@MANY_CASES
@given(NUMBERS)
def test_packed_ints_and_varints_round_trip(numbers):
    values = np.array(numbers)
    assert (
        PackedInts(PackedInts.encode(values - 9))[np.arange(len(values))] + 9
    ).tolist() == numbers
    decoded, counts = from_varints(to_varints(values, np.array([0, 0, 1, len(values)])))
    assert decoded.tolist() == numbers and counts.tolist() == [0, 1, len(values) - 1]


@MANY_CASES
@given(NUMBERS, NUMBERS)
def test_random_access_and_successor_match_sorted_array(numbers, extra_targets):
    values = np.sort(numbers)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.concatenate([values, values + 1, extra_targets])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_bits_per_value_is_about_log2_mean_gap_plus_two():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**16))
    assert EliasFano.encode(values).nbytes * 8 / len(values) < 14 + 2.1


def test_memory_mapped_trie_returns_longest_prefix_match(tmp_path):
    rng = np.random.default_rng(1)
    stored_ngrams, query_ngrams = (
        rng.zipf(1.4, (count, 3)) % 5000 for count in (4000, 9000)
    )
    levels, _ = build_levels(stored_ngrams.T)
    values, paths, value_by_path = [], [()], {}
    for parents, words in levels:
        paths = [(*paths[parent], word) for parent, word in zip(parents, words)]
        values.append(rng.integers(-900, 100, len(paths)))
        value_by_path |= dict(zip(paths, values[-1]))

    name, _ = write_trie(str(tmp_path), levels, values)
    query_levels, leaves = build_levels(query_ngrams.T)
    actual = Trie(str(tmp_path), name).longest_matches(
        query_levels, 1000 + query_levels[0].words
    )[leaves]
    for ngram, value in zip(map(tuple, query_ngrams), actual):
        assert value == next(
            (value_by_path[ngram[:n]] for n in (3, 2, 1) if ngram[:n] in value_by_path),
            1000 + ngram[0],
        )
