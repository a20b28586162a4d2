"""Tests for SimHash connected components and multi-index search, checked against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    sort_null_safe,
    documents,
    odd_rows,
    generate_prose,
    write_corpus,
)
from tunekin.llm.jobs import near_duplicate_components
from tunekin.llm.simhash import (
    find_hamming_pairs,
    find_near_duplicates,
    remove_near_duplicates,
)

pytestmark = pytest.mark.side_by_side


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(rows):
    """Return (doc_id, fingerprint, set of fingerprints in its connected component) for each row."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(set(fingerprints), 2):
        if (left ^ right).bit_count() <= 2:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [(doc_id, fp, components[fp]) for (doc_id, _), fp in zip(rows, fingerprints)]


def edited_rows():
    """Return the edge-case rows plus a chain of one-word edits whose distant versions match only transitively."""
    rng = random.Random(6)
    words = generate_prose(rng, words=900).split()
    rows = []
    for version in range(40):
        words[rng.randrange(len(words))] = f"edit{version}"
        rows.append((700 - version, " ".join(words)))
    return [*odd_rows(), *rows]


def test_components_match_brute_force(spark, tmp_path):
    reference = reference_components(edited_rows())
    assert any(
        (fp ^ other_fp).bit_count() > 2
        for _, fp, component in reference
        for other_fp in component
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, _, doc_component in reference
                if doc_component == component and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(component))
        for doc_id, fp, component in reference
    ]
    assert sort_null_safe(
        near_duplicate_components(
            spark, write_corpus(tmp_path, edited_rows())
        ).collect()
    ) == sort_null_safe(expected)


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = documents(spark, edited_rows())
    deduplicated_df = remove_near_duplicates(docs)
    components = {
        fp: component for _, fp, component in reference_components(edited_rows())
    }
    actual = [
        min(components[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs.columns
    assert sorted(actual) == sorted(map(min, set(components.values())))


@pytest.mark.parametrize(
    ("distance", "segments", "crowd"),
    [(2, 2, 512), (2, 2, 5), (3, 3, 20), (4, 2, 999), (0, 1, 9)],
)
def test_finds_all_hamming_pairs_even_in_skewed_buckets(
    spark, distance, segments, crowd
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_positions = [0, 1, 2, 20, 21, 30, 31, 32, 33, 41, 42, 43, 61, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
        for _ in range(600)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed = {fp: fp - (fp >> 63 << 64) for fp in fingerprints}
    expected = [
        sorted((signed[a], signed[b]))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in signed.values()], "fingerprint long"
    )
    assert sort_null_safe(
        find_hamming_pairs(fingerprints_df, distance, segments, crowd).collect()
    ) == sort_null_safe(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
