"""Tests for pruned top-k similarity search, checked against brute-force comparison."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import sorted_rows
from tunekin.functions.measures import COSINE, DOT_PRODUCT, JACCARD, OVERLAP
from tunekin.operators import search, shortlists, skew
from tunekin.operators.pairing import ItemIndex, Pairing, count_partners
from tunekin.operators.search import find_top_matches, exclude_self
from tunekin.operators.skew import join_in_blocks, lookup_join
from tunekin.sources.checkpoints import temporary_checkpoints

K = 3


@pytest.fixture(autouse=True)
def some_queries_are_wide(monkeypatch):
    monkeypatch.setattr("tunekin.operators.pairing.MANY_CROWDED", 3)


def random_vectors(seed, values, repeats):
    """Generate sparse vectors with a heavily skewed feature distribution."""
    rng = random.Random(seed)
    vectors = {}
    for vector_id in rng.sample(range(-500, 5000), 250):
        features = rng.choices(
            range(150),
            [1 / (rank + 1) ** 1.3 for rank in range(150)],
            k=rng.randrange(1, 7),
        )
        vectors[vector_id] = [
            (feature, rng.choice(values))
            for feature in (features if repeats else set(features))
        ]
    return vectors


def length(entries):
    return math.sqrt(sum(value * value for _, value in entries))


def size(entries):
    return float(len(entries))


def overlap(pairs, query, item):
    return sum(2 * min(pair) for pair in pairs)


def dot(pairs, query, item):
    return sum(weight * value for weight, value in pairs)


def cosine(pairs, query, item):
    return dot(pairs, query, item) / (length(query) * length(item) or 1)


def jaccard(pairs, query, item):
    return len(pairs) / (len(query) + len(item) - len(pairs))


def build_pairing(spark, vectors, norm_fn, crowd):
    norms = {
        vector_id: (norm_fn or size)(entries) for vector_id, entries in vectors.items()
    }
    queries = [
        (vector_id, *entry, norms[vector_id])
        for vector_id, entries in vectors.items()
        for entry in dict(entries).items()
    ]
    items = [
        (vector_id, *entry, norms[vector_id])
        for vector_id, entries in vectors.items()
        for entry in entries
    ]
    queries = spark.createDataFrame(
        queries, "query_id long, feature long, weight double, query_norm double"
    ).cache()
    items = spark.createDataFrame(
        items, "item_id long, feature long, value double, item_norm double"
    ).cache()
    if not norm_fn:
        queries = queries.drop("query_norm")
        items = items.drop("item_norm")
    return Pairing(queries, items, ["query_id"], crowd)


def all_scores(vectors, score_fn, measure):
    scores = defaultdict(dict)
    for query_id, query in vectors.items():
        weights = dict(query)
        for item_id, item in vectors.items():
            pairs = [
                (weights[feature], value)
                for feature, value in item
                if feature in weights
            ]
            if item_id != query_id and len(pairs) >= measure.min_shared:
                scores[query_id][item_id] = round(
                    score_fn(pairs, query, item), measure.decimals
                )
    return scores


SIGNED = [-9.0, -1.0, 0.0, 0.1, 0.7, 3.0, 3.0, 8.0]
CASES = {
    "overlap with repeats": (OVERLAP, overlap, None, SIGNED, True),
    "overlap of negatives": (OVERLAP, overlap, None, [-1.0, -2.0, -5.0], True),
    "overlap, all tied": (OVERLAP, overlap, None, [5.0], False),
    "dot product": (DOT_PRODUCT, dot, None, SIGNED, False),
    "cosine": (COSINE, cosine, length, SIGNED, False),
    "cosine of two or more": (
        replace(COSINE, min_shared=2),
        cosine,
        length,
        SIGNED,
        False,
    ),
    "jaccard": (JACCARD, jaccard, size, [1.0], False),
}


def assert_top_k_matches(spark, case):
    measure, score_fn, norm_fn, values, repeats = CASES[case]
    vectors = random_vectors(case, values, repeats)
    pairing = build_pairing(spark, vectors, norm_fn, crowd=12)
    assert pairing.has_crowds
    expected = [
        (query_id, rank, item_id)
        for query_id, scores in all_scores(vectors, score_fn, measure).items()
        for rank, item_id in enumerate(
            sorted(scores, key=lambda item: (-scores[item], item))[:K], 1
        )
    ]
    actual = find_top_matches(pairing, measure, K, exclude_self("query_id"))
    assert sorted_rows(actual, "query_id", "rank", "item_id") == sorted(expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", CASES)
def test_top_k_matches_brute_force(spark, case):
    assert_top_k_matches(spark, case)


class TestWithoutBroadcasts:
    @pytest.fixture(autouse=True)
    def nothing_is_small(self, monkeypatch):
        monkeypatch.setattr("tunekin.sources.checkpoints.BROADCAST_BYTES", 0)

    @pytest.mark.side_by_side
    @pytest.mark.parametrize("case", CASES)
    def test_top_k_matches_brute_force(self, spark, case):
        assert_top_k_matches(spark, case)


class TestInBlocksAndWaves:
    @pytest.fixture(autouse=True)
    def small_blocks(self, monkeypatch):
        monkeypatch.setattr(skew, "TASK_ROWS", 200)
        monkeypatch.setattr(skew, "MAX_PARTITIONS", 2)
        monkeypatch.setattr(shortlists, "OWN_BITS", 4)
        monkeypatch.setattr(shortlists, "WAVE_BLOCKS", 6)
        monkeypatch.setattr(shortlists, "_WAVE_PAIRS_PER_ENTRY", 1)

    @pytest.mark.side_by_side
    @pytest.mark.parametrize("case", CASES)
    def test_top_k_matches_brute_force(self, spark, case):
        assert_top_k_matches(spark, case)

    @pytest.mark.side_by_side
    @pytest.mark.parametrize(
        "values", [SIGNED, [3.0, 8.0, None]], ids=["complete", "with nulls"]
    )
    def test_blockwise_approximate_search_matches_rowwise(self, spark, values):
        pairing = build_pairing(
            spark, random_vectors(3, values, repeats=True), None, crowd=12
        )
        blockwise_result, rowwise_result = (
            sorted_rows(
                find_top_matches(
                    pairing, measure, K, exclude_self("query_id"), exact=False
                ).drop("score")
            )
            for measure in (OVERLAP, replace(OVERLAP, array_term=None))
        )
        assert blockwise_result == rowwise_result


@pytest.mark.side_by_side
def test_approximate_search_returns_full_lists_with_exact_scores(spark):
    vectors = random_vectors(0, SIGNED, repeats=True)
    scores = all_scores(vectors, overlap, OVERLAP)
    pairing = build_pairing(spark, vectors, None, crowd=12)
    actual = find_top_matches(
        pairing, OVERLAP, K, exclude_self("query_id"), exact=False
    ).collect()
    assert len(actual) == sum(
        min(K, len(item_scores)) for item_scores in scores.values()
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id][row.item_id], abs=1e-6)
        for row in actual
    )


@pytest.mark.side_by_side
def test_count_partners_matches_brute_force(spark):
    vectors = random_vectors(1, SIGNED, repeats=True)
    scores = all_scores(vectors, overlap, OVERLAP)
    expected = sorted((vector_id, len(scores[vector_id]) + 1) for vector_id in vectors)
    assert (
        sorted_rows(count_partners(build_pairing(spark, vectors, None, 12))) == expected
    )


@pytest.mark.side_by_side
def test_item_index_is_reused_across_query_batches(spark):
    full_pairing = build_pairing(
        spark, random_vectors(2, SIGNED, repeats=True), None, crowd=12
    )
    index = ItemIndex(full_pairing.items.entries, crowd=12)
    actual = []
    cache_snapshots = []
    for batch in (0, 1):
        with temporary_checkpoints():
            pairing = Pairing(
                full_pairing.queries.filter(f"pmod(query_id, 2) = {batch}"),
                index,
                ["query_id"],
            )
            actual += sorted_rows(
                find_top_matches(pairing, OVERLAP, K, exclude_self("query_id")),
                "query_id",
                "rank",
                "item_id",
            )
        cache_snapshots.append(list(index._built))
    expected = find_top_matches(full_pairing, OVERLAP, K, exclude_self("query_id"))
    assert sorted(actual) == sorted_rows(expected, "query_id", "rank", "item_id")
    assert cache_snapshots[0] == cache_snapshots[1]


def test_count_partners_avoids_join_explosion_with_many_hot_features(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    join_row_counts = []

    def counting_join(*args, **kwargs):
        joined_df = lookup_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(skew, "lookup_join", counting_join)
    monkeypatch.delattr(skew, "join_in_blocks")
    # Use sparse ids and more items than fit in a single bitmap.
    has_feature = rng.random((40_000, 300)) < 0.02
    item_indices, features = np.nonzero(has_feature)
    items = spark.createDataFrame(
        pa.table(
            {
                "item_id": item_indices << 40,
                "feature": features,
                "value": features * 0.0,
            }
        )
    )
    queries = items.filter(f"item_id < {200 << 40}").toDF(
        "query_id", "feature", "weight"
    )
    actual = sorted_rows(
        count_partners(Pairing(queries, items, ["query_id"], crowd=100))
    )

    shared_counts = has_feature[:200].astype(np.float32) @ has_feature.T
    assert actual == [
        (query << 40, count)
        for query, count in enumerate(np.count_nonzero(shared_counts, axis=1))
        if count
    ]
    assert max(join_row_counts) <= len(item_indices) < shared_counts.sum() / 3


@pytest.mark.parametrize(
    "entry",
    [("1", "pmod(xxhash64(id), 5) + 1D"), ("posexplode(array(0.1D, 60D, 0.7D, 35D))",)],
    ids=["one feature that everyone has", "copies of one vector"],
)
def test_search_avoids_join_explosion_on_hot_features(spark, monkeypatch, entry):
    num_users, join_row_counts = 20_000, []

    def counting_join(*args):
        joined_df = join_in_blocks(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(search, "join_in_blocks", counting_join)
    entries = spark.range(num_users).selectExpr("id", *entry)
    queries = entries.toDF("query_id", "feature", "weight")
    items = entries.toDF("item_id", "feature", "value")
    actual = find_top_matches(
        Pairing(queries, items, ["query_id"]), OVERLAP, K, exclude_self("query_id")
    )
    assert actual.count() == K * num_users
    assert sum(join_row_counts) < 100 * num_users
