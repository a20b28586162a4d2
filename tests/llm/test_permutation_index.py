"""Test the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from tunekin.llm import permutation_index
from tunekin.llm.jobs import nearest_embeddings
from tunekin.llm.permutation_index import build_index

pytestmark = pytest.mark.side_by_side


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 3000)


def vectors_frame(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS score", "2 AS shard", "3 AS permutation", "4 AS rank"
    )


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate the scores and ranking in `results`, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        neighbours = results[results.query_id == query_id].sort_values("rank")
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        np.testing.assert_allclose(
            neighbours.score, scores[neighbours.vec_id], rtol=1e-12
        )
        assert neighbours["rank"].tolist() == list(range(1, k + 1))
        assert neighbours.equals(
            neighbours.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        scores[query_id] = -np.inf
        hits += len(
            set(neighbours.vec_id) & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def spread_evenly(rng):
    vectors = rng.normal(size=(6000, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def of_unequal_norms(rng):
    return spread_evenly(rng) * rng.lognormal(0, 0.4, (6000, 1))


def a_third_are_copies(rng):
    vectors = spread_evenly(rng)
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize("make", [spread_evenly, of_unequal_norms, a_third_are_copies])
def test_high_recall_with_ten_percent_of_vectors_as_candidates(spark, make):
    vectors = make(np.random.default_rng(7)).astype(np.float32)
    vectors_df = vectors_frame(spark, enumerate(vectors))
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    results_df = index.search(queries_df, 10)
    recall = validate_and_compute_recall(
        results_df.toPandas(), vectors, range(0, 6000, 100), 10
    )
    assert index.entries.rows == 6000 and recall >= 0.95
    assert index.recall(queries_df, results_df, 10) == pytest.approx(recall)


def near_copies(rng, centre):
    return centre + rng.normal(0, 0.01, (2000, 48))


def scaled_copies(rng, centre):
    return centre * rng.uniform(0.9, 1.1, (2000, 1))


def loose_cluster(rng, centre):
    members = centre + rng.normal(0, 0.1, (2000, 48))
    return scaled_copies(rng, members / np.linalg.norm(members, axis=1, keepdims=True))


@pytest.mark.parametrize(
    ("make", "group_recall"),
    [(near_copies, 1), (scaled_copies, 1), (loose_cluster, 0.98)],
)
def test_high_recall_when_cluster_exceeds_candidate_limit(spark, make, group_recall):
    rng = np.random.default_rng(7)
    vectors = spread_evenly(rng).astype(np.float32)
    vectors[::3] = make(rng, vectors[0])
    vectors_df = vectors_frame(spark, enumerate(vectors))
    results = (
        build_index(vectors_df)
        .search(vectors_df.where("vec_id % 50 = 0"), 20)
        .toPandas()
    )
    assert (
        validate_and_compute_recall(results, vectors, range(0, 6000, 150), 20)
        >= group_recall
    )
    assert validate_and_compute_recall(results, vectors, range(0, 6000, 50), 20) >= 0.95


def test_high_recall_for_queries_near_duplicate_vectors(spark):
    vectors = a_third_are_copies(np.random.default_rng(7)).astype(np.float32)
    query_ids = np.flatnonzero(np.abs(vectors @ vectors[0] - 0.3) < 0.03).tolist()
    vectors_df = vectors_frame(spark, enumerate(vectors))
    results = (
        build_index(vectors_df)
        .search(vectors_df.where(vectors_df.vec_id.isin(query_ids)), 20)
        .toPandas()
    )
    assert validate_and_compute_recall(results, vectors, query_ids, 20) >= 0.95


def test_high_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    vectors = np.stack(embeddings.embedding).astype(np.float32)
    results = nearest_embeddings(spark, sample_dir).toPandas()
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(vectors), 20), 20)
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (9, [1.0, 0.0]),
        (8, [1.0, 5.0]),
        (8, [1.0, 5.0]),
        (7, [1.0]),
        (-1, [-2.0, 0.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = vectors_frame(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    results_df = build_index(vectors_df).search(
        vectors_df.where("vec_id IN (0, 2, 3, 4, 9)"), 20
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (9, 1, 7, 1.0),
        (9, 2, 8, 1.0),
        (9, 3, -1, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, rows):
    assert (
        build_index(vectors_frame(spark, rows))
        .search(vectors_frame(spark, [(0, [1.0, 2.0])]), 5)
        .count()
        == 0
    )
