"""Approximate inner-product search with a permutation index (Chavez et al., 2008; Amato and Savino, 2008).

Each vector is represented by its nearest pivots in order, and added to the posting list of each. Nearby vectors have
similar pivot permutations, so a query ranks the vectors in its pivots' posting lists by Spearman's footrule distance,
and computes exact inner products in that order for as long as it keeps finding high-scoring candidates.

Near-duplicates have almost identical permutations, so the footrule cannot rank them. However many there are, each is
scored unless a bound rules it out of the top k, and they do not count towards the shortlist size.

The index is sharded by a hash of the id, and each shard has its own posting lists. A frequent pivot or vector is
therefore spread evenly across shards, which avoids skew. Queries are run against the shards in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.arrays import (
    lengths_to_offsets,
    span_indices,
    stable_argsort,
    to_lists,
)
from tunekin.llm.workers import batch_udf, ship_library
from tunekin.operators.skew import top_k
from tunekin.sources.checkpoints import SizedFrame, save

SHARD_ROWS = 65_536
BLOCK_QUERIES = 32_768
MAX_PARTITIONS = 100_000
_BATCH_ROWS = 256
# Permutations capture only direction, so vectors are shortlisted in bands whose norms are within about this ratio.
_NORM_BAND = 1.25
# Vectors with at least this cosine similarity are near-duplicates.
_NEAR_DUPLICATE_COSINE = 0.9
# A shortlist doubles in size while its second half contains more than this fraction of its top candidates.
_TAIL_FRACTION = 0.15
# That fraction is measured on the top k candidates, but on at least this many, since a smaller sample is too noisy.
_MIN_TOP_CANDIDATES = 20

# Row indices within a shard, and their inner products with one query.
ScoredRows = tuple[np.ndarray, np.ndarray]
Shortlists = Iterator[ScoredRows]


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length `pivots`, and the `entries` (`vec_id`, `embedding`, `permutation`) of all indexed vectors."""

    pivots: np.ndarray
    entries: SizedFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        query_pivots: int = 128,
        rerank_fraction: float = 0.1,
        min_rerank: int = 200,
    ) -> DataFrame:
        """Return (`query_id`, `rank`, `vec_id`, `score`) for each query's approximate top `k` by inner product.

        A query reads the posting lists of its `query_pivots` nearest pivots. It first reranks `rerank_fraction` of each
        shard, and at least `min_rerank` vectors, then expands the shortlist, up to the whole shard, while high scores
        still appear in its tail. Scores are exact, in double precision; ties go to the smaller id, and the entry with
        the query's own id is excluded. `queries` has the same columns and validation rules as the indexed table.
        """
        query_df = _with_permutations(
            _valid_vectors(queries).frame, self.pivots, query_pivots
        )
        return self._visit(
            query_df,
            k,
            partial(
                _search_by_footrule,
                len(self.pivots),
                rerank_fraction,
                max(min_rerank, k + 1),
                k,
            ),
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k` for each query by brute force, in the same format as `search`."""
        return self._visit(_valid_vectors(queries).frame, k, _search_exhaustive)

    def recall(self, queries: DataFrame, found: DataFrame, k: int) -> float:
        """Return the fraction of the true `k` nearest neighbours of `queries` in `found`, or 1 if there are none."""
        hits_df = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
        ground_truth_df = self.exact_search(queries, k).join(
            hits_df, ["query_id", "vec_id"], "left"
        )
        return ground_truth_df.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
        ).first()[0]

    def _visit(
        self,
        queries: DataFrame,
        k: int,
        search_fn: Callable[[pa.Table, pa.Table], Shortlists],
    ) -> DataFrame:
        """Run `search_fn` on every (shard, query block) pair and merge the candidates into the top `k` per query."""
        ship_library(queries.sparkSession)
        saved_queries = save(queries)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(math.ceil(self.entries.rows / SHARD_ROWS), 1)
        num_blocks = max(
            math.ceil(saved_queries.rows / BLOCK_QUERIES),
            math.ceil(parallelism / num_shards),
        )
        grid = {"shard": num_shards, "block": num_blocks}

        def distribute(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            hashed_df = rows.withColumn(
                hash_col,
                F.pmod(F.xxhash64("vec_id"), F.lit(grid[hash_col])).cast("int"),
            )
            replicated_df = hashed_df.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(grid[replica_col] - 1))),
            )
            return replicated_df.repartition(
                min(4 * num_shards * num_blocks, MAX_PARTITIONS), *grid
            ).groupBy(*grid)

        def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _rerank(shard.sort_by("vec_id"), block, k, search_fn)

        cogrouped = distribute(self.entries.frame, "shard", "block").cogroup(
            distribute(saved_queries.frame, "block", "shard")
        )
        scored_df = cogrouped.applyInArrow(
            rerank, "query_id long, vec_id long, score double"
        )
        top_k_df = top_k(
            scored_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def build_index(
    vectors: DataFrame, pivots: int = 4096, index_pivots: int = 32
) -> PermutationIndex:
    """Index every (`vec_id`, `embedding`) under its `index_pivots` nearest pivots. Other columns are ignored.

    The pivots are a hash-based sample of at most `pivots` distinct vectors, normalised and with near-duplicates removed.
    A row is dropped if its id or vector is null, or if the vector is zero or has a null or non-finite component.
    Shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the vector that sorts last.
    """
    valid = _valid_vectors(vectors)
    distinct_df = valid.frame.select("embedding").distinct()
    sample = (
        distinct_df.orderBy(F.xxhash64("embedding"), "embedding")
        .limit(pivots)
        .toArrow()["embedding"]
    )
    directions = _drop_near_duplicates(
        _unit_vectors(_to_matrix(sample, valid.metrics["dimensions"] or 1))
    )
    return PermutationIndex(
        directions, save(_with_permutations(valid.frame, directions, index_pivots))
    )


def _valid_vectors(vectors: DataFrame) -> SizedFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    df = df.filter(
        F.forall("embedding", is_finite)
        & F.exists("embedding", lambda component: component != 0)
    )
    deduplicated_df = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return save(deduplicated_df, dimensions=F.max(F.size("embedding")))


def _drop_near_duplicates(directions: np.ndarray) -> np.ndarray:
    """Drop near-duplicates of earlier directions. A large cluster would otherwise fill entire permutations."""
    is_unique = np.ones(len(directions), bool)
    for start in range(0, len(directions), _BATCH_ROWS):
        stop = start + _BATCH_ROWS
        is_similar = (
            directions[start:stop] @ directions[:stop].T >= _NEAR_DUPLICATE_COSINE
        )
        is_unique[start:stop] = ~np.tril(is_similar, start - 1).any(axis=1)
    return directions[is_unique]


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, length: int
) -> DataFrame:
    permutation_udf = batch_udf(
        vectors.sparkSession,
        partial(_permutations, pivots, min(length, len(pivots))),
        "array<int>",
    )
    return vectors.withColumn("permutation", permutation_udf("embedding"))


def _permutations(
    pivots: np.ndarray, length: int, embeddings: pa.Array
) -> pa.ListArray:
    """Return the indices of the `length` nearest pivots of each vector, nearest first."""
    directions = _unit_vectors(_to_matrix(embeddings, pivots.shape[1]))
    permutations = np.zeros((len(directions), length), np.int32)
    for start in range(0, len(directions) if length else 0, _BATCH_ROWS):
        distances = directions[start : start + _BATCH_ROWS] @ -pivots.T
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        permutations[start : start + _BATCH_ROWS] = np.take_along_axis(
            nearest, order, axis=1
        )
    return to_lists(permutations.ravel(), np.arange(len(directions) + 1) * length)


class _NearDuplicates:
    """The `rows` of a shard that share their nearest pivot with other rows and are close to that group's centroid."""

    def __init__(self, vectors: np.ndarray, nearest_pivots: np.ndarray):
        directions = _unit_vectors(vectors)
        sizes = np.bincount(nearest_pivots)
        sums = np.zeros((len(sizes), vectors.shape[1]))
        np.add.at(sums, nearest_pivots, directions)
        centroids = _unit_vectors(sums)
        is_similar = (
            np.einsum("ij,ij->i", directions, centroids[nearest_pivots])
            >= _NEAR_DUPLICATE_COSINE
        )
        self.rows = np.flatnonzero(is_similar & (sizes[nearest_pivots] > 1))

        used_pivots, self._groups = np.unique(
            nearest_pivots[self.rows], return_inverse=True
        )
        self._centres = centroids[used_pivots].astype(float)
        duplicates = vectors[self.rows]
        row_centroids = self._centres[self._groups]
        self._along = np.einsum("ij,ij->i", duplicates, row_centroids)
        # The second term keeps the bounds valid under floating-point rounding.
        self._across = (
            _norms(duplicates - self._along[:, None] * row_centroids)
            + 1e-9 * self._along
        )

    def contenders(
        self, query: np.ndarray, other_scores: np.ndarray, places: int
    ) -> np.ndarray:
        """Return all rows that could rank in the top `places`, compared with each other and with `other_scores`.

        Projecting a row onto its centroid estimates its score. The error is at most residual norm times query norm.
        """
        estimates = self._along * (self._centres @ query)[self._groups]
        errors = self._across * _norms(query)
        threshold = _nth_largest(
            np.concatenate([other_scores, estimates - errors]), places
        )
        return self.rows[estimates + errors >= threshold]


def _search_by_footrule(
    pivots: int, share: float, least: int, k: int, shard: pa.Table, block: pa.Table
) -> Shortlists:
    """Yield each query's candidates: a shortlist per norm band, plus the near-duplicates that could reach the top `k`."""
    shard_perms, query_perms = (
        pc.list_flatten(table["permutation"]).to_numpy().reshape(len(table), -1)
        for table in (shard, block)
    )
    pivot_order = stable_argsort(shard_perms.ravel())
    posting_rows, posting_ranks = np.divmod(pivot_order, shard_perms.shape[1])
    list_sizes = np.bincount(shard_perms.ravel(), minlength=pivots)
    list_offsets = lengths_to_offsets(list_sizes)

    vectors = _to_matrix(shard["embedding"])
    duplicates = _NearDuplicates(vectors, shard_perms[:, 0])
    band_ids = np.round(np.log(_norms(vectors)) / math.log(_NORM_BAND))
    full_bands = (
        np.flatnonzero(band_ids == band_id) for band_id in np.unique(band_ids)
    )
    bands = [
        (np.setdiff1d(band, duplicates.rows), max(math.ceil(share * len(band)), least))
        for band in full_bands
    ]
    # A pivot missing from the query's permutation is ranked just past the end.
    missing_rank = max(query_perms.shape[1], shard_perms.shape[1])
    for query, permutation in zip(
        _to_matrix(block["embedding"], vectors.shape[1]), query_perms
    ):
        postings = span_indices(list_offsets[permutation], list_sizes[permutation])
        ranks = posting_ranks[postings]
        query_ranks = np.repeat(np.arange(len(permutation)), list_sizes[permutation])
        gains = np.bincount(
            posting_rows[postings],
            missing_rank - ranks - np.abs(query_ranks - ranks),
            len(shard),
        )
        score = partial(_score_rows, vectors, query)
        rows, scores = _concat_scored_rows(
            [_shortlist(band, gains[band], count, k, score) for band, count in bands]
        )
        # Use k + 1 because one result may be the query's own entry.
        yield _concat_scored_rows(
            [(rows, scores), score(duplicates.contenders(query, scores, k + 1))]
        )


def _shortlist(
    band: np.ndarray,
    gains: np.ndarray,
    count: int,
    k: int,
    score: Callable[..., ScoredRows],
) -> ScoredRows:
    """Score the `count` rows of `band` with the largest `gains`, doubling the shortlist while its tail scores well.

    A row's gain is its reduction in footrule distance. Rows tied at the cutoff are all included.
    """
    batches = []
    selected_gains = gains[:0]
    prev_cutoff = math.inf
    while True:
        cutoff = _nth_largest(gains, count)
        new_indices = np.flatnonzero((gains >= cutoff) & (gains < prev_cutoff))
        batches.append(score(band[new_indices]))
        rows, scores = _concat_scored_rows(batches)
        if len(rows) == len(band):
            return rows, scores
        selected_gains = np.concatenate([selected_gains, gains[new_indices]])
        top_row_gains = selected_gains[
            scores >= _nth_largest(scores, max(k, _MIN_TOP_CANDIDATES))
        ]
        if (
            np.mean(top_row_gains <= _nth_largest(selected_gains, len(rows) // 2 + 1))
            <= _TAIL_FRACTION
        ):
            return rows, scores
        count, prev_cutoff = 2 * len(rows), cutoff


def _search_exhaustive(shard: pa.Table, block: pa.Table) -> Shortlists:
    vectors = _to_matrix(shard["embedding"])
    return (
        _score_rows(vectors, query, np.arange(len(shard)))
        for query in _to_matrix(block["embedding"], vectors.shape[1])
    )


def _score_rows(vectors: np.ndarray, query: np.ndarray, rows: np.ndarray) -> ScoredRows:
    # Unlike a matrix product, einsum gives duplicate vectors identical scores regardless of row position.
    return rows, np.einsum("ij,j->i", vectors[rows], query)


def _concat_scored_rows(batches: list[ScoredRows]) -> ScoredRows:
    return tuple(map(np.concatenate, zip(*batches)))


def _nth_largest(values: np.ndarray, n: int) -> float:
    """Return the `n`-th largest value, or negative infinity if there are fewer than `n` values."""
    return np.partition(values, -n)[-n] if len(values) >= n else -math.inf


def _rerank(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    search_fn: Callable[[pa.Table, pa.Table], Shortlists],
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_index, (rows, scores) in enumerate(
        search_fn(shard, block) if len(shard) and len(block) else ()
    ):
        is_not_self = ids[rows] != query_ids[query_index]
        rows = rows[is_not_self]
        scores = scores[is_not_self]
        candidates = np.flatnonzero(scores >= _nth_largest(scores, k))
        best = candidates[np.lexsort((rows[candidates], -scores[candidates]))[:k]]
        results.append(
            (np.full(len(best), query_ids[query_index]), ids[rows[best]], scores[best])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to `width` (by default, the longest list's length)."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=-1, initial=0)


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(vectors, axis=1, initial=0, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
