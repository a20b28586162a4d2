"""Evaluate recommendations against held-out tracks and later ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.operators.candidates import LIST_LENGTH, count_cells_within
from tunekin.operators.feed import given_ratings
from tunekin.operators.holdout import flag_members
from tunekin.operators.neighbours import (
    NEIGHBOURS,
    get_co_ratings,
    get_neighbour_ratings,
    select_top_neighbours,
    compute_user_similarity,
)
from tunekin.operators.profiles import (
    rated_pairs,
    select_target_rows,
    count_track_raters,
)
from tunekin.operators.skew import with_row_index

CUTOFFS = (5, 10, 20, 50)
PROFILE_SIZE_BOUNDS = (0, 1, 5, 20)
_LIST_ENTRY_KEY = ["target_id", "track_id"]


def compute_ranking_metrics(
    recs: DataFrame, holdout: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean precision, mean recall, MRR and NDCG at each `cutoff`.

    Metrics are averaged over all `targets` with a held-out track, so an empty list counts as a miss.
    """
    cutoff = F.col("cutoff")
    holdout_ranks = holdout.join(recs, _LIST_ENTRY_KEY, "left").withColumn(
        "cutoff", F.explode(F.lit(list(cutoffs)))
    )
    hit_rank = F.when(F.col("rec_rank") <= cutoff, F.col("rec_rank"))
    per_target = holdout_ranks.groupBy("target_id", "cutoff").agg(
        F.count("*").alias("held_out"),
        F.count(hit_rank).alias("hits"),
        F.coalesce(1 / F.min(hit_rank), F.lit(0.0)).alias("reciprocal_rank"),
        F.coalesce(F.sum(1 / F.log2(hit_rank + 1)), F.lit(0.0)).alias("gain"),
    )
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, max(cutoffs) + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least(cutoff, F.col("held_out")).cast("int")
    )
    metrics = per_target.groupBy("cutoff").agg(
        F.count("*").alias("targets"),
        F.avg(F.col("hits") / cutoff).alias("mean_precision"),
        F.avg(F.col("hits") / F.col("held_out")).alias("mean_recall"),
        F.avg("reciprocal_rank").alias("mrr"),
        F.avg(F.col("gain") / ideal_dcg).alias("ndcg"),
    )
    return (
        _build_parameter_grid(recs.sparkSession, cutoff=cutoffs)
        .join(metrics, "cutoff", "left")
        .fillna(0, ["targets"])
    )


def sweep_settings(
    labelled_recs: DataFrame, k_values: Sequence[int], n_values: Sequence[int]
) -> DataFrame:
    """Compute totals for each neighbour count `k` and list length `n` from one run with the largest of each.

    A smaller `k` uses fewer diagonals of the same grid, so each setting's list is a prefix of that run's list.
    """
    entries = labelled_recs.withColumn("k", F.explode(F.lit(list(k_values)))).filter(
        F.col("visit") <= count_cells_within(F.col("k"))
    )
    entries = entries.withColumn("n", F.explode(F.lit(list(n_values)))).filter(
        "rec_rank <= n"
    )
    totals = entries.groupBy("k", "n").agg(
        F.count("*").alias("recommended"),
        F.count_if("is_hit").alias("hits"),
        F.count_if(F.col("rec_rank") == F.col("n")).alias("full_lists"),
    )
    return (
        _build_parameter_grid(labelled_recs.sparkSession, k=k_values, n=n_values)
        .join(totals, ["k", "n"], "left")
        .fillna(0)
    )


def hits_by_cell(labelled_recs: DataFrame) -> DataFrame:
    """Compute the recommendation count (`supplied`), `hits` and `hit_rate` for each candidate grid cell."""
    cells = labelled_recs.groupBy("neighbour_rank", "track_rank")
    counts = cells.agg(
        F.count("*").alias("supplied"), F.count_if("is_hit").alias("hits")
    )
    return counts.withColumn("hit_rate", F.col("hits") / F.col("supplied"))


def with_holdout_similarity(
    ratings: DataFrame, neighbours: DataFrame, holdout: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Add each neighbour's `holdout_similarity` and `holdout_rank`, null if they share no held-out track."""
    reranked = select_top_neighbours(
        compute_user_similarity(get_co_ratings(ratings, holdout, neighbours)), k
    )
    reranked = reranked.withColumnsRenamed(
        {"neighbour_rank": "holdout_rank", "similarity": "holdout_similarity"}
    )
    return neighbours.join(reranked, ["target_id", "neighbour_id"], "left").drop(
        "n_neighbours"
    )


def count_later_hits(
    recs: DataFrame, profile: DataFrame, feed: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count each target's newly rated tracks and the hits among them, with the best hit rank and first hit time."""
    later_ratings = (
        select_target_rows(given_ratings(feed), targets)
        .groupBy(*_LIST_ENTRY_KEY)
        .agg(F.min("rated_at").alias("rated_at"))
    )
    counts = (
        later_ratings.join(profile, _LIST_ENTRY_KEY, "left_anti")
        .join(recs, _LIST_ENTRY_KEY, "left")
        .groupBy("target_id")
        .agg(
            F.count("*").alias("later_tracks"),
            F.count("rec_rank").alias("hits"),
            F.min("rec_rank").alias("best_rank"),
            F.min(F.when(F.col("rec_rank").isNotNull(), F.col("rated_at"))).alias(
                "first_hit_at"
            ),
        )
    )
    return targets.join(counts, "target_id", "left").fillna(0, ["later_tracks", "hits"])


def compare_hits_with_popularity(
    recs: DataFrame,
    train: DataFrame,
    profile: DataFrame,
    holdout: DataFrame,
    targets: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compare recommendation hits with a baseline of the `n` most popular training tracks, by profile size bucket."""
    popular_tracks = F.broadcast(
        count_track_raters(train).orderBy(F.desc("raters"), "track_id").limit(n)
    )
    flagged_holdout = flag_members(
        flag_members(holdout, recs, _LIST_ENTRY_KEY, "listed"),
        popular_tracks,
        ["track_id"],
        "popular",
    )
    hit_counts = flagged_holdout.groupBy("target_id").agg(
        F.count("*").alias("held_out"),
        F.count_if("listed").alias("hits"),
        F.count_if("popular").alias("popular_hits"),
    )
    profile_sizes = profile.groupBy("target_id").agg(F.count("*").alias("size"))
    per_target = (
        targets.join(profile_sizes, "target_id", "left")
        .join(hit_counts, "target_id", "left")
        .fillna(0)
    )
    lower_bound = F.array_max(
        F.filter(F.lit(list(PROFILE_SIZE_BOUNDS)), lambda bound: bound <= F.col("size"))
    )
    totals = [F.sum(name).alias(name) for name in ("held_out", "hits", "popular_hits")]
    return per_target.groupBy(lower_bound.alias("min_profile")).agg(
        F.count("*").alias("targets"), *totals
    )


def predict_ratings(
    ratings: DataFrame, neighbours: DataFrame, profile: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Predict each held-out rating as the similarity-weighted mean over the neighbours who rated it (`voters`).

    Returns both `actual` and `predicted`. Falls back to the target's mean profile rating when `voters` is zero.
    """
    predictions = (
        get_neighbour_ratings(ratings, neighbours.filter("similarity > 0"), holdout)
        .groupBy(*_LIST_ENTRY_KEY)
        .agg(
            F.count("*").alias("voters"),
            (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias(
                "voted"
            ),
        )
    )
    target_means = profile.groupBy("target_id").agg(
        F.avg("target_rating").alias("own_mean")
    )
    return (
        holdout.join(predictions, _LIST_ENTRY_KEY, "left")
        .join(target_means, "target_id", "left")
        .select(
            *_LIST_ENTRY_KEY,
            F.col("target_rating").alias("actual"),
            F.coalesce("voters", F.lit(0)).alias("voters"),
            F.coalesce("voted", "own_mean").alias("predicted"),
        )
    )


def sample_stratified_targets(
    ratings: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `one_in` users, rounded up, from each `stratum` of users with 2^s to 2^(s+1)-1 tracks.

    Users are ordered by a hash of their ID and `seed`, so the sample is deterministic.
    """
    users = (
        rated_pairs(ratings)
        .groupBy(F.col("user_id").alias("target_id"))
        .agg(F.count("*").alias("tracks"))
    )
    users = users.withColumn("stratum", F.length(F.bin("tracks")) - 1)
    ranked = with_row_index(
        users, ["stratum"], [F.xxhash64(F.lit(seed), "target_id"), "target_id"], "place"
    )
    sampled = ranked.filter(F.col("place") * one_in < F.col("group_total"))
    return sampled.selectExpr(
        "target_id", "tracks", "stratum", "group_total AS stratum_users"
    )


def _build_parameter_grid(
    spark: SparkSession, **param_values: Sequence[int]
) -> DataFrame:
    """Build the Cartesian product of the parameter values, so combinations without results still get a row."""
    grid = spark.range(1, numPartitions=1)
    for name, values in param_values.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")
