"""Offline evaluation jobs. Most hold out some of each target's tracks and count how many are recommended."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.functions.numbers import round_half_up
from tunekin.operators import holdout, quality
from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.neighbours import (
    NEIGHBOURS,
    nearest_neighbours,
    normalised_neighbours,
)
from tunekin.operators.profiles import build_completed_artist_profiles, track_profile
from tunekin.operators.recommend import LIST_COLUMNS, Recommender
from tunekin.operators.skew import lookup_join
from tunekin.operators.statistics import find_suspicious_raters
from tunekin.sources.checkpoints import checkpoint, resolve_output_folder, save
from tunekin.sources.inputs import read_input, read_inputs, read_ratings_and_targets
from tunekin.sources.stored import publish

SWEPT_NEIGHBOURS = (5, 10, 20, 50, 100, 200)
SWEPT_LENGTHS = (10, 50, 100)


class HoldoutRun:
    """Recommender inputs, with each target's tracks split into a training `profile` and a holdout set (`hidden`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.ratings, self.artist_ratings, self.targets = read_ratings_and_targets(
            spark, data_dir
        )
        self.profile, self.hidden = holdout.split_profile(self.ratings, self.targets)

    def recommender(self, k: int = NEIGHBOURS) -> Recommender:
        return Recommender.of(self.ratings, self.artist_ratings, self.profile, k)

    def training_ratings(self) -> DataFrame:
        return holdout.training_ratings(self.ratings, self.hidden)

    def marked(self, recs: DataFrame) -> DataFrame:
        return holdout.mark_hits(recs, self.hidden)

    def hits(self, recs: DataFrame) -> DataFrame:
        return holdout.holdout_hits(recs, self.hidden, self.targets)


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `train/track_ratings` and `test` tables, and return all ratings with a `held_out` flag.

    To run a downstream job on the training ratings, prepend the `train` directory to its `data_dir`.
    """
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    output_dir = resolve_output_folder(spark, output, "split")
    test = publish(holdout.holdout_tracks(ratings, targets), f"{output_dir}/test")
    train = publish(
        holdout.training_ratings(ratings, test), f"{output_dir}/train/track_ratings"
    )
    held_out = ratings.join(
        test.withColumnRenamed("target_id", "user_id"),
        ["user_id", "track_id"],
        "left_semi",
    )
    return train.withColumn("held_out", F.lit(False)).unionByName(
        held_out.withColumn("held_out", F.lit(True))
    )


def recommend_with_holdout(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Write the `marked_lists` table: recommendations from half of each target's tracks, with holdout hits flagged."""
    run = HoldoutRun(spark, data_dir)
    labelled_recs = run.marked(run.recommender(k).lists(n).select(*LIST_COLUMNS))
    return publish(
        labelled_recs, f"{resolve_output_folder(spark, output, 'holdout')}/marked_lists"
    )


def holdout_hits(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Write the `quality` table: the number of held-out tracks in each target's recommendations."""
    run = HoldoutRun(spark, data_dir)
    return publish(
        run.hits(run.recommender(k).lists(n)),
        f"{resolve_output_folder(spark, output, 'hits')}/quality",
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    cutoffs: Sequence[int] = quality.CUTOFFS,
) -> DataFrame:
    """Compute precision, recall, MRR and NDCG on the holdout set at each cutoff."""
    run = HoldoutRun(spark, data_dir)
    return quality.compute_ranking_metrics(
        run.recommender(k).lists(max(cutoffs)), run.hidden, cutoffs
    )


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = SWEPT_NEIGHBOURS,
    ns: Sequence[int] = SWEPT_LENGTHS,
) -> DataFrame:
    """Count holdout hits for a grid of neighbour counts and list lengths, using a single recommender run."""
    run = HoldoutRun(spark, data_dir)
    return quality.sweep_settings(
        run.marked(run.recommender(max(ks)).lists(max(ns))), ks, ns
    )


def cross_validate_hits(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Count holdout hits per target and fold. All folds run together to share each scan of the ratings."""
    ratings, artist_ratings, targets = read_ratings_and_targets(spark, data_dir)
    profiles, held_out = holdout.split_profile_by_fold(ratings, targets, folds)
    recs = Recommender.of(ratings, artist_ratings, profiles, k).lists(n)
    return holdout.holdout_hits(
        recs, held_out, targets.withColumn("fold", F.explode(F.lit(list(range(folds)))))
    )


def backtest_on_later_ratings(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Backtest recommendations from the stored ratings against the new tracks that the targets rated in the feed."""
    ratings, artist_ratings, targets = read_ratings_and_targets(spark, data_dir)
    profile = checkpoint(track_profile(ratings, targets))
    recs = Recommender.of(ratings, artist_ratings, profile, k).lists(n)
    return quality.count_later_hits(
        recs, profile, read_input(spark, data_dir, "rating_feed"), targets
    )


def compare_with_popularity(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Compare holdout hits for personalised recommendations and a popularity baseline, grouped by profile size."""
    run = HoldoutRun(spark, data_dir)
    recs = run.recommender(k).lists(n)
    return quality.compare_hits_with_popularity(
        recs, run.training_ratings(), run.profile, run.hidden, run.targets, n
    )


def compare_similarity_measures(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Compare "overlap" (the default), "jaccard" and "cosine" by holdout hits and neighbours shared with "overlap"."""
    run = HoldoutRun(spark, data_dir)
    neighbours_by_measure = normalised_neighbours(run.ratings, run.profile, k)
    neighbours_by_measure["overlap"] = nearest_neighbours(run.ratings, run.profile, k)
    neighbours = save(_union_variants(neighbours_by_measure, "measure"))

    key_cols = ["target_id", "measure"]
    labelled_recs = run.marked(
        Recommender(run.ratings, run.artist_ratings, neighbours, key_cols).lists(n)
    )
    hits = labelled_recs.groupBy(*key_cols).agg(
        F.count("*").alias("recommended"), F.count_if("is_hit").alias("hits")
    )
    baseline = neighbours.frame.filter("measure = 'overlap'").select(
        "target_id", "neighbour_id"
    )
    shared_neighbours = neighbours.frame.join(baseline, baseline.columns, "left_semi")
    shared_neighbours = shared_neighbours.groupBy(*key_cols).agg(
        F.count("*").alias("kept_neighbours")
    )
    target_measures = run.targets.withColumn(
        "measure", F.explode(F.lit(list(neighbours_by_measure)))
    )
    return (
        target_measures.join(hits, key_cols, "left")
        .join(shared_neighbours, key_cols, "left")
        .fillna(0)
    )


def compare_artist_profiles(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Compare holdout hits for explicit artist ratings ("stated") and gaps imputed from training data ("completed")."""
    run = HoldoutRun(spark, data_dir)
    imputed = build_completed_artist_profiles(
        run.training_ratings(), run.artist_ratings
    )
    imputed = imputed.select(
        "user_id",
        "artist_id",
        round_half_up(F.col("affinity"), 6).alias("rating"),
        F.lit(0).alias("seq"),
    )
    baseline = run.recommender(k)
    variants = {
        "stated": baseline,
        "completed": replace(baseline, artist_ratings=imputed),
    }
    return _union_variants(
        {name: run.hits(variant.lists(n)) for name, variant in variants.items()},
        "artist_profile",
    )


def compare_screened_neighbours(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Compare holdout hits with suspicious raters allowed as neighbours ("anyone") and excluded ("screened")."""
    run = HoldoutRun(spark, data_dir)
    trusted = lookup_join(
        run.ratings,
        save(find_suspicious_raters(run.ratings)),
        ["user_id"],
        how="left_anti",
    )
    variants = {
        "anyone": run.recommender(k),
        "screened": Recommender.of(trusted, run.artist_ratings, run.profile, k),
    }
    return _union_variants(
        {name: run.hits(variant.lists(n)) for name, variant in variants.items()},
        "neighbour_pool",
    )


def hits_by_grid_cell(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, n: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit rates by source neighbour rank and track rank, to evaluate the candidate grid's traversal order."""
    run = HoldoutRun(spark, data_dir)
    return quality.hits_by_cell(run.marked(run.recommender(k).lists(n)))


def neighbour_stability(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Recompute neighbour similarity and rank on the held-out tracks, to check that matches are not due to chance."""
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    profile, held_out = holdout.split_profile(ratings, targets)
    return quality.with_holdout_similarity(
        ratings, checkpoint(nearest_neighbours(ratings, profile, k)), held_out, k
    )


def predict_ratings_from_neighbours(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Predict each target's held-out track ratings from their neighbours' ratings."""
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    profile, held_out = holdout.split_profile(ratings, targets)
    return quality.predict_ratings(
        ratings, checkpoint(nearest_neighbours(ratings, profile, k)), profile, held_out
    )


def sample_evaluation_users(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 20,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Draw a reproducible sample of users, stratified by rating activity, and write it as `target_users`."""
    sample = checkpoint(
        quality.sample_stratified_targets(
            read_input(spark, data_dir, "track_ratings"), one_in, seed
        )
    )
    publish(
        sample.select("target_id"),
        f"{resolve_output_folder(spark, output, 'sample')}/target_users",
    )
    return sample


def _union_variants(variants: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.withColumn(label_col, F.lit(name)) for name, df in variants.items()],
    )
