"""Jobs that compute descriptive statistics for the stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekin.operators import statistics
from tunekin.sources.checkpoints import resolve_output_folder
from tunekin.sources.inputs import read_input, read_inputs
from tunekin.sources.stored import publish


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both rating tables before a run: size, sparsity, duplicates, skew and rating scale."""
    return statistics.summarise_rating_matrices(
        *read_inputs(spark, data_dir, "track_ratings", "artist_ratings")
    )


def top_tracks_per_artist(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each artist's top `n` tracks by Bayesian average rating, so a few high ratings cannot dominate."""
    return statistics.build_artist_charts(
        read_input(spark, data_dir, "track_ratings"), n
    )


def resolve_track_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each track to a single artist and write the result to the `catalogue` table."""
    catalogue = statistics.build_track_catalogue(
        read_input(spark, data_dir, "track_ratings")
    )
    return publish(
        catalogue, f"{resolve_output_folder(spark, output, 'catalogue')}/catalogue"
    )


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with bulk, repeated or constant ratings, which gain undue weight as neighbours."""
    return statistics.find_suspicious_raters(
        read_input(spark, data_dir, "track_ratings")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each artist's track ratings to identify polarising artists."""
    return statistics.estimate_rating_quantiles(
        read_input(spark, data_dir, "track_ratings")
    )


def approx_artist_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per artist, writing sketches to `audience_summaries` for merging with later loads."""
    sketches = statistics.build_audience_sketches(
        *read_inputs(spark, data_dir, "track_ratings", "artist_ratings")
    )
    stored_sketches = publish(
        sketches,
        f"{resolve_output_folder(spark, output, 'audience')}/audience_summaries",
    )
    return statistics.estimate_audiences(stored_sketches)


def approx_co_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of candidate neighbours per user to identify who can get a full recommendation list."""
    return statistics.estimate_co_raters(read_input(spark, data_dir, "track_ratings"))
