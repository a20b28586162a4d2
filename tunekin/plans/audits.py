"""Jobs that audit recommendations: explanations, coverage, diversity, artist exposure and neighbour influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekin.operators import audits
from tunekin.operators.profiles import track_profile
from tunekin.operators.recommend import LIST_COLUMNS, Recommender
from tunekin.sources.inputs import read_ratings_and_targets


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with its source neighbour and artist, and the number of neighbours who rated it."""
    recommender, profile = _load_recommender(spark, data_dir)
    explained = audits.add_explanations(
        recommender.lists(), recommender.ratings, recommender.neighbours.frame, profile
    )
    return explained.select(
        *LIST_COLUMNS,
        "neighbour_id",
        "neighbour_rank",
        "artist_id",
        "affinity",
        "supporters",
        "already_rated",
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the catalogue that is recommended and the Gini coefficient of track exposure."""
    recommender, _ = _load_recommender(spark, data_dir)
    return audits.catalogue_coverage(recommender.lists(), recommender.ratings)


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversity and novelty of each target's recommendations."""
    recommender, profile = _load_recommender(spark, data_dir)
    return audits.compute_list_diversity(
        recommender.lists(), recommender.ratings, profile
    )


def artist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each artist's share of the recommendations with their share of the ratings."""
    recommender, _ = _load_recommender(spark, data_dir)
    return audits.compute_artist_exposure(recommender.lists(), recommender.ratings)


def neighbour_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each neighbour contributes to the targets' recommendations."""
    recommender, _ = _load_recommender(spark, data_dir)
    return audits.compute_neighbour_influence(
        recommender.lists(), recommender.ratings, recommender.neighbours.frame
    )


def _load_recommender(
    spark: SparkSession, data_dir: str
) -> tuple[Recommender, DataFrame]:
    ratings, artist_ratings, targets = read_ratings_and_targets(spark, data_dir)
    profile = track_profile(ratings, targets)
    return Recommender.of(ratings, artist_ratings, profile), profile
