"""Batch jobs that process the rating event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekin.operators.feed import daily_health, rating_periods
from tunekin.operators.upkeep import CurrentRatings
from tunekin.sources.checkpoints import resolve_output_folder
from tunekin.sources.inputs import read_input, read_inputs


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into `current_ratings`. Invalid events are quarantined in `ignored_events`."""
    ratings, feed = read_inputs(spark, data_dir, "track_ratings", "rating_feed")
    return (
        CurrentRatings(spark, resolve_output_folder(spark, output, "current"))
        .start_from(ratings)
        .merge(feed)
        .read()
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's validity interval (SCD Type 2), for point-in-time reconstruction of profiles."""
    return rating_periods(read_input(spark, data_dir, "rating_feed"))


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for duplicate deliveries, invalid events, withdrawals and late arrivals."""
    return daily_health(read_input(spark, data_dir, "rating_feed"))
