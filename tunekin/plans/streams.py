"""Streaming jobs that process all available input, then stop. Reruns with the same `output` process only new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunekin.functions.parsing import TRACK_FIELDS
from tunekin.sources.checkpoints import resolve_output_folder
from tunekin.sources.inputs import read_inputs, stream_input
from tunekin.sources.stored import read_table
from tunekin.streaming import listeners, loading, requests, tracks
from tunekin.streaming.batches import run_available_now


def stream_load_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load track-rating lines as they arrive, quarantining malformed lines instead of failing."""
    folder = resolve_output_folder(spark, output, "line-stream")
    run_available_now(
        loading.load_lines(
            stream_input(spark, data_dir, "track_rating_lines"), TRACK_FIELDS, folder
        )
    )
    return read_table(spark, f"{folder}/ratings")


def stream_target_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the target users' track profiles as ratings and retractions arrive."""
    folder = resolve_output_folder(spark, output, "profile-stream")
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    run_available_now(
        listeners.maintain_profiles(
            stream_input(spark, data_dir, "rating_feed"), ratings, targets, folder
        )
    )
    return read_table(spark, f"{folder}/profiles")


def stream_top_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each target user's nearest neighbours as other users' ratings arrive."""
    folder = resolve_output_folder(spark, output, "neighbour-stream")
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    run_available_now(
        listeners.maintain_neighbours(
            stream_input(spark, data_dir, "rating_feed"), ratings, targets, folder
        )
    )
    return read_table(spark, f"{folder}/neighbours")


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each user's events into sessions that end after more than 30 minutes of inactivity."""
    folder = resolve_output_folder(spark, output, "session-stream")
    run_available_now(
        listeners.maintain_sessions(
            stream_input(spark, data_dir, "rating_feed"), folder
        )
    )
    return read_table(spark, f"{folder}/sessions")


def stream_track_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain rater counts and mean ratings per track, retracting ratings that are replaced or deleted."""
    folder = resolve_output_folder(spark, output, "score-stream")
    run_available_now(
        tracks.maintain_track_scores(
            stream_input(spark, data_dir, "rating_feed"), folder
        )
    )
    return read_table(spark, f"{folder}/scores")


def stream_trending_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank tracks by distinct raters over 24-hour windows that slide every six hours."""
    folder = resolve_output_folder(spark, output, "trend-stream")
    run_available_now(
        tracks.maintain_trending_charts(
            stream_input(spark, data_dir, "rating_feed"), folder
        )
    )
    return read_table(spark, f"{folder}/charts")


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each recommendation request using the stored ratings."""
    folder = resolve_output_folder(spark, output, "answer-stream")
    ratings, artist_ratings = read_inputs(
        spark, data_dir, "track_ratings", "artist_ratings"
    )
    run_available_now(
        requests.answer_requests(
            stream_input(spark, data_dir, "list_requests"),
            ratings,
            artist_ratings,
            folder,
        )
    )
    return read_table(spark, f"{folder}/answers")


def stream_recommendation_uptake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how often users rate a recommended track within an hour of their request."""
    folder = resolve_output_folder(spark, output, "uptake-stream")
    ratings, artist_ratings = read_inputs(
        spark, data_dir, "track_ratings", "artist_ratings"
    )
    request_stream, rating_stream = (
        stream_input(spark, data_dir, name) for name in ("list_requests", "rating_feed")
    )
    run_available_now(
        requests.maintain_uptake(
            request_stream, rating_stream, ratings, artist_ratings, folder
        )
    )
    return read_table(spark, f"{folder}/uptake")
