"""Maintain live track scores and trending charts from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunekin.operators.feed import PAIR, given_ratings, is_usable, standing_events
from tunekin.operators.skew import only_keys, top_k
from tunekin.operators.upkeep import filter_newer_events
from tunekin.sources.checkpoints import save
from tunekin.sources.stored import StoredTable
from tunekin.streaming.batches import for_each_batch

CHART_LENGTH = 50


def maintain_track_scores(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the `scores` table: each track's `raters` count, `withdrawn` rating count and `mean_rating`.

    Tracks affected by a batch are re-aggregated from their latest ratings, because subtracting replaced ratings
    from a running sum would accumulate rounding errors over the life of the stream. The `standing_ratings` table is
    the stream's only state.
    """
    spark = feed.sparkSession
    latest_ratings = StoredTable(
        spark, f"{output_dir}/standing_ratings", PAIR, bucket_by=["track_id"]
    )
    latest_ratings.create(
        "user_id bigint, track_id bigint, rated_at timestamp, event_id bigint, rating double"
    )
    scores = StoredTable(spark, f"{output_dir}/scores", ["track_id"])
    scores.create(
        "track_id bigint, raters bigint, withdrawn bigint, mean_rating double"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = save(standing_events(batch))
        latest_ratings.add(
            filter_newer_events(events, latest_ratings), batch_id=batch_id
        )
        track_ratings = only_keys(
            latest_ratings.read_near(events.frame),
            events.frame.select("track_id"),
            events.rows,
        )
        updated_scores = track_ratings.groupBy("track_id").agg(
            F.count("rating").alias("raters"),
            F.count_if(F.col("rating").isNull()).alias("withdrawn"),
            F.avg("rating").alias("mean_rating"),
        )
        scores.add(updated_scores, batch_id=batch_id)

    return for_each_batch(
        feed.filter(is_usable()).select(*PAIR, "rated_at", "event_id", "rating"),
        process_batch,
        output_dir,
    )


def maintain_trending_charts(
    feed: DataFrame,
    output_dir: str,
    n: int = CHART_LENGTH,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> DataStreamWriter:
    """Maintain the `charts` table: the top `n` tracks by distinct `raters` in each sliding window.

    Counts only increase, so a window's new chart can be computed from its previous chart and the updated counts.
    """
    charts = StoredTable(
        feed.sparkSession,
        f"{output_dir}/charts",
        ["window_start"],
        bucket_by=["window_start"],
    )
    charts.create(
        "window_start timestamp, chart_rank bigint, track_id bigint, raters bigint"
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        old = charts.read_near(updates).join(
            updates.select("window_start").distinct(), "window_start", "left_semi"
        )
        counts = (
            old.drop("chart_rank")
            .unionByName(updates)
            .groupBy("window_start", "track_id")
        )
        counts = counts.agg(F.max("raters").alias("raters"))
        top_tracks = top_k(
            counts, ["window_start"], [F.desc("raters"), "track_id"], n, "chart_rank"
        )
        charts.add(top_tracks.select(*old.columns), batch_id=batch_id)

    windowed = given_ratings(feed).select(
        F.window("rated_at", duration, slide).start.alias("window_start"), *PAIR
    )
    counts = (
        windowed.dropDuplicates()
        .groupBy("window_start", "track_id")
        .agg(F.count("*").alias("raters"))
    )
    return for_each_batch(counts, process_batch, output_dir, "update")
