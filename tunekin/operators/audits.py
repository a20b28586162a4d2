"""Audit recommendation lists: explanations, coverage, diversity, artist exposure and neighbour influence.

`recs` is the output of `Recommender.lists`, where each row includes the grid cell that supplied the track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.holdout import flag_members
from tunekin.operators.neighbours import get_neighbour_ratings
from tunekin.operators.profiles import count_track_raters
from tunekin.operators.skew import (
    lookup_join,
    only_keys,
    repartition_for_fan_out,
    with_prefix_sum,
)
from tunekin.sources.checkpoints import save

_LIST_KEY = ["target_id", "track_id"]
# A task that counts distinct raters holds its rows in this many hash tables at once.
_RATER_TABLES = 3


def add_explanations(
    recs: DataFrame, ratings: DataFrame, neighbours: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add `already_rated`, `supporters` (count of neighbours who rated the track) and `support` (their total similarity)."""
    support = get_neighbour_ratings(ratings, neighbours, recs).groupBy(*_LIST_KEY)
    support = support.agg(
        F.count("*").alias("supporters"), F.sum("similarity").alias("support")
    )
    return flag_members(
        recs.join(support, _LIST_KEY), profile, _LIST_KEY, "already_rated"
    )


def catalogue_coverage(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with the share of tracks in any list (`coverage`) and the Gini coefficient of list counts."""
    occurrences = ratings.selectExpr("track_id", "0 AS slot").union(
        recs.selectExpr("track_id", "1")
    )
    per_track = occurrences.groupBy("track_id").agg(F.sum("slot").alias("lists"))
    # Tracks with equal counts take consecutive ranks, so the coefficient follows from the histogram of counts.
    histogram = per_track.groupBy("lists").agg(F.count("*").alias("tracks"))
    histogram = with_prefix_sum(histogram, [], ["lists"], F.col("tracks"), "before")
    totals = histogram.selectExpr(
        "coalesce(sum(tracks), 0) AS tracks",
        "coalesce(sum(tracks) FILTER (WHERE lists > 0), 0) AS listed_tracks",
        "coalesce(sum(lists * tracks), 0) AS slots",
        "sum(double(lists * tracks) * (2 * before + tracks)) AS rank_weight",
    )
    return totals.selectExpr(
        "tracks",
        "listed_tracks",
        "slots",
        "try_divide(listed_tracks, tracks) AS coverage",
        "try_divide(rank_weight - double(tracks) * slots, double(tracks) * slots) AS gini",
    )


def compute_list_diversity(
    recs: DataFrame, ratings: DataFrame, profile: DataFrame
) -> DataFrame:
    """Compute each list's artist count, already-rated track count and `novelty` (mean self-information in bits)."""
    user_count = ratings.select("user_id").distinct().count()
    rating_count = ratings.count()
    pairs = only_keys(
        ratings.select("user_id", "track_id"),
        recs.select("track_id"),
        expected_rows=rating_count,
    )
    rater_counts = save(
        count_track_raters(
            repartition_for_fan_out(pairs, pairs.columns, _RATER_TABLES * rating_count)
        )
    )
    entries = lookup_join(
        flag_members(recs, profile, _LIST_KEY, "rated"), rater_counts, ["track_id"]
    )
    per_artist = entries.groupBy("target_id", "artist_id").agg(
        F.count("*").alias("tracks"),
        F.count_if("rated").alias("rated"),
        F.sum(F.log2(user_count / F.col("raters"))).alias("surprise"),
    )
    return per_artist.groupBy("target_id").agg(
        F.sum("tracks").alias("recommended"),
        F.count("*").alias("artists"),
        F.max("tracks").alias("top_artist_tracks"),
        F.sum("rated").alias("already_rated"),
        (F.sum("surprise") / F.sum("tracks")).alias("novelty"),
    )


def compute_artist_exposure(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each artist's `exposure_ratio`: their share of recommendations divided by their share of rating rows."""
    per_list = recs.groupBy("artist_id", "target_id").count()
    rec_counts = per_list.groupBy("artist_id").agg(
        F.sum("count").alias("slots"), F.count("*").alias("targets_reached")
    )
    rating_counts = ratings.groupBy("artist_id").agg(F.count("*").alias("rating_rows"))
    artists = rating_counts.join(rec_counts, "artist_id", "left").fillna(0)
    artists = save(artists, slots=F.sum("slots"), ratings=F.sum("rating_rows"))
    slot_share = F.try_divide("slots", F.lit(artists.metrics["slots"] or 0))
    rating_share = F.try_divide("rating_rows", F.lit(artists.metrics["ratings"] or 0))
    return artists.frame.withColumn("exposure_ratio", slot_share / rating_share)


def compute_neighbour_influence(
    recs: DataFrame, ratings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Count each neighbour's targets, the targets they are nearest to, and the recommendations they supply."""
    user_id = F.col("neighbour_id").alias("user_id")
    target_counts = neighbours.groupBy(user_id).agg(
        F.count("*").alias("neighbour_of"),
        F.count_if(F.col("neighbour_rank") == 1).alias("nearest_of"),
    )
    rec_counts = recs.groupBy(user_id).agg(F.count("*").alias("supplied"))
    rating_counts = ratings.groupBy("user_id").agg(F.count("*").alias("rating_rows"))
    return (
        rating_counts.join(target_counts, "user_id")
        .join(rec_counts, "user_id", "left")
        .fillna(0)
    )
