"""Fallback recommendations for users whose neighbours supply too few tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.neighbours import TARGET
from tunekin.operators.profiles import last_ratings
from tunekin.operators.skew import join_top_ranked_rows, lookup_join, top_k
from tunekin.sources.checkpoints import save


def fill_lists(
    recs: DataFrame,
    ratings: DataFrame,
    artist_profile: DataFrame,
    targets: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each target's list to `n` with tracks not already in it, ordered by artist affinity and then popularity.

    Only an artist's `n` most popular tracks can ever be needed. Candidates that score 0 come from the top of a
    global popularity ranking: `n` tracks, plus `n` for each disliked artist whose tracks may be filtered out.
    """
    list_lengths = targets.join(
        recs.groupBy("target_id").agg(F.count("*").alias("listed")), "target_id", "left"
    ).fillna(0)
    dislike_counts = (
        artist_profile.filter("affinity < 0")
        .groupBy("target_id")
        .agg(F.count("*").alias("dislikes"))
    )
    short_lists = save(
        list_lengths.filter(F.col("listed") < n)
        .join(dislike_counts, "target_id", "left")
        .fillna(0)
    )

    by_track = last_ratings(ratings).groupBy("track_id")
    catalogue = by_track.agg(
        F.max_by("artist_id", "seq").alias("artist_id"), F.count("*").alias("raters")
    )
    popularity_order = [F.desc("raters"), "track_id"]
    top_artist_tracks = save(
        top_k(catalogue, ["artist_id"], popularity_order, n, "place").drop("place")
    )

    nonzero_affinities = artist_profile.filter("affinity != 0")
    rated = lookup_join(
        lookup_join(nonzero_affinities, short_lists, TARGET),
        top_artist_tracks,
        ["artist_id"],
        fan_out=n,
    )
    popular = join_top_ranked_rows(
        short_lists.frame,
        n * (F.col("dislikes") + 1),
        top_artist_tracks.frame,
        popularity_order,
        page_rows=n,
    )
    neutral = popular.join(
        nonzero_affinities, ["target_id", "artist_id"], "left_anti"
    ).withColumn("affinity", F.lit(0.0))
    candidates = rated.unionByName(neutral).join(
        recs, ["target_id", "track_id"], "left_anti"
    )
    fallback_recs = top_k(
        candidates, TARGET, [F.desc("affinity"), *popularity_order], n, "place"
    )
    fallback_recs = fallback_recs.selectExpr(
        "target_id", "listed + place AS rec_rank", "track_id", "'fallback' AS source"
    )
    neighbour_recs = recs.selectExpr(
        "target_id", "rec_rank", "track_id", "'neighbours' AS source"
    )
    return neighbour_recs.unionByName(fallback_recs.filter(F.col("rec_rank") <= n))
