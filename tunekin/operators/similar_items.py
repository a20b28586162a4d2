"""Item-based collaborative filtering: track and artist similarity, and recommendations from similar tracks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.functions.measures import COSINE, SET_COSINE, Measure
from tunekin.functions.numbers import round_half_up
from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.neighbours import TARGET
from tunekin.operators.pairing import Pairing
from tunekin.operators.profiles import last_ratings, rated_pairs
from tunekin.operators.search import find_top_matches, exclude_self
from tunekin.operators.skew import lookup_join, top_k, with_group_totals
from tunekin.sources.checkpoints import checkpoint, release_checkpoints, save

SIMILAR_ITEMS = 20
# A single user in common is too likely to be a coincidence.
MIN_COMMON_USERS = 2


def similar_tracks(
    ratings: DataFrame, k: int = SIMILAR_ITEMS, only: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` tracks by cosine similarity of their user sets, for every track or just those in `only`."""
    pairs = checkpoint(rated_pairs(ratings))
    tracks = (
        pairs.groupBy("track_id")
        .agg(F.count("*").alias("raters"))
        .filter(F.col("raters") >= MIN_COMMON_USERS)
    )
    if only is not None:
        tracks = tracks.join(
            only.selectExpr("track_id", "true AS is_wanted").distinct(),
            "track_id",
            "left",
        )
    tracks = save(tracks)
    entries = checkpoint(lookup_join(pairs, tracks, ["track_id"], "raters"))
    release_checkpoints(pairs, tracks)
    entries = entries.selectExpr("*", "double(raters) AS norm", "1D AS rating")
    return _similar_items(
        entries if only is None else entries.filter("is_wanted"),
        entries,
        "track_id",
        SET_COSINE,
        k,
    )


def similar_artists(artist_ratings: DataFrame, k: int = SIMILAR_ITEMS) -> DataFrame:
    """Return the `k` most similar artists for each artist, by cosine similarity of their latest ratings."""
    latest_ratings = checkpoint(last_ratings(artist_ratings, "artist_id").drop("seq"))
    entries = with_group_totals(
        latest_ratings,
        ["artist_id"],
        norm=F.sqrt(F.sum(F.col("rating") * F.col("rating"))),
    )
    entries = entries.filter("norm > 0")
    return _similar_items(entries, entries, "artist_id", COSINE, k)


def _similar_items(
    query_entries: DataFrame, entries: DataFrame, id_col: str, measure: Measure, k: int
) -> DataFrame:
    queries = query_entries.selectExpr(
        id_col, "user_id AS feature", "rating AS weight", "norm AS query_norm"
    )
    items = entries.selectExpr(
        f"{id_col} AS item_id",
        "user_id AS feature",
        "rating AS value",
        "norm AS item_norm",
    )
    measure = replace(measure, min_shared=MIN_COMMON_USERS)
    top_matches = find_top_matches(
        Pairing(queries, items, [id_col]), measure, k, exclude_self(id_col)
    )
    return top_matches.selectExpr(
        id_col,
        "rank AS similar_rank",
        f"item_id AS similar_{id_col}",
        "shared AS common_users",
        "score AS similarity",
    )


def lists_from_similar_tracks(
    profile: DataFrame, similarities: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top `n` unrated tracks per target, scored by the similarity-weighted sum of its profile ratings."""
    contributions = lookup_join(
        profile, save(similarities), ["track_id"], fan_out=SIMILAR_ITEMS
    )
    contributions = contributions.groupBy(
        "target_id", F.col("similar_track_id").alias("track_id")
    )
    scores = contributions.agg(
        F.expr("sum(similarity * target_rating) AS score"),
        F.count("*").alias("sources"),
    )
    unrated = scores.join(profile, ["target_id", "track_id"], "left_anti")
    recommendations = top_k(
        unrated,
        TARGET,
        [round_half_up(F.col("score"), 6).desc(), "track_id"],
        n,
        "rec_rank",
    )
    return recommendations.select(
        "target_id", "rec_rank", "track_id", "score", "sources"
    )
