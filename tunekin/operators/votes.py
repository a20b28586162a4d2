"""Recommendations scored from the neighbours' ratings rather than the target's artist affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunekin.functions.measures import DOT_PRODUCT
from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.neighbours import TARGET
from tunekin.operators.pairing import Pairing
from tunekin.operators.profiles import last_ratings
from tunekin.operators.search import find_top_matches, exclude_known_pairs
from tunekin.operators.skew import only_keys
from tunekin.sources.checkpoints import checkpoint, save


def rank_by_weighted_votes(
    ratings: DataFrame,
    item_col: str,
    neighbours: DataFrame,
    known_items: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return each target's top `n` items from `item_col` with `score` and `voters`, excluding their `known_items`.

    The score is the sum of similarity times latest rating over all neighbours with positive similarity.
    """
    voters = save(
        neighbours.filter("similarity > 0").selectExpr(
            "target_id", "neighbour_id AS user_id", "similarity"
        )
    )
    latest = last_ratings(
        only_keys(ratings, voters.frame.select("user_id"), voters.rows), item_col
    )
    item_vectors = checkpoint(
        latest.selectExpr(
            f"{item_col} AS item_id", "user_id AS feature", "rating AS value"
        )
    )
    weights = voters.frame.withColumnsRenamed(
        {"user_id": "feature", "similarity": "weight"}
    )
    candidate_filter = exclude_known_pairs(
        known_items.selectExpr("target_id", f"{item_col} AS item_id")
    )
    top_items = find_top_matches(
        Pairing(weights, item_vectors, TARGET), DOT_PRODUCT, n, candidate_filter
    )
    return top_items.selectExpr(
        "target_id",
        "rank AS rec_rank",
        f"item_id AS {item_col}",
        "score",
        "shared AS voters",
    )
