"""Taste segments: k-means over the users' artist ratings.

MLlib's k-means broadcasts dense centroids, which here would grow with the number of artists. Instead, centroids are
stored as one row per artist, and each iteration is a join and a sum. Only the centroids move between partitions in
that join, which avoids reshuffling the ratings.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.profiles import last_ratings
from tunekin.operators.skew import lookup_join
from tunekin.operators.tiles import Tiles
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    checkpointed_passes,
    save,
)

SEGMENTS = 20
# Stop iterating once at most this fraction of users would change segment.
CONVERGENCE_THRESHOLD = 0.03
# Distance differences below this tolerance are rounding errors and do not trigger reassignment.
_EPSILON = 1e-12


class Segments(NamedTuple):
    """`users` with their `artists` count, `segment` and squared `distance` to its centroid; `centres` in long form."""

    users: DataFrame
    centres: DataFrame


def fit_segments(
    artist_ratings: DataFrame,
    k: int = SEGMENTS,
    settled_share: float = CONVERGENCE_THRESHOLD,
) -> Segments:
    """Cluster users by their L2-normalised latest artist ratings, excluding users whose ratings are all 0."""
    latest_ratings = checkpoint(last_ratings(artist_ratings, "artist_id").drop("seq"))
    users = _initial_assignments(latest_ratings, k)
    entries = lookup_join(latest_ratings, users, ["user_id"], "artists")
    entries = save(
        entries.selectExpr("user_id", "artist_id", "rating / length AS value")
    )
    with Tiles(entries, "user_id", "artist_id", value_bytes=8 * k) as tiles:
        for _ in checkpointed_passes():
            sizes = users.metrics["sizes"]
            centres = _centres(
                tiles.join(lambda members, _: members, user_id=users), sizes
            )
            reassign = partial(
                _reassign_users, lengths=centres.metrics["lengths"], sizes=sizes
            )
            reassigned = tiles.join(reassign, user_id=users, artist_id=centres)
            users = save(
                reassigned,
                moved=F.expr("count_if(segment != former)"),
                sizes=F.expr(_segment_sizes_sql(k)),
            )
            if users.metrics["moved"] <= settled_share * users.rows:
                break

    # Return the previous assignments, since the centroids were computed from them.
    weights_sql = (
        f"posexplode({_segment_array_sql('centre_{segment}', k)}) AS (segment, weight)"
    )
    return Segments(
        users.frame.selectExpr("user_id", "artists", "former AS segment", "distance"),
        centres.frame.selectExpr("artist_id", weights_sql)
        .filter("weight != 0")
        .select("segment", "artist_id", "weight"),
    )


def _initial_assignments(latest_ratings: DataFrame, k: int) -> SizedFrame:
    """Assign initial segments by MinHash, so users with artists in common tend to start in the same segment."""
    users = latest_ratings.groupBy("user_id").agg(
        F.count("*").alias("artists"),
        F.expr("sqrt(sum(rating * rating)) AS length"),
        F.expr(f"int(pmod(min(xxhash64(artist_id)), {k})) AS segment"),
    )
    users = save(users.filter("length > 0"), sizes=F.expr(_segment_sizes_sql(k)))
    sizes = users.metrics["sizes"]
    if all(sizes):
        return users
    # With few artists some segments stay empty. Fill each one by splitting the currently largest segment.
    splits = [[segment] for segment in range(k)]
    for empty_segment in (segment for segment in range(k) if not sizes[segment]):
        splits[
            max(range(k), key=lambda segment: sizes[segment] / len(splits[segment]))
        ].append(empty_segment)
    choices = F.lit(splits)[F.col("segment")]
    rebalanced = users.frame.withColumn(
        "segment", choices[F.pmod(F.hash("user_id"), F.size(choices))]
    )
    return save(rebalanced, sizes=F.expr(_segment_sizes_sql(k)))


def _centres(members: DataFrame, sizes: list[int]) -> SizedFrame:
    """Return one row per artist with a `centre_N` column per segment. The `lengths` metric holds the squared norms."""
    means = [
        F.expr(
            f"sum(IF(segment = {segment}, value, 0)) / {size or 1} AS centre_{segment}"
        )
        for segment, size in enumerate(sizes)
    ]
    squared_norms = F.expr(
        _segment_array_sql("sum(centre_{segment} * centre_{segment})", len(sizes))
    )
    return save(members.groupBy("artist_id").agg(*means), lengths=squared_norms)


def _reassign_users(
    members: DataFrame, user: list[str], lengths: list[float], sizes: list[int]
) -> DataFrame:
    """Return each user's `former` segment, the squared `distance` to its centroid, and the nearest `segment`."""
    distances_sql = ", ".join(
        (
            f"{1 + squared_norm!r}D - 2 * sum(value * centre_{segment})"
            if sizes[segment]
            else "double(NULL)"
        )
        for segment, squared_norm in enumerate(lengths)
    )
    by_user = members.groupBy(*user, "artists", "segment")
    return by_user.agg(F.expr(f"array({distances_sql}) AS distances")).selectExpr(
        "user_id",
        "artists",
        "segment AS former",
        "greatest(distances[segment], 0) AS distance",
        f"""IF(array_min(distances) < distances[segment] - {_EPSILON},
               int(array_position(distances, array_min(distances))) - 1, segment) AS segment""",
    )


def _segment_sizes_sql(k: int) -> str:
    return _segment_array_sql("count_if(segment = {segment})", k)


def _segment_array_sql(template: str, k: int) -> str:
    return (
        f"array({', '.join(template.format(segment=segment) for segment in range(k))})"
    )
