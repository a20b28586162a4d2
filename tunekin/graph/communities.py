"""Community detection: find groups of users and tracks that are much more densely linked than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekin.operators.profiles import rated_pairs
from tunekin.operators.skew import lookup_join
from tunekin.operators.tiles import TILE, Tiles
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    checkpointed_passes,
    save,
    ensure_sized,
)

MIN_GAIN = 0.002


def detect_communities(ratings: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return one row per user and per track, with `kind`, `node_id`, `community_id`, `links` and `links_inside`.

    Tracks and users are alternately assigned to the community with the largest modularity gain (Barber, 2007).
    The graph is bipartite, so all nodes on one side can move at once without decreasing modularity. Iteration stops
    when a pass over both sides gains less than `min_gain`. A community's id is the id of one of its seed tracks.
    """
    pairs = save(
        rated_pairs(ratings).filter("user_id IS NOT NULL"), links=F.count("track_id")
    )
    links = SizedFrame(
        pairs.frame.filter("track_id IS NOT NULL"), pairs.metrics["links"]
    )
    degree = F.count("*").alias("degree")
    user_degrees, track_degrees = (
        save(pairs.frame.groupBy(node_col).agg(degree))
        for node_col in ("user_id", "track_id")
    )
    # Initialise with MinHash: users with overlapping tracks often share the one with the lowest hash.
    seed = F.min_by("track_id", F.xxhash64("track_id")).alias("community_id")
    users = save(links.frame.groupBy("user_id").agg(seed, F.count("*").alias("links")))
    modularity = -1.0
    with Tiles(links, "track_id", "user_id") as by_track, Tiles(
        links, "user_id", "track_id"
    ) as by_user:
        for _ in checkpointed_passes():
            tracks = _assign_best_communities(by_track, track_degrees, users)
            users = _assign_best_communities(by_user, user_degrees, tracks)
            previous_modularity, modularity = (
                modularity,
                users.metrics["modularity"] or 0.0,
            )
            if modularity - previous_modularity < min_gain:
                break

        user_communities = SizedFrame(
            users.frame.selectExpr("user_id", "community_id AS home"), users.rows
        )
        internal_counts = checkpoint(
            by_track.join(
                _count_internal_links, track_id=tracks, user_id=user_communities
            )
        )
    tracks = tracks.frame.drop("links_inside").join(internal_counts, "track_id")
    columns = ["community_id", "links", "links_inside"]
    return users.frame.selectExpr(
        "'user' AS kind", "user_id AS node_id", *columns
    ).union(tracks.selectExpr("'track'", "track_id", *columns))


def _count_internal_links(placed: DataFrame, track: list[str]) -> DataFrame:
    return placed.groupBy(*track).agg(
        F.expr("count_if(home = community_id) AS links_inside")
    )


def _assign_best_communities(
    links: Tiles, degrees: SizedFrame, neighbours: SizedFrame
) -> SizedFrame:
    """Assign each `links.owner` node to the community where its link count most exceeds the size-based expectation."""
    sizes = ensure_sized(
        neighbours.frame.groupBy("community_id").agg(F.sum("links").alias("size")),
        neighbours.rows,
    )
    labels = lookup_join(
        neighbours.frame.select(links.key, "community_id"),
        sizes,
        ["community_id"],
        "size",
    )
    deficit = F.expr(f"degree * (size / {links.rows}) - links_inside").alias("deficit")
    candidate = F.struct(
        deficit, "community_id", F.col("degree").alias("links"), "links_inside"
    )

    def select_best_community(joined: DataFrame, keys: list[str]) -> DataFrame:
        if TILE in keys:
            # The count and the selection share one sort, which uses far less memory than hash aggregation.
            candidates = joined.withColumn(
                "links_inside",
                F.count("*").over(Window.partitionBy(*keys, "community_id")),
            )
        else:
            candidates = joined.groupBy(*keys, "community_id", "degree", "size").agg(
                F.count("*").alias("links_inside")
            )
        return (
            candidates.groupBy(*keys)
            .agg(F.min(candidate).alias("best"))
            .select(*keys, "best.*")
        )

    assignments = links.join(
        select_best_community,
        **{links.owner: degrees, links.key: SizedFrame(labels, neighbours.rows)},
    )
    return save(
        assignments, modularity=F.try_divide(-F.sum("deficit"), F.lit(links.rows))
    )
