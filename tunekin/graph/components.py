"""Connected components in a number of passes logarithmic in the graph's size, regardless of its diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.skew import lookup_join, with_group_totals
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    release_checkpoints,
    save,
)

# Reusing the hash seed across passes lets a large cluster keep its low hash and merge all its neighbours at once.
_PASSES_PER_HASH = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every endpoint of the undirected edges (`node`, `other`).

    A component is identified by one of its nodes. Each pass merges every node into the node with the lowest hash
    among itself and its neighbours, which shrinks any graph by a constant fraction (randomised contraction:
    Boegeholz, Brand and Todor, 2020).
    """
    mappings: list[SizedFrame] = []
    remaining = save(edges.select("node", "other"))
    while remaining.rows or not mappings:
        symmetric_edges = remaining.frame.union(remaining.frame.select("other", "node"))
        node_hash, other_hash = (
            F.xxhash64(F.lit(len(mappings) // _PASSES_PER_HASH), endpoint)
            for endpoint in ("node", "other")
        )
        min_hash_node = F.when(node_hash < other_hash, F.col("node")).otherwise(
            F.col("other")
        )
        representative = F.min_by(min_hash_node, F.least(node_hash, other_hash)).alias(
            "component"
        )
        mapping = save(
            symmetric_edges.groupBy("node").agg(
                representative, F.count("*").alias("degree")
            )
        )
        mappings.append(mapping)

        edges = _merge_and_swap_ends(
            _merge_and_swap_ends(remaining.frame, mapping), mapping
        ).filter("node != other")
        contracted = save(
            edges.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
        release_checkpoints(remaining)
        remaining = contracted

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = SizedFrame(
            components.frame.selectExpr("node AS component", "component AS final"),
            components.rows,
        )
        resolved = lookup_join(mapping.frame, final_labels, ["component"], how="left")
        components = SizedFrame(
            resolved.selectExpr("node", "coalesce(final, component) AS component"),
            mapping.rows,
        )
    return components.frame.select("node", "component")


def _merge_and_swap_ends(edges: DataFrame, mapping: SizedFrame) -> DataFrame:
    return lookup_join(edges, mapping, ["node"], "degree").selectExpr(
        "other AS node", "component AS other"
    )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user's component in the user-track graph, with the component's user and track counts.

    A component is identified by its smallest user id. Each track is replaced by the smallest user id that rated it,
    which gives a user-only graph with no more edges than ratings.
    """
    tracks = save(
        ratings.groupBy("track_id").agg(
            F.min("user_id").alias("other"), F.count("*").alias("rows")
        )
    )
    edges = lookup_join(
        ratings.selectExpr("seq", "user_id AS node", "track_id"),
        tracks,
        ["track_id"],
        "rows",
    )
    members = connected_components(edges.select("node", "other").distinct())
    track_counts = tracks.frame.groupBy(F.col("other").alias("node")).agg(
        F.count("*").alias("tracks")
    )
    members_with_totals = with_group_totals(
        checkpoint(members.join(track_counts, "node", "left")),
        ["component"],
        component_id=F.min("node"),
        component_users=F.count("*"),
        component_tracks=F.sum("tracks"),
    )
    return members_with_totals.selectExpr(
        "node AS user_id", "component_id", "component_users", "component_tracks"
    )
