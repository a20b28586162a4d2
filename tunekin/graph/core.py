"""The k-core of the rating graph, in which every user and every track has enough links for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.graph.components import connected_components
from tunekin.operators.profiles import last_ratings
from tunekin.operators.skew import lookup_join, only_keys
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    checkpointed_passes,
    save,
)

MIN_LINKS = 5
# If pruning has not converged after this many passes, removals are probably cascading along a chain of nodes.
_PASSES_PER_CHAIN_PRUNING = 8
_NODE_KEY = ["is_track", "id"]


def k_core(ratings: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Return the largest subset of the latest ratings in which every user and track has degree at least `min_links`.

    Nodes below that degree are removed until none remain. Each pass rewrites only the node degrees, never the links.
    """
    pairs = checkpoint(last_ratings(ratings).select("user_id", "track_id", "rating"))
    links = pairs.selectExpr(
        "stack(2, false, user_id, track_id, true, track_id, user_id) AS (is_track, id, other_id)"
    )
    is_low_degree = F.col("degree") < min_links
    degrees = links.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    for pass_number in checkpointed_passes():
        if pass_number % _PASSES_PER_CHAIN_PRUNING == 0:
            degrees = _prune_chains(checkpoint(degrees), links, min_links)
        nodes = save(degrees, weak=F.count_if(is_low_degree))
        if not nodes.metrics["weak"]:
            break
        removed_links = lookup_join(
            links,
            SizedFrame(nodes.frame.filter(is_low_degree), nodes.metrics["weak"]),
            _NODE_KEY,
            how="left_semi",
        )
        decrements = (
            removed_links.selectExpr("NOT is_track AS is_track", "other_id AS id")
            .groupBy(*_NODE_KEY)
            .count()
        )
        remaining_nodes = nodes.frame.filter(~is_low_degree).join(
            decrements, _NODE_KEY, "left"
        )
        degrees = remaining_nodes.selectExpr(
            *_NODE_KEY, "degree - coalesce(count, 0) AS degree"
        )

    users = nodes.frame.filter("NOT is_track").selectExpr("id AS user_id")
    tracks = nodes.frame.filter("is_track").selectExpr("id AS track_id")
    return only_keys(only_keys(pairs, tracks, nodes.rows), users, nodes.rows)


def _prune_chains(degrees: DataFrame, links: DataFrame, min_links: int) -> DataFrame:
    """Set the degree to 0 for whole chains of nodes that would otherwise be removed over many passes.

    Among nodes of degree at most `min_links`, removing one below that degree cascades through its connected component.
    """
    node = F.struct(*_NODE_KEY).alias("node")
    candidates = degrees.filter(F.col("degree") <= min_links).select(node, "degree")
    edges = links.filter("is_track").select(
        node, F.expr("struct(false AS is_track, other_id AS id) AS other")
    )
    edges = edges.join(candidates, "node", "left_semi").join(
        candidates.selectExpr("node AS other"), "other", "left_semi"
    )
    chains = connected_components(edges)
    pruned_chains = chains.join(
        candidates.filter(F.col("degree") < min_links), "node", "left_semi"
    ).select("component")
    pruned_nodes = only_keys(chains, pruned_chains).selectExpr("node.*", "0 AS fallen")
    return degrees.join(pruned_nodes, _NODE_KEY, "left").selectExpr(
        *_NODE_KEY, "coalesce(fallen, degree) AS degree"
    )
