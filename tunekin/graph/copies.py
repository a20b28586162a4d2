"""Find accounts that have nearly the same tracks."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.graph.components import connected_components
from tunekin.operators.pairing import CROWD
from tunekin.operators.profiles import rated_pairs
from tunekin.operators.skew import (
    join_in_blocks,
    lookup_join,
    with_row_index,
    repartition_for_fan_out,
    with_group_totals,
)
from tunekin.sources.checkpoints import checkpoint, save

MIN_TRACKS = 10
MIN_JACCARD = Fraction(4, 5)


def find_duplicate_accounts(
    ratings: DataFrame, min_tracks: int = MIN_TRACKS, threshold: Fraction = MIN_JACCARD
) -> DataFrame:
    """Return users who match another user, with their `group_id`, `group_size` and number of direct `matches`.

    Two users match if the Jaccard similarity of their track sets is at least `threshold`. Identical track sets are
    deduplicated before comparison, so exact duplicates add no candidate pairs.
    """
    pairs = checkpoint(rated_pairs(ratings))
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "track_id")).alias(half)
        for half in ("low", "high")
    ]
    users = (
        pairs.groupBy("user_id")
        .agg(F.count("*").alias("size"), *fingerprint)
        .filter(F.col("size") >= min_tracks)
    )
    users = with_group_totals(
        checkpoint(users),
        ["size", "low", "high"],
        node=F.min("user_id"),
        copies=F.count("*"),
    )
    track_sets = save(users.filter("user_id = node").select("node", "size", "copies"))
    entries = checkpoint(
        lookup_join(
            pairs.withColumnRenamed("user_id", "node"), track_sets, ["node"], "size"
        ).drop("copies")
    )

    near_edges = checkpoint(_jaccard_self_join(entries, threshold))
    exact_edges = track_sets.frame.filter("copies > 1").selectExpr(
        "node", "node AS other"
    )
    copy_counts = track_sets.lookup.selectExpr("node AS other", "copies")
    symmetric_edges = near_edges.union(near_edges.select("other", "node")).join(
        copy_counts, "other"
    )
    near_match_counts = symmetric_edges.groupBy("node").agg(
        F.sum("copies").alias("near")
    )
    matched = save(
        connected_components(near_edges.union(exact_edges)).join(
            near_match_counts, "node", "left"
        )
    )
    members = checkpoint(users.join(matched.lookup, "node"))
    groups = with_group_totals(
        members, ["component"], group_id=F.min("user_id"), group_size=F.count("*")
    )
    return groups.selectExpr(
        "user_id", "group_id", "group_size", "copies - 1 + coalesce(near, 0) AS matches"
    )


def _jaccard_self_join(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pair of sets (`node`, `other`) with a Jaccard similarity of at least `threshold`, exactly once.

    With tracks sorted by ascending frequency, a pair's first common track must be followed by enough tracks in both
    sets, so only each set's prefix of rarest tracks is joined (PPJoin: Xiao, Wang, Lin and Yu, 2008).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {numerator + denominator} >= (size + other_size) * {numerator}"

    with_frequency = with_group_totals(entries, ["track_id"], sets=F.count("*"))
    ranked = with_row_index(
        with_frequency, ["node"], ["sets", "track_id"], "place"
    ).withColumn("left", F.expr("size - place"))
    ranked = ranked.filter("sets > 1")
    index_prefixes = ranked.filter(
        f"left * {numerator + denominator} >= 2 * size * {numerator}"
    ).select("track_id", "node", "size", "left")
    probe_prefixes = ranked.filter(f"left * {denominator} >= size * {numerator}")
    probe_prefixes = probe_prefixes.selectExpr(
        "track_id", "node AS other", "size AS other_size", "left AS other_left"
    )
    prefix_matches = join_in_blocks(
        save(index_prefixes), probe_prefixes, ["track_id"], CROWD
    )
    prefix_matches = prefix_matches.filter(
        "size < other_size OR (size = other_size AND node < other)"
    )
    prefix_matches = prefix_matches.filter(meets_threshold("least(left, other_left)"))
    candidates = save(
        prefix_matches.select("node", "other", "other_size").distinct(),
        work=F.sum("other_size"),
    )

    candidate_tracks = repartition_for_fan_out(
        candidates.frame, ["node", "other"], candidates.metrics["work"] or 0
    ).join(entries, "node")
    common_tracks = candidate_tracks.join(
        entries.selectExpr("node AS other", "track_id"),
        ["other", "track_id"],
        "left_semi",
    )
    overlap_counts = common_tracks.groupBy(
        "node", "other", "size", "other_size"
    ).count()
    return overlap_counts.filter(meets_threshold("count")).select("node", "other")
