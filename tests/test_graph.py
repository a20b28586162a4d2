"""Tests for graph algorithms on worst-case inputs: long chains, hubs and large groups of duplicates."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.made_up import with_seq, input_frame
from tunekin.graph.communities import detect_communities
from tunekin.graph.components import rating_components
from tunekin.graph.copies import find_duplicate_accounts
from tunekin.graph.core import k_core

pytestmark = pytest.mark.side_by_side


def ratings_frame(spark, edges):
    return input_frame(
        spark,
        "track_ratings",
        with_seq([(user, track, 1, 50.0) for user, track in edges]),
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [(user, track) for user in range(1, 1001) for track in (user, user + 1)]
    components = rating_components(
        ratings_frame(spark, [*chain, (1001, 5000), (5000, 6000)])
    )
    sizes = components.groupBy(
        "component_id", "component_users", "component_tracks"
    ).count()
    assert sorted_rows(sizes) == [
        (1, 1000, 1001, 1000),
        (1001, 1, 1, 1),
        (5000, 1, 1, 1),
    ]


def test_k_core_prunes_entire_chain_and_keeps_ring(spark):
    chain = [(user, user + step) for user in range(400) for step in range(5)]
    ring = [
        (1000 + user, 1000 + (user + step) % 40)
        for user in range(40)
        for step in range(5)
    ]
    assert sorted_rows(
        k_core(ratings_frame(spark, chain + ring)), "user_id", "track_id"
    ) == sorted(ring)


def test_counts_exact_duplicates_and_groups_near_duplicates_transitively(spark):
    exact_duplicates = [(user, track) for user in range(3000) for track in range(16)]
    # Jaccard similarities of 16/20 and 20/25 just meet the threshold; 15/20 does not.
    tracks_by_user = {5000: range(20), 5001: range(25), 5002: range(5, 20)}
    near_duplicates = [
        (user, track) for user, tracks in tracks_by_user.items() for track in tracks
    ]
    groups = find_duplicate_accounts(
        ratings_frame(spark, exact_duplicates + near_duplicates)
    )
    summary = groups.groupBy("group_id", "group_size", "matches").agg(
        F.count("*"), F.max("user_id")
    )
    assert sorted_rows(summary) == [
        (0, 3002, 1, 1, 5001),
        (0, 3002, 3000, 3000, 2999),
        (0, 3002, 3001, 1, 5000),
    ]


def test_detects_planted_communities_despite_shared_hub_track(spark):
    rng = random.Random(0)
    edges = [
        (user, user // 100 * 100 + track)
        for user in range(500)
        for track in rng.sample(range(25), 10)
    ]
    edges += [(user, 9999) for user in range(0, 500, 2)] + [(7000, 7000), (7000, 7000)]
    nodes = detect_communities(ratings_frame(spark, edges)).collect()

    users = [node for node in nodes if node.kind == "user"]
    assert len(users) == 501 and len(nodes) == 501 + 5 * 25 + 2
    assert len({(node.node_id // 100, node.community_id) for node in users}) == 6
    assert len({node.community_id for node in users}) == 6
    assert 2 * sum(node.links_inside for node in users) == sum(
        node.links_inside for node in nodes
    )
