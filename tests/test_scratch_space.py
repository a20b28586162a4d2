"""Tests for the shuffle volume, disk usage and task size of expensive stages."""

import time

import numpy as np
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tunekin.operators import candidates, neighbours, skew
from tunekin.sources import checkpoints


def registered_shuffle_ids(spark):
    return set(
        spark._jsc.sc()
        .env()
        .mapOutputTracker()
        .shuffleStatuses()
        .keys()
        .mkString(" ")
        .split()
    )


def sample_ratings(spark):
    return spark.range(77).selectExpr(
        "id % 7 AS user_id", "id % 11 AS track_id", "double(id % 4) AS rating"
    )


def unit_vectors(spark, id_col, count):
    vectors = np.random.default_rng(count).normal(size=(count, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_col} long, vector array<double>"
    )


def test_finished_shuffles_are_cleaned_up_during_long_running_call(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "_SWEEP_SECONDS", 0.5)
    existing_ids = registered_shuffle_ids(spark)
    sample_ratings(spark).repartition(2).collect()
    new_ids = registered_shuffle_ids(spark) - existing_ids
    deadline = time.monotonic() + 60
    spark.range(1, numPartitions=1).collect()
    with checkpoints.dropping_finished_shuffles(spark):
        while new_ids & registered_shuffle_ids(spark) and time.monotonic() < deadline:
            time.sleep(0.1)
    assert new_ids and not new_ids & registered_shuffle_ids(spark)


def test_candidate_scoring_bounds_partition_size_for_many_targets(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "TASK_ROWS", 2000)
    ratings = spark.range(3000).selectExpr(
        "id % 300 AS user_id", "1L AS artist_id", "id AS track_id", "id AS seq"
    )
    neighbours_df = spark.range(3000).selectExpr(
        "id div 10 AS target_id",
        "id % 300 AS neighbour_id",
        "id % 10 + 1 AS neighbour_rank",
        "10L AS n_neighbours",
    )
    affinities = spark.range(1).selectExpr(
        "id AS target_id", "2L AS artist_id", "1D AS affinity"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checkpointed_dfs = checkpoints.save(neighbours_df), checkpoints.save(affinities)
        scored_df = candidates._score_reachable_rows(
            ratings, *checkpointed_dfs, 10, ["target_id"]
        )
        partition_sizes = [
            row["count"]
            for row in scored_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(partition_sizes) == 300 * 64 and max(partition_sizes) <= 2000


def test_long_tail_track_is_joined_only_to_neighbours_who_rated_it(spark, monkeypatch):
    join_row_counts = []

    def counting_join(*args, **kwargs):
        joined_df = skew.lookup_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(neighbours, "CROWD", 10)
    monkeypatch.setattr(neighbours, "lookup_join", counting_join)
    # Each user rates one unique track plus track -1, which is a hot key.
    users = spark.range(40)
    ratings = users.selectExpr(
        "id AS user_id",
        "explode(array(id, -1L)) AS track_id",
        "id AS seq",
        "id * 2D AS rating",
    )
    neighbours_df = users.selectExpr(
        "99L AS target_id", "id AS neighbour_id", "id * 3D AS similarity"
    )
    tracks = spark.range(-1, 45).selectExpr("99L AS target_id", "id AS track_id")
    actual = neighbours.get_neighbour_ratings(ratings, neighbours_df, tracks)
    expected = [
        (user, track, 2 * user, 3 * user) for user in range(40) for track in (-1, user)
    ]
    assert (
        sorted_rows(actual, "neighbour_id", "track_id", "rating", "similarity")
        == expected
    )
    assert max(join_row_counts) <= len(expected)
