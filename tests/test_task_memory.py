"""Test that partition sizes stay bounded when generating and evaluating recommendations."""

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tunekin.operators import candidates, profiles, shortlists, skew
from tunekin.operators.audits import compute_list_diversity
from tunekin.operators.recommend import Recommender
from tunekin.plans import audits
from tunekin.sources import checkpoints
from tunekin.sources.stored import write_recommendations
from tunekin.streaming import requests


class MeasurementComplete(Exception):
    """Raised to stop a job once the step under test has run."""


def test_uptake_partition_size_is_bounded(spark, monkeypatch):
    partition_sizes = []

    def recording_join(*args, **kwargs):
        df = skew.lookup_join(*args, **kwargs)
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    monkeypatch.setattr(requests, "lookup_join", recording_join)
    users = spark.range(100).selectExpr("id AS user_id", "0L AS hour")
    served = users.selectExpr(
        "*", "user_id AS request_id", "5L AS at", "sequence(1L, 50L) AS tracks"
    )
    rated = users.selectExpr(
        "*",
        "explode(array(50L, 51L)) AS track_id",
        "9L AS until",
        "bigint(NULL) AS since",
    )
    assert sorted_rows(requests._compute_uptake(served, checkpoints.save(rated))) == [
        (user, user, 50, 2, 1) for user in range(100)
    ]
    assert max(partition_sizes) <= 2 * 200


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a session with broadcasts disabled and too few shuffle partitions for a 500-row task limit."""
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "TASK_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_candidate_selection_partition_size_is_bounded(small_tasks, monkeypatch):
    partition_sizes = {}

    def instrument(name):
        step = getattr(candidates, name)

        def wrapper(*args):
            df = step(*args)
            partition_sizes[name] = max_partition_rows(df)
            return df

        monkeypatch.setattr(candidates, name, wrapper)

    for name in ("only_keys", "score_by_artist", "first_appearances"):
        instrument(name)
    ids = small_tasks.range(3000, numPartitions=1)
    ratings = ids.selectExpr(
        "id AS seq",
        "id AS user_id",
        "id + 7 AS track_id",
        "id AS artist_id",
        "1D AS rating",
    )
    neighbours = ids.selectExpr(
        "2999 - id AS target_id",
        "id AS neighbour_id",
        "1L AS neighbour_rank",
        "1L AS n_neighbours",
    )
    recs = Recommender(
        ratings, ratings.drop("track_id"), checkpoints.save(neighbours)
    ).lists()
    assert sorted_rows(recs, "target_id", "rec_rank", "track_id") == [
        (user, 1, 3006 - user) for user in range(3000)
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) <= 2 * 500


def test_export_bounds_file_size_without_splitting_lists(small_tasks, tmp_path):
    recs = small_tasks.range(3000).selectExpr(
        "id % 600 AS target_id", "5 - id div 600 AS rec_rank", "id AS track_id"
    )
    write_recommendations(recs, str(tmp_path / "lists"), "csv")
    csv_texts = [path.read_text() for path in tmp_path.glob("lists/*.csv")]
    rows_by_file = [
        [tuple(map(int, line.split(","))) for line in text.split()]
        for text in csv_texts
    ]
    assert sorted(row for rows in rows_by_file for row in rows) == sorted_rows(recs)
    assert all(
        rows == sorted(rows) and len(rows) == 5 * len({row[0] for row in rows})
        for rows in rows_by_file
    )
    assert max(map(len, rows_by_file)) <= 2 * 500


def test_list_diversity_rater_count_partition_size_is_bounded(small_tasks, monkeypatch):
    partition_sizes = []

    def instrument(step):
        def wrapper(*args, **kwargs):
            df = step(*args, **kwargs)
            partition_sizes.append(max_partition_rows(df))
            return df

        return wrapper

    monkeypatch.setattr(
        "tunekin.operators.audits.only_keys", instrument(skew.only_keys)
    )
    monkeypatch.setattr(profiles, "rated_pairs", instrument(profiles.rated_pairs))
    # Each track is rated twice by each of 5 of the 40 users.
    ratings = small_tasks.range(3000, numPartitions=1).selectExpr(
        "(id div 2) % 40 AS user_id", "id div 10 AS track_id"
    )
    recs = small_tasks.range(300).selectExpr(
        "id % 6 AS target_id", "id AS track_id", "1L AS artist_id"
    )
    diversity = compute_list_diversity(recs, ratings, recs.filter("track_id < 6"))
    assert sorted_rows(diversity) == [
        (target, 50, 1, 50, 1, pytest.approx(3.0)) for target in range(6)
    ]
    assert len(partition_sizes) == 2 and max(partition_sizes) <= 2 * 500
