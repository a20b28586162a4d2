"""Test shuffle volume and partition sizes when tables are too large to broadcast."""

import time
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tunekin.graph.baskets import frequent_itemsets
from tunekin.graph.communities import detect_communities
from tunekin.models.reranking import add_list_features
from tunekin.models.segments import fit_segments
from tunekin.operators import neighbours, pairing, shortlists, similar_items, skew
from tunekin.operators.recommend import Recommender
from tunekin.operators.statistics import estimate_co_raters
from tunekin.sources import checkpoints


@pytest.fixture(autouse=True)
def only_tiny_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 100)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    monkeypatch.setattr(skew, "MAX_PARTITIONS", 4)
    yield
    for name in settings:
        spark.conf.unset(name)


@contextmanager
def shuffling_at_most(spark, limit, unit="Records"):
    metrics = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    counter = metrics.counter(f"shuffle{unit}Written")
    before = counter.getCount()
    yield
    shuffled = counter.getCount() - before
    assert shuffled <= limit


def generate_sparse_ratings(spark, num_users, num_items, one_in=2):
    """Generate ratings where each user rates about 1 / `one_in` of the items. Item IDs serve as track and artist IDs."""
    cells = spark.range(num_users * num_items, numPartitions=2).filter(
        f"hash(id) % {one_in} = 0"
    )
    id_exprs = [
        f"id div {num_items} AS user_id",
        f"id % {num_items} AS track_id",
        f"id % {num_items} AS artist_id",
    ]
    return cells.selectExpr(
        "id AS seq", *id_exprs, "double(pmod(xxhash64(id), 100)) AS rating"
    )


def test_large_checkpoint_triggers_shuffle_cleanup(spark, monkeypatch):
    def get_shuffle_ids():
        return set(
            spark._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keys()
            .mkString(" ")
            .split()
        )

    monkeypatch.setattr(checkpoints, "_SWEEP_BYTES", 0, raising=False)
    initial_ids = get_shuffle_ids()
    deadline = time.monotonic() + 15
    checkpoints.checkpoint(spark.range(100).repartition(2))
    while get_shuffle_ids() - initial_ids and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_shuffle_ids() - initial_ids


def test_filtering_query_tracks_adds_no_shuffle(spark, monkeypatch):
    monkeypatch.setattr(similar_items, "_similar_items", lambda queries, *_: queries)
    ratings = generate_sparse_ratings(spark, 300, 100)
    with shuffling_at_most(spark, 2.5 * ratings.count()):
        queries = similar_items.similar_tracks(
            ratings, only=spark.range(50).toDF("track_id")
        )
        assert sorted_rows(queries, "user_id", "track_id") == sorted_rows(
            ratings.filter("track_id < 50"), "user_id", "track_id"
        )


def test_sketches_are_merged_within_user_partitions(spark, monkeypatch):
    ratings = generate_sparse_ratings(spark, 2000, 20)
    with shuffling_at_most(spark, 2 * ratings.count() + 2000):
        estimates = sorted_rows(estimate_co_raters(ratings))
    # About a quarter of the users now exceed the per-task row limit.
    monkeypatch.setattr(skew, "TASK_ROWS", 11)
    assert (
        len(estimates) == 2000 and sorted_rows(estimate_co_raters(ratings)) == estimates
    )


def test_fit_segments_does_not_shuffle_ratings_every_iteration(spark):
    ratings = generate_sparse_ratings(spark, 300, 300)
    with shuffling_at_most(spark, 3.5 * ratings.count()):
        assert fit_segments(ratings, k=3, settled_share=0.5).users.count() == 300


def test_detect_communities_does_not_shuffle_edges_every_iteration(spark):
    ratings = generate_sparse_ratings(spark, 300, 300)
    with shuffling_at_most(spark, 6 * ratings.count()):
        assert detect_communities(ratings, min_gain=0.5).count() == 600


def test_communities_are_unchanged_when_nodes_exceed_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 1 << 20)
    ratings = generate_sparse_ratings(spark, 60, 60, one_in=8)
    expected = sorted_rows(detect_communities(ratings, min_gain=2))
    monkeypatch.setattr(skew, "TASK_ROWS", 8)
    assert sorted_rows(detect_communities(ratings, min_gain=2)) == expected


def test_candidates_from_short_histories_are_not_shuffled(spark):
    ratings = generate_sparse_ratings(spark, 40, 40, one_in=1)
    neighbours_df = spark.range(1600).selectExpr(
        "id div 40 AS target_id",
        "id % 40 AS neighbour_id",
        "id % 40 + 1 AS neighbour_rank",
        "40L AS n_neighbours",
    )
    recommender = Recommender(
        ratings, generate_sparse_ratings(spark, 40, 4), checkpoints.save(neighbours_df)
    )
    with shuffling_at_most(spark, 40 * 820 / 3):
        assert len(recommender.candidates().collect()) == 40 * 820


def test_baskets_are_not_replicated_per_artist(spark):
    ratings = generate_sparse_ratings(spark, 300, 400, one_in=10)
    (num_pairs,) = (
        ratings.groupBy("user_id")
        .count()
        .selectExpr("sum(count * (count - 1) / 2)")
        .first()
    )
    with shuffling_at_most(spark, 14 * num_pairs, "Bytes"):
        assert frequent_itemsets(ratings, min_users=12).count() == 1


def index_with_hot_feature(spark):
    """Build an index of 2,000 items with three low-frequency features each. Every tenth also has hot feature -1."""
    features = "explode(IF(id % 10 = 0, array(-1, id, id + 1, id + 2), array(id, id + 1, id + 2))) AS feature"
    index = pairing.ItemIndex(
        spark.range(2000).selectExpr("id AS item_id", features, "1D AS value"), crowd=50
    )
    assert index.features.rows == 2003
    return index


def test_selecting_hot_entries_does_not_shuffle_low_frequency_entries(spark):
    index = index_with_hot_feature(spark)
    with shuffling_at_most(spark, 200):
        assert index.crowded.rows == 200


def test_build_posting_lists_joins_entries_to_features_once(spark):
    index = index_with_hot_feature(spark)
    top_entries = index.crowded.frame.filter("item_id < 50")
    with shuffling_at_most(spark, 29_000):
        assert (
            shortlists.build_posting_lists(index, top_entries, 6000).metrics["entries"]
            == 6005
        )


def test_norms_are_joined_to_ratings_once_for_both_measures(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "Pairing", lambda queries, items, by: items)
    monkeypatch.setattr(neighbours, "_neighbours", lambda items, measure, k: items)
    ratings = generate_sparse_ratings(spark, 20, 20, one_in=1)
    profile = ratings.selectExpr(
        "user_id AS target_id", "track_id", "rating AS target_rating"
    )
    items_by_measure = neighbours.normalised_neighbours(ratings, profile)
    with shuffling_at_most(spark, 0):
        assert [len(items.collect()) for items in items_by_measure.values()] == [
            400,
            400,
        ]


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_index_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 250)
    monkeypatch.setattr(skew, "MAX_PARTITIONS", 100)
    assert max_partition_rows(index_with_hot_feature(spark).quiet) <= 2 * 250


def test_get_neighbour_ratings_shuffles_ratings_once(spark):
    ratings = generate_sparse_ratings(spark, 1000, 100, one_in=5)
    neighbours_df = spark.range(1000).selectExpr(
        "id % 10 AS target_id", "id AS neighbour_id", "id * 3D AS similarity"
    )
    tracks = spark.range(1000).selectExpr(
        "id % 10 AS target_id", "id div 10 AS track_id"
    )
    columns = ["target_id", "track_id", "neighbour_id", "rating", "similarity"]
    expected = sorted_rows(
        ratings.join(neighbours_df, ratings.user_id == neighbours_df.neighbour_id),
        *columns,
    )
    with shuffling_at_most(spark, ratings.count() + 1.75 * len(expected)):
        assert (
            sorted_rows(
                neighbours.get_neighbour_ratings(ratings, neighbours_df, tracks),
                *columns,
            )
            == expected
        )


def test_hot_composite_keys_are_detected_without_shuffling_every_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 30_000)
    ids = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS seq", "greatest(id, 100000) AS id"
    )
    ratings = ids.selectExpr("seq", "id div 500 AS user_id", "id % 500 AS track_id")
    lookup = checkpoints.save(
        spark.range(10).selectExpr("300L AS user_id", "id AS track_id")
    )
    with shuffling_at_most(spark, 1.2 * 300_000):
        assert (
            max_partition_rows(
                skew.lookup_join(
                    ratings, lookup, ["user_id", "track_id"], how="left_anti"
                )
            )
            < 100_000
        )


def test_low_frequency_entries_are_not_shuffled_when_keys_can_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(checkpoints, "BROADCAST_BYTES", 8 * 2003)
    index = index_with_hot_feature(spark)
    with shuffling_at_most(spark, 0):
        assert len(index.quiet.collect()) == 6000


def test_add_list_features_computes_explanations_once(spark):
    ratings = generate_sparse_ratings(spark, 2, 50, one_in=1)
    supporters = (
        spark.range(20_000)
        .repartition(4)
        .selectExpr("0L AS target_id", "id % 50 AS track_id")
    )
    recs = (
        supporters.groupBy("target_id", "track_id")
        .agg(F.count("*").alias("supporters"))
        .selectExpr(
            "*",
            "1 AS rec_rank",
            "1 AS neighbour_rank",
            "1D AS support",
            "1D AS score",
            "true AS is_hit",
        )
    )
    neighbours_df = spark.range(1).selectExpr("id AS target_id", "1D AS similarity")
    with shuffling_at_most(spark, 1.5 * 20_000):
        assert (
            add_list_features(
                recs.withColumn("already_rated", F.lit(False)),
                ratings,
                neighbours_df,
                neighbours_df,
            ).count()
            == 50
        )
