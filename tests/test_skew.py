"""Test the skew-resistant operators against their single-task equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tunekin.functions.numbers import round_half_up
from tunekin.operators import skew
from tunekin.sources.checkpoints import save


def window_by_key():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture
def rows(spark, large_data_limits):
    """Return a skewed DataFrame in which key 0 holds half of the rows."""
    return spark.range(600).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 41) AS key", "pmod(xxhash64(id), 9) - 4 AS value"
    )


@pytest.mark.parametrize("k", [2, 1001])
def test_top_k(spark, k):
    df = spark.range(2500).selectExpr("id", "id % 2 AS key")
    expected = df.withColumn("rank", F.row_number().over(window_by_key())).filter(
        F.col("rank") <= k
    )
    assert sorted_rows(skew.top_k(df, ["key"], ["id"], k, "rank")) == sorted_rows(
        expected
    )


def test_group_totals_spread_hot_key_across_partitions(rows):
    totals = skew.with_group_totals(rows, ["key"], total=F.sum("value"))
    assert sorted_rows(totals, "id", "total") == sorted_rows(
        rows, "id", F.sum("value").over(Window.partitionBy("key"))
    )
    partition_ids = (
        totals.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
    )
    assert partition_ids.count() > 2


def test_join_in_blocks(rows):
    left = rows.filter("id < 20").selectExpr("key", "id AS left_id")
    joined = skew.join_in_blocks(save(left), rows, ["key"], block_rows=25)
    assert sorted_rows(joined, "left_id", "id") == sorted_rows(
        left.join(rows, "key"), "left_id", "id"
    )


def test_prefix_sum_and_row_index(rows):
    totals = skew.with_prefix_sum(rows, ["key"], ["id"], F.col("value"), "before")
    assert sorted_rows(totals, "id", "before") == sorted_rows(
        rows, "id", F.sum("value").over(window_by_key()) - F.col("value")
    )
    descending = skew.with_row_index(rows, [], [F.desc("id")], "place")
    assert sorted_rows(descending, "id", "place") == [(i, 599 - i) for i in range(600)]


def test_lag_across_chunk_boundaries(rows):
    with_nulls = rows.withColumn("value", F.nullif("value", F.lit(0)))
    actual = skew.with_lag(
        with_nulls, ["key"], F.asc("id"), F.expr("id div 50"), "value", "previous"
    )
    assert sorted_rows(actual, "id", "previous") == sorted_rows(
        with_nulls, "id", F.lag("value").over(window_by_key())
    )


def test_exact_median(rows):
    groups = rows.groupBy("key").agg(F.collect_list("value")).collect()
    expected = sorted((key, statistics.median(values)) for key, values in groups)
    assert sorted_rows(skew.exact_median(rows, ["key"], "value")) == expected


def test_join_top_ranked_rows_returns_full_pages(spark, rows):
    requests = spark.range(1, 4).selectExpr("id * 4 AS wanted")
    joined = skew.join_top_ranked_rows(
        requests, F.col("wanted"), rows, ["id"], page_rows=5
    )
    assert sorted_rows(joined.groupBy("wanted").agg(F.count("*"), F.max("id"))) == [
        (4, 5, 4),
        (8, 10, 9),
        (12, 15, 14),
    ]


def test_round_half_up_matches_spark_round(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 20) for _ in range(2000)]
    values += [(n + 0.5) / 1e6 for n in range(-500, 500)] + [
        0.0,
        -1e-9,
        1e308,
        float("inf"),
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert (
        df.filter(round_half_up(F.col("value"), 6) != F.round("value", 6)).count() == 0
    )
