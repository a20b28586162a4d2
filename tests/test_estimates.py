"""Tests for approximate aggregations and sampling, checked against exact results."""

import pytest

from tests.compare import sorted_rows, sql_row
from tunekin.operators.quality import sample_stratified_targets
from tunekin.operators.statistics import (
    estimate_audiences,
    build_audience_sketches,
    estimate_co_raters,
)
from tunekin.plans import evaluation, statistics
from tunekin.plans.shared_sql import LAST_RATINGS
from tunekin.sources.inputs import read_input
from tunekin.sources.stored import read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    sql = """
    WITH exact AS (
        SELECT artist_id, count(*) AS n, count(DISTINCT user_id) FILTER (by_track) AS a,
               count(DISTINCT user_id) FILTER (NOT by_track) AS b, count(DISTINCT user_id) AS c
        FROM (SELECT artist_id, user_id, true AS by_track FROM track_ratings
              UNION ALL SELECT artist_id, user_id, false FROM artist_ratings) GROUP BY ALL)
    SELECT count(*), count(*) FILTER (rating_rows = n AND abs(track_raters - a) <= 0.05 * a
                                      AND abs(artist_raters - b) <= 0.05 * b AND abs(audience - c) <= 0.05 * c)
    FROM exact FULL JOIN found USING (artist_id)"""
    num_artists, num_accurate = sql_row(
        sql, data_dir, found=statistics.approx_artist_audience(spark, data_dir)
    )
    assert num_accurate == num_artists


def test_merging_audience_sketches_does_not_double_count_users(spark):
    def build_sketches(start, end):
        ratings = spark.range(start, end).selectExpr("id AS user_id", "7L AS artist_id")
        return build_audience_sketches(ratings, ratings.limit(0))

    (estimate,) = estimate_audiences(
        build_sketches(0, 60_000).union(build_sketches(40_000, 100_000))
    ).collect()
    assert (estimate.rating_rows, estimate.artist_raters) == (120_000, 0)
    assert estimate.audience == pytest.approx(100_000, rel=0.05)


def test_co_rater_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""
    WITH {LAST_RATINGS}, exact AS (
        SELECT a.user_id, count(DISTINCT track_id) AS n, count(DISTINCT b.user_id) - 1 AS others
        FROM last_ratings a JOIN last_ratings b USING (track_id) GROUP BY ALL)
    SELECT bool_and(tracks IS NOT DISTINCT FROM n), min(co_raters), avg((abs(co_raters - others) <= 0.1 * others)::INT)
    FROM exact FULL JOIN found USING (user_id)"""
    track_counts_match, min_estimate, accurate_fraction = sql_row(
        sql, data_dir, found=statistics.approx_co_rater_counts(spark, data_dir)
    )
    assert track_counts_match and min_estimate >= 0 and accurate_fraction >= 0.95


def test_co_rater_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    ratings = read_input(spark, sample_dir, "track_ratings")
    duplicated_df = ratings.union(ratings).repartition(5).sortWithinPartitions("rating")
    assert sorted_rows(estimate_co_raters(duplicated_df)) == sorted_rows(
        estimate_co_raters(ratings)
    )


def test_quantile_estimates_are_within_tolerance(spark, data_dir):
    def within_tolerance(p):
        return f"list_contains(sorted[greatest(1, floor({p - 1} * n / 100))::INT:ceil({p + 1} * n / 100)::INT], p{p})"

    sql = f"""
    WITH {LAST_RATINGS},
    exact AS (SELECT artist_id, count(*) AS n, list(rating ORDER BY rating) AS sorted FROM last_ratings GROUP BY ALL)
    SELECT count(*), count(*) FILTER (ratings = n AND {within_tolerance(10)} AND {within_tolerance(50)} AND {within_tolerance(90)})
    FROM exact FULL JOIN found USING (artist_id)"""
    num_artists, num_accurate = sql_row(
        sql, data_dir, found=statistics.approx_rating_quantiles(spark, data_dir)
    )
    assert num_accurate == num_artists


def test_stratified_sample_has_exact_size_per_stratum(spark, data_dir, tmp_path):
    sample_df = evaluation.sample_evaluation_users(
        spark, data_dir, output=str(tmp_path)
    )
    sql = """
    WITH users AS (
        SELECT user_id AS target_id, count(DISTINCT track_id) AS n, floor(log2(n)) AS s FROM track_ratings GROUP BY 1)
    SELECT bool_and(is_right) FROM (
        SELECT count(stratum) = ceil(count(*) / 20) AND bool_and(tracks = n AND stratum = s)
               AND min(stratum_users) = count(*) AS is_right
        FROM users LEFT JOIN drawn USING (target_id) GROUP BY s)"""
    assert sql_row(sql, data_dir, drawn=sample_df) == (True,)
    assert sorted_rows(read_table(spark, f"{tmp_path}/target_users")) == sorted_rows(
        sample_df, "target_id"
    )
    assert sorted_rows(
        sample_stratified_targets(
            read_input(spark, data_dir, "track_ratings").repartition(5)
        )
    ) == sorted_rows(sample_df)


def test_sampling_is_not_biased_towards_low_ids(spark):
    sample_df = sample_stratified_targets(
        spark.range(20_000).selectExpr("id AS user_id", "1 AS track_id")
    )
    assert 430 <= sample_df.filter("target_id < 10000").count() <= 570
