"""Test that streaming jobs match the batch result despite out-of-order input and a mid-run restart."""

from collections import defaultdict

import pytest

from tests.compare import assert_matches_sql, sorted_rows
from tests.made_up import (
    timestamp_at,
    generate_edge_case_tables,
    with_seq,
    write_tables,
)
from tunekin import read_table
from tunekin.plans import streams, streams_sql
from tunekin.sources import stored
from tunekin.sources.inputs import read_inputs, stream_input
from tunekin.streaming.batches import run_available_now
from tunekin.streaming.listeners import maintain_neighbours, maintain_sessions
from tunekin.streaming.tracks import maintain_track_scores

pytestmark = pytest.mark.side_by_side

STREAMED_TABLES = ("track_rating_lines", "rating_feed", "list_requests")


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(stored, "BUCKET_ROWS", 60)


@pytest.mark.parametrize(
    ("job", "sql", "first_table"),
    [
        (streams.stream_load_rating_lines, streams_sql.VALID_TRACK_LINES, "ratings"),
        (streams.stream_target_profiles, streams_sql.CURRENT_PROFILES, "profiles"),
        (
            streams.stream_top_neighbours,
            streams_sql.CURRENT_NEIGHBOURS,
            "ratings_by_user",
        ),
        (streams.stream_rating_sessions, streams_sql.RATING_SESSIONS, "events"),
        (streams.stream_track_scores, streams_sql.TRACK_SCORES, "standing_ratings"),
        (streams.stream_trending_tracks, streams_sql.TRENDING_CHARTS, "charts"),
        (streams.stream_answer_requests, streams_sql.REQUEST_ANSWERS, "answers"),
        (streams.stream_recommendation_uptake, streams_sql.REQUEST_UPTAKE, "served"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_batch_result_after_late_data_and_restart(
    spark, tmp_path, stopped, job, sql, first_table
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "output")
    first_half = {
        name: rows[::2] if name in STREAMED_TABLES else rows
        for name, rows in tables.items()
    }
    data_dir = write_tables(tmp_path / "input", first_half)
    job(spark, data_dir, output_dir)
    write_tables(data_dir, {name: tables[name][1::2] for name in STREAMED_TABLES})
    with stopped("after", f"{output_dir}/{first_table}"):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


class TestOneEvent:
    @pytest.fixture
    def shares_read(self, monkeypatch):
        """Record the fraction of files read by each scan of bucketed parts, keyed by table path."""
        fractions = defaultdict(list)
        scan = stored.StoredTable._scan

        def recording_scan(table, version, parts, buckets):
            df = scan(table, version, parts, buckets)
            if any(part.buckets > 2 for part in parts):
                fractions[table.path].append(
                    len(df.inputFiles())
                    / len(scan(table, version, parts, None).inputFiles())
                )
            return df

        monkeypatch.setattr(stored.StoredTable, "_scan", recording_scan)
        return fractions

    @pytest.mark.parametrize("table", ["standing_ratings", "events", "ratings_by_user"])
    def test_reads_only_its_buckets(self, spark, tmp_path, shares_read, table):
        data_dir = write_tables(tmp_path, generate_edge_case_tables())
        output_dir = f"{tmp_path}/output"
        feed = stream_input(spark, data_dir, "rating_feed")
        writers = {
            "standing_ratings": lambda: maintain_track_scores(feed, output_dir),
            "events": lambda: maintain_sessions(feed, output_dir),
            "ratings_by_user": lambda: maintain_neighbours(
                feed,
                *read_inputs(spark, data_dir, "track_ratings", "target_users"),
                output_dir,
            ),
        }
        run_available_now(writers[table]())
        shares_read[f"{output_dir}/{table}"].clear()
        write_tables(
            data_dir,
            {
                "rating_feed": [
                    (5000, 77, 1, 1, 60.0, timestamp_at(9000), timestamp_at(9000))
                ]
            },
        )
        run_available_now(writers[table]())
        assert 0 < max(shares_read[f"{output_dir}/{table}"]) < 0.4


def test_state_is_consistent_after_batch_replay(spark, tmp_path, stopped):
    def ingest_events(*events):
        feed = [
            (minute, 1, 7, 1, rating, timestamp_at(minute), timestamp_at(999))
            for minute, rating in events
        ]
        data_dir = write_tables(tmp_path, {"rating_feed": feed})
        return streams.stream_rating_sessions(spark, data_dir, f"{tmp_path}/output")

    with stopped("after", f"{tmp_path}/output/sessions"):
        ingest_events((0, 10.0), (60, 30.0))
    assert read_table(spark, f"{tmp_path}/output/sessions").count() == 2
    # One event is a duplicate, and a late rating deletion exactly 30 minutes from both sessions merges them.
    assert sorted_rows(
        ingest_events((0, 10.0), (30, None)), "events", "tracks", "mean_rating"
    ) == [(3, 1, 20.0)]


def test_next_candidate_enters_top_k_when_neighbour_similarity_drops(spark, tmp_path):
    tables = {
        "track_ratings": with_seq([(30, 7, 1, 90.0), (1, 7, 1, 80.0), (2, 7, 1, 70.0)]),
        "target_users": [(30,)],
        "rating_feed": [(1, 1, 7, 1, -50.0, timestamp_at(0), timestamp_at(0))],
    }
    data_dir = write_tables(tmp_path, tables)
    ratings, targets = read_inputs(spark, data_dir, "track_ratings", "target_users")
    run_available_now(
        maintain_neighbours(
            stream_input(spark, data_dir, "rating_feed"),
            ratings,
            targets,
            f"{tmp_path}/output",
            k=1,
        )
    )
    assert sorted_rows(read_table(spark, f"{tmp_path}/output/neighbours")) == [
        (30, 1, 2, 140.0)
    ]
