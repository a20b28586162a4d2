"""Test jobs that update stored tables when they are rerun, reordered or interrupted."""

import pytest

from tests.compare import assert_matches_sql, sorted_rows
from tests.made_up import generate_edge_case_tables, input_frame
from tunekin.operators.upkeep import CurrentRatings, replace_changed_rows
from tunekin.plans import feed_sql
from tunekin.plans.shared_sql import USABLE_EVENTS
from tunekin.sources.inputs import read_input
from tunekin.sources.stored import StoredTable

pytestmark = pytest.mark.side_by_side


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    events = generate_edge_case_tables()["rating_feed"]
    for batch in (events[2::3], events[0::3], events[1::3], events[2::3]):
        current = CurrentRatings(spark, str(tmp_path)).start_from(
            read_input(spark, awkward_dir, "track_ratings")
        )
        current.merge(input_frame(spark, "rating_feed", batch))
    assert_matches_sql(current.read(), feed_sql.CURRENT_RATINGS, awkward_dir)
    quarantine_sql = f"WITH {USABLE_EVENTS} SELECT event_id FROM rating_feed EXCEPT SELECT event_id FROM usable_events"
    assert_matches_sql(
        current.quarantine.read().select("event_id"), quarantine_sql, awkward_dir
    )


def test_replace_changed_rows_deletes_stale_rows(spark, tmp_path):
    old = spark.sql(
        "VALUES (1, 1, 7), (1, 2, 8), (2, 1, 7), (3, 1, 9) AS lists(target_id, rec_rank, track_id)"
    )
    new = old.filter("target_id != 2 AND rec_rank = 1")
    table = StoredTable(spark, str(tmp_path), ["target_id"]).replace(old)
    replace_changed_rows(table, old, new)
    assert sorted_rows(table.read()) == [(1, 1, 7), (3, 1, 9)]
