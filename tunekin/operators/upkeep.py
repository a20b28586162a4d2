"""Incremental updates to stored results. Each change is a single commit and is safe to retry after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.operators.feed import PAIR, is_usable, standing_events
from tunekin.operators.profiles import last_ratings
from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import SizedFrame, save
from tunekin.sources.stored import StoredTable


class CurrentRatings:
    """Each user's current rating per track, stored under `folder` and updated one feed batch at a time.

    A withdrawn rating remains as a tombstone (a null rating with its event), so an older event cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.pairs = StoredTable(
            spark, f"{folder}/current_ratings", PAIR, bucket_by=PAIR
        )
        self.quarantine = StoredTable(spark, f"{folder}/ignored_events", ["event_id"])

    def start_from(self, ratings: DataFrame) -> CurrentRatings:
        """Initialise the table from `ratings` if it does not already exist."""
        if not self.pairs.exists():
            null_event_cols = {
                "rated_at": F.lit(None).cast("timestamp"),
                "event_id": F.lit(None).cast("long"),
                "artist_id": F.lit(None).cast("long"),
            }
            initial_ratings = (
                last_ratings(ratings)
                .drop("seq")
                .withColumnRenamed("artist_id", "stored_artist_id")
            )
            self.pairs.replace(initial_ratings.withColumns(null_event_cols))
        return self

    def merge(self, batch: DataFrame) -> CurrentRatings:
        """Upsert a batch of events and quarantine the invalid ones. Only changed user-track pairs are written."""
        self.quarantine.add(batch.filter(~is_usable()).distinct())
        latest_events = save(
            standing_events(batch.filter(is_usable()).drop("received_at"))
        )
        self.pairs.add(
            filter_newer_events(latest_events, self.pairs, "stored_artist_id")
        )
        return self

    def read(self) -> DataFrame:
        artist_id = F.coalesce("artist_id", "stored_artist_id").alias("artist_id")
        return (
            self.pairs.read()
            .filter("rating IS NOT NULL")
            .select(*PAIR, artist_id, "rating", "rated_at")
        )


def lookup_stored_rows(table: StoredTable, keys: SizedFrame) -> DataFrame:
    """Return the rows of `table` matching the distinct `keys`, using bucket pruning to limit the read."""
    return lookup_join(
        table.read_near(keys.frame), keys, keys.frame.columns, how="left_semi"
    )


def filter_newer_events(
    events: SizedFrame, table: StoredTable, *stored_cols: str
) -> DataFrame:
    """Keep the `events` (one per pair) newer than any stored for their pair, adding `stored_cols` from `table`."""
    version = F.struct("rated_at", "event_id")
    stored = table.read_near(events.frame).join(events.lookup, PAIR, "left_semi")
    joined = events.frame.join(
        stored.select(*PAIR, *stored_cols, version.alias("applied")), PAIR, "left"
    )
    return joined.filter(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )


def replace_changed_rows(
    table: StoredTable, old: DataFrame, new: DataFrame, batch_id: int | None = None
) -> None:
    """Replace the table's `old` rows with `new`, rewriting all rows of each changed key and skipping unchanged keys."""
    row_counts = old.unionByName(new).groupBy(*new.columns).count()
    changed_keys = save(
        row_counts.filter(F.col("count") == 1).select(*table.key).distinct()
    )
    if changed_keys.rows:
        table.add(
            new.join(changed_keys.lookup, table.key, "left_semi"),
            removed=changed_keys.frame,
            batch_id=batch_id,
        )


def compute_rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `old_rank` and `new_rank` per target and track. A rank is null if the track is absent from that list."""
    old_ranks = old.withColumnRenamed("rec_rank", "old_rank")
    new_ranks = new.withColumnRenamed("rec_rank", "new_rank")
    return old_ranks.join(new_ranks, ["target_id", "track_id"], "full")
