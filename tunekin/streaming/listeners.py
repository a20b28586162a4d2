"""Maintain listener profiles, nearest neighbours and sessions from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunekin.functions.numbers import MINUTE_US, period_index
from tunekin.operators.feed import PAIR, given_ratings, is_usable, standing_events
from tunekin.operators.neighbours import (
    NEIGHBOURS,
    TARGET,
    nearest_neighbours,
    select_top_neighbours,
)
from tunekin.operators.profiles import track_profile
from tunekin.operators.skew import lookup_join, only_keys
from tunekin.operators.upkeep import replace_changed_rows, lookup_stored_rows
from tunekin.sources.checkpoints import SizedFrame, checkpoint, save
from tunekin.sources.stored import StoredTable
from tunekin.streaming.batches import for_each_batch

SESSION_GAP_US = 30 * MINUTE_US

_FEED_SALTS = 64
_NEIGHBOUR_COLUMNS = ["target_id", "neighbour_rank", "neighbour_id", "similarity"]
_SESSION_SCHEMA = "user_id bigint, started_at timestamp, ended_at timestamp, events bigint, tracks bigint, mean_rating double"


def maintain_profiles(
    feed: DataFrame, ratings: DataFrame, targets: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain the `profiles` table: each target's current `rating` per track, with the `event_id` that set it.

    Streaming state holds the latest event per user-track pair, including withdrawals, so stale events have no effect.
    """
    profiles = StoredTable(
        feed.sparkSession, f"{output_dir}/profiles", ["target_id", "track_id"]
    )
    if not profiles.exists():
        initial_profiles = track_profile(ratings, targets).withColumnRenamed(
            "target_rating", "rating"
        )
        profiles.replace(
            initial_profiles.withColumn("event_id", F.lit(None).cast("long"))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.selectExpr(
            "user_id AS target_id", "track_id", "rating", "event_id"
        )
        profiles.add(
            updates.filter("rating IS NOT NULL"),
            removed=updates.filter("rating IS NULL"),
            batch_id=batch_id,
        )

    # Hot keys in a stream are not known in advance, so salt all events unless the targets can be broadcast.
    target_users = save(targets.selectExpr("target_id AS user_id"))
    num_salts = 1 if target_users.is_small else _FEED_SALTS
    target_users = target_users.lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    events = feed.filter(is_usable()).withColumn(
        "salt", F.pmod(F.hash("event_id"), F.lit(num_salts))
    )
    events = events.join(target_users, ["user_id", "salt"], "left_semi")
    latest_events = standing_events(
        events.select(*PAIR, "rated_at", "event_id", "rating")
    )
    return for_each_batch(latest_events, process_batch, output_dir, "update")


def maintain_neighbours(
    feed: DataFrame,
    ratings: DataFrame,
    targets: DataFrame,
    output_dir: str,
    k: int = NEIGHBOURS,
) -> DataStreamWriter:
    """Maintain the `neighbours` table for fixed profiles, appending each incoming rating as a new row for its user.

    Profiles are bucketed by track and by target, and ratings by user, so a batch reads only the affected buckets.
    """
    spark = feed.sparkSession
    new_ratings = (
        given_ratings(feed).dropDuplicates(["event_id"]).select(*PAIR, "rating")
    )
    profiles_by_track = StoredTable(
        spark, f"{output_dir}/profiles_by_track", bucket_by=["track_id"]
    )
    profiles_by_target = StoredTable(
        spark, f"{output_dir}/profiles_by_target", bucket_by=TARGET
    )
    ratings_by_user = StoredTable(
        spark, f"{output_dir}/ratings_by_user", bucket_by=["user_id"]
    )
    neighbours = StoredTable(
        spark, f"{output_dir}/neighbours", TARGET, bucket_by=TARGET
    )
    if not neighbours.exists():
        profile = profiles_by_track.replace(
            profiles_by_target.replace(track_profile(ratings, targets)).read()
        ).read()
        ratings_by_user.replace(
            only_keys(ratings, profile.select("track_id")).select(*new_ratings.columns)
        )
        neighbours.replace(
            nearest_neighbours(ratings_by_user.read(), profile, k).select(
                *_NEIGHBOUR_COLUMNS
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ratings_by_user.add(batch, batch_id=batch_id)
        tracks, users = (
            save(batch.select(column).distinct()) for column in ("track_id", "user_id")
        )
        affected_targets = save(
            lookup_stored_rows(profiles_by_track, tracks).select("target_id").distinct()
        )
        old = checkpoint(lookup_stored_rows(neighbours, affected_targets))
        new = _update_neighbours(
            old,
            ratings_by_user,
            lookup_stored_rows(profiles_by_target, affected_targets),
            users,
            k,
        )
        replace_changed_rows(neighbours, old, new, batch_id)

    return for_each_batch(new_ratings, process_batch, output_dir)


def _update_neighbours(
    old: DataFrame, ratings: StoredTable, profile: DataFrame, users: SizedFrame, k: int
) -> DataFrame:
    """Update the top `k` neighbours by rescoring only the batch's `users`, since no other similarity has changed.

    A negative rating can push a neighbour below users outside the previous top `k`. This shows up as a k-th
    neighbour that is worse than before, and only those targets are recomputed against all ratings.
    """
    rescored = nearest_neighbours(
        checkpoint(lookup_stored_rows(ratings, users)), profile, k
    )
    unchanged = old.join(users.lookup.toDF("neighbour_id"), "neighbour_id", "left_anti")
    merged = checkpoint(
        select_top_neighbours(
            unchanged.unionByName(rescored.drop("n_neighbours")), k
        ).select(*_NEIGHBOUR_COLUMNS)
    )

    def get_cutoff(neighbours: DataFrame, alias: str) -> DataFrame:
        sort_key = F.struct(
            (-F.col("similarity")).alias("distance"), "neighbour_id"
        ).alias(alias)
        return neighbours.filter(F.col("neighbour_rank") == k).select(
            "target_id", sort_key
        )

    cutoffs = get_cutoff(old, "was").join(get_cutoff(merged, "now"), "target_id")
    stale_targets = save(cutoffs.filter("now > was").select("target_id"))
    if not stale_targets.rows:
        return merged
    recomputed = nearest_neighbours(
        ratings.read(), profile.join(stale_targets.lookup, "target_id", "left_semi"), k
    )
    return merged.join(stale_targets.lookup, "target_id", "left_anti").unionByName(
        checkpoint(recomputed.drop("n_neighbours"))
    )


def maintain_sessions(
    feed: DataFrame, output_dir: str, gap_us: int = SESSION_GAP_US
) -> DataStreamWriter:
    """Maintain the `sessions` table, splitting each user's events at inactivity gaps longer than `gap_us`.

    A late event may extend a session or merge two. Only the sessions affected by a batch are re-aggregated.
    """
    spark = feed.sparkSession
    new_events = (
        feed.filter(is_usable())
        .dropDuplicates(["event_id"])
        .select(*PAIR, "rated_at", "rating")
    )
    # Events in the same time slot are less than `gap_us` apart, so a slot never belongs to two sessions.
    new_events = new_events.withColumn("slot", period_index("rated_at", gap_us))
    events = StoredTable(
        spark, f"{output_dir}/events", bucket_by=["user_id", "slot"]
    ).create(new_events.schema)
    sessions = StoredTable(
        spark,
        f"{output_dir}/sessions",
        ["user_id", "started_at"],
        bucket_by=["user_id"],
    )
    sessions.create(_SESSION_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events.add(batch, batch_id=batch_id)
        spans = checkpoint(
            _merge_session_spans(batch, sessions.read_near(batch), gap_us)
        )
        slots = F.explode(
            F.sequence(
                period_index("session_start", gap_us),
                period_index("session_end", gap_us),
            )
        )
        changed = save(
            spans.select("user_id", "session_start", "session_end")
            .distinct()
            .withColumn("slot", slots)
        )
        session_stats = _aggregate_sessions(
            lookup_join(events.read_near(changed.frame), changed, ["user_id", "slot"])
        )
        sessions.add(
            session_stats, removed=spans.filter("NOT is_new"), batch_id=batch_id
        )

    return for_each_batch(new_events, process_batch, output_dir)


def _merge_session_spans(
    batch: DataFrame, sessions: DataFrame, gap_us: int
) -> DataFrame:
    """Return the batch's per-slot spans and the affected stored sessions, each with its merged session bounds.

    Even a very active user has at most two spans per slot, so the window partitions stay small.
    """
    by_slot = batch.groupBy("user_id", "slot")
    new_spans = by_slot.agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at")
    )
    stored_spans = only_keys(sessions, batch.select("user_id"))
    columns = ["user_id", "started_at", "ended_at"]
    spans = new_spans.select(*columns, F.lit(True).alias("is_new")).union(
        stored_spans.select(*columns, F.lit(False))
    )

    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.unix_micros("started_at") - F.unix_micros(previous_end) <= gap_us
    spans = spans.withColumn(
        "opens_at", F.when(is_within_gap, None).otherwise(F.col("started_at"))
    )
    spans = spans.withColumn("session_start", F.max("opens_at").over(user_window))
    session_window = Window.partitionBy("user_id", "session_start")
    spans = spans.withColumn("session_end", F.max("ended_at").over(session_window))
    return spans.withColumn("changed", F.max("is_new").over(session_window)).filter(
        "changed"
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    bounds = [
        F.col("session_start").alias("started_at"),
        F.col("session_end").alias("ended_at"),
    ]
    return events.groupBy("user_id", *bounds).agg(
        F.count("*").alias("events"),
        F.count_distinct("track_id").alias("tracks"),
        F.avg("rating").alias("mean_rating"),
    )
