"""Serve recommendation requests and measure how often a served track is rated soon afterwards.

A user's list is computed on their first request and cached in the output directory, so later requests are lookups.
If that directory holds the output of a run for all users, every request is a cache hit. A directory whose lists were
computed from different ratings is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunekin.functions.numbers import HOUR_US, period_index
from tunekin.operators.candidates import LIST_LENGTH
from tunekin.operators.feed import PAIR, given_ratings
from tunekin.operators.list_store import ListStore
from tunekin.operators.skew import lookup_join, with_prefix_sum
from tunekin.operators.upkeep import lookup_stored_rows
from tunekin.sources.checkpoints import SizedFrame, save
from tunekin.sources.stored import StoredTable
from tunekin.streaming.batches import for_each_batch

_ANSWER_SCHEMA = "request_id bigint, rec_rank bigint, user_id bigint, track_id bigint"
_SERVED_SCHEMA = (
    "user_id bigint, hour bigint, request_id bigint, at bigint, tracks array<bigint>"
)
_FOLLOW_UP_SCHEMA = (
    "user_id bigint, hour bigint, track_id bigint, until bigint, since bigint"
)
_UPTAKE_SCHEMA = (
    "request_id bigint, user_id bigint, served bigint, rated bigint, taken bigint"
)
_USER_HOUR = ["user_id", "hour"]


def answers(requests: DataFrame, store: ListStore) -> DataFrame:
    """Return the user's top `list_size` recommendations for each request, or all of them if `list_size` is null."""
    valid_requests = requests.filter(
        "user_id IS NOT NULL AND (list_size IS NULL OR list_size > 0)"
    )
    users = save(valid_requests.selectExpr("user_id AS target_id").distinct())
    recs = save(
        lookup_stored_rows(store.complete(users).lists, users).withColumnRenamed(
            "target_id", "user_id"
        )
    )
    served = lookup_join(
        valid_requests.select("request_id", "user_id", "list_size"),
        recs,
        ["user_id"],
        fan_out=LIST_LENGTH,
    )
    return served.filter("list_size IS NULL OR rec_rank <= list_size").select(
        "request_id", "rec_rank", *PAIR
    )


def answer_requests(
    requests: DataFrame, ratings: DataFrame, artist_ratings: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Deduplicate requests by `request_id` and append their recommendations to the `answers` table."""
    answers_table = StoredTable(requests.sparkSession, f"{output_dir}/answers").create(
        _ANSWER_SCHEMA
    )
    store = ListStore(output_dir, ratings, artist_ratings)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        answers_table.add(answers(batch, store), batch_id=batch_id)

    return for_each_batch(
        requests.dropDuplicates(["request_id"]), process_batch, output_dir
    )


def maintain_uptake(
    requests: DataFrame,
    feed: DataFrame,
    ratings: DataFrame,
    artist_ratings: DataFrame,
    output_dir: str,
) -> DataStreamWriter:
    """Maintain the `uptake` table: per-request counts of tracks `served`, `rated` within an hour, and both (`taken`).

    Requests and ratings may arrive late, so both are bucketed by user and clock hour, and each batch recomputes the
    affected hours.
    """
    spark = requests.sparkSession
    store = ListStore(output_dir, ratings, artist_ratings)
    served = StoredTable(spark, f"{output_dir}/served", bucket_by=_USER_HOUR).create(
        _SERVED_SCHEMA
    )
    follow_ups = StoredTable(
        spark, f"{output_dir}/follow_ups", bucket_by=_USER_HOUR
    ).create(_FOLLOW_UP_SCHEMA)
    uptake = StoredTable(spark, f"{output_dir}/uptake", ["request_id"]).create(
        _UPTAKE_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = batch.filter("request_id IS NOT NULL")
        tracks = (
            answers(new_requests, store)
            .groupBy("request_id")
            .agg(F.collect_list("track_id").alias("tracks"))
        )
        served.add(
            new_requests.select(*_USER_HOUR, "request_id", "at").join(
                tracks, "request_id", "left"
            ),
            batch_id=batch_id,
        )
        new_follow_ups = _build_follow_ups(batch.filter("request_id IS NULL"))
        follow_ups.add(new_follow_ups, batch_id=batch_id)

        affected_hours = save(
            new_requests.select(*_USER_HOUR)
            .union(new_follow_ups.select(*_USER_HOUR))
            .distinct()
        )
        merged_follow_ups = save(
            _merge_follow_ups(lookup_stored_rows(follow_ups, affected_hours))
        )
        uptake.add(
            _compute_uptake(
                lookup_stored_rows(served, affected_hours), merged_follow_ups
            ),
            batch_id=batch_id,
        )

    def select_with_time(df: DataFrame, time_col: str, *columns: str) -> DataFrame:
        return df.select(
            *columns,
            F.unix_micros(time_col).alias("at"),
            period_index(time_col, HOUR_US).alias("hour"),
        )

    signed_in_requests = requests.filter("user_id IS NOT NULL").dropDuplicates(
        ["request_id"]
    )
    combined = select_with_time(
        signed_in_requests, "requested_at", "user_id", "request_id", "list_size"
    ).unionByName(
        select_with_time(given_ratings(feed), "rated_at", *PAIR),
        allowMissingColumns=True,
    )
    return for_each_batch(combined, process_batch, output_dir)


def _build_follow_ups(events: DataFrame) -> DataFrame:
    """Build the attribution bounds for each user, clock hour and rated track.

    The track counts for that hour's requests made at or before `until`, or at or after `since`. An event is
    attributed to earlier requests in its own clock hour and to those at most an hour old in the previous one.
    """
    same_hour = events.selectExpr(*PAIR, "hour", "at AS until", "NULL AS since")
    previous_hour = events.selectExpr(*PAIR, "hour - 1", "NULL", f"at - {HOUR_US}")
    return _merge_follow_ups(same_hour.union(previous_hour))


def _merge_follow_ups(follow_ups: DataFrame) -> DataFrame:
    return follow_ups.groupBy(*_USER_HOUR, "track_id").agg(
        F.max("until").alias("until"), F.min("since").alias("since")
    )


def _compute_uptake(served: DataFrame, follow_ups: SizedFrame) -> DataFrame:
    """Count the tracks rated after each request with a prefix sum over its hour, avoiding a request-event range join."""
    has_gap = "(until IS NULL OR since IS NULL OR since > until)"
    deltas = follow_ups.frame.selectExpr(
        *_USER_HOUR,
        f"""stack(3,
            hour * {HOUR_US}, int(until IS NOT NULL),
            until + 1, -int({has_gap}),
            since, int({has_gap})) AS (at, step)""",
    ).filter("at IS NOT NULL AND step != 0")
    timeline = served.unionByName(deltas, allowMissingColumns=True)
    # Delta rows have a null `request_id`, so they sort before requests with the same timestamp.
    counts = with_prefix_sum(
        timeline, _USER_HOUR, ["at", "request_id"], F.col("step"), "rated"
    )
    impressions = (
        counts.filter("request_id IS NOT NULL")
        .withColumn("track_id", F.explode_outer("tracks"))
        .drop("tracks")
    )
    expected_rows = (
        None if follow_ups.is_small else follow_ups.rows + LIST_LENGTH * served.count()
    )
    joined = lookup_join(
        impressions,
        follow_ups,
        [*_USER_HOUR, "track_id"],
        how="left",
        expected_rows=expected_rows,
    )
    return joined.groupBy("request_id", "user_id").agg(
        F.count("track_id").alias("served"),
        F.max("rated").alias("rated"),
        F.count_if(F.expr("at <= until OR at >= since")).alias("taken"),
    )
