"""Build user rating profiles. Repeated ratings are deduplicated by keeping the row with the highest `seq`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import SizedFrame, save
from tunekin.sources.inputs import (
    first_incomplete_row,
    is_incomplete,
    raise_if_incomplete,
)

# Pass a SizedFrame to avoid recounting targets whose row count is already known.
Targets = DataFrame | SizedFrame


def last_ratings(ratings: DataFrame, item_col: str = "track_id") -> DataFrame:
    """Return the latest row for each user and `item_col`, keeping all columns."""
    value_cols = [
        column for column in ratings.columns if column not in ("user_id", item_col)
    ]
    return ratings.groupBy("user_id", item_col).agg(
        *[F.max_by(column, "seq").alias(column) for column in value_cols]
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `track_id`) pairs, regardless of rating."""
    return ratings.select("user_id", "track_id").distinct()


def count_track_raters(ratings: DataFrame) -> DataFrame:
    """Count the distinct users (`raters`) who rated each track."""
    return rated_pairs(ratings).groupBy("track_id").agg(F.count("*").alias("raters"))


def select_target_rows(ratings: DataFrame, targets: Targets) -> DataFrame:
    """Filter `ratings` to the target users and rename `user_id` to `target_id`."""
    sized_targets = (
        targets
        if isinstance(targets, SizedFrame)
        else SizedFrame(targets, targets.count())
    )
    return lookup_join(
        ratings.withColumnRenamed("user_id", "target_id"),
        sized_targets,
        ["target_id"],
        how="left_semi",
    )


def select_validated_target_rows(
    name: str, ratings: DataFrame, targets: SizedFrame
) -> DataFrame:
    """Filter input `name` to the target users and validate it in one scan. Raise if any user's row is incomplete."""
    target_flags = SizedFrame(
        targets.frame.selectExpr("target_id AS user_id", "true AS is_target"),
        targets.rows,
    )
    filtered = lookup_join(ratings, target_flags, ["user_id"], how="left").filter(
        F.col("is_target") | is_incomplete(ratings)
    )
    target_rows = save(
        filtered.select(*ratings.columns), offender=first_incomplete_row(ratings)
    )
    raise_if_incomplete(name, target_rows.metrics["offender"])
    return target_rows.frame


def track_profile(train: DataFrame, targets: Targets) -> DataFrame:
    """Return the (`target_id`, `track_id`, `target_rating`) profiles used to compute user similarity."""
    target_rows = select_target_rows(train, targets)
    return target_rows.groupBy("target_id", "track_id").agg(
        F.max_by("rating", "seq").alias("target_rating")
    )


def artist_profile(artist_ratings: DataFrame, targets: Targets) -> DataFrame:
    """Return the (`target_id`, `artist_id`, `affinity`) profiles used to rank the neighbours' tracks."""
    target_rows = select_target_rows(artist_ratings, targets)
    return target_rows.groupBy("target_id", "artist_id").agg(
        F.max_by("rating", "seq").alias("affinity")
    )


def build_completed_artist_profiles(
    ratings: DataFrame, artist_ratings: DataFrame
) -> DataFrame:
    """Compute user-artist `affinity`: the explicit rating (`stated`), or else the mean track rating (`implied`)."""
    track_ratings = last_ratings(ratings).select("user_id", "artist_id", "rating")
    explicit_ratings = last_ratings(artist_ratings, "artist_id").select(
        "user_id", "artist_id", F.col("rating").alias("stated")
    )
    grouped = track_ratings.unionByName(
        explicit_ratings, allowMissingColumns=True
    ).groupBy("user_id", "artist_id")
    profiles = grouped.agg(
        F.max("stated").alias("stated"),
        F.count("rating").alias("tracks"),
        F.avg("rating").alias("implied"),
    )
    return profiles.withColumn("affinity", F.coalesce("stated", "implied"))


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's full rating history into a `tracks` array, ordered by `seq` and without deduplication.

    This nested view is for export only. Row size grows with the user's history, so no other operator depends on it.
    """
    history = F.sort_array(
        F.collect_list(F.struct("seq", "track_id", "artist_id", "rating"))
    )
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), history.alias("tracks")
    )
