"""Hold out some of each target's tracks, and count how many of them are recommended.

A held-out track is removed only from that target's profile. A target keeps all their rows when serving as another
user's neighbour, so a target's result does not depend on which other users are targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.profiles import Targets, select_target_rows
from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import checkpoint, save


def holdout_tracks(ratings: DataFrame, targets: Targets) -> DataFrame:
    """Return (`target_id`, `track_id`) for tracks rated at any even `seq`, about half of each target's tracks."""
    return (
        select_target_rows(ratings.filter(F.col("seq") % 2 == 0), targets)
        .select("target_id", "track_id")
        .distinct()
    )


def training_ratings(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return `ratings` without any of a target's rows for their held-out tracks."""
    holdout_keys = save(holdout.select(F.col("target_id").alias("user_id"), "track_id"))
    return lookup_join(
        ratings, holdout_keys, ["user_id", "track_id"], how="left_anti"
    ).select(*ratings.columns)


def split_profile(
    ratings: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the targets' training profile and held-out tracks, both with `target_rating`, from a single scan."""
    profile, holdout = split_profile_by_fold(ratings, targets, folds=2, only=[0])
    return profile.drop("fold"), holdout.drop("fold")


def split_profile_by_fold(
    ratings: DataFrame,
    targets: DataFrame,
    folds: int,
    only: Sequence[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return profiles and held-out tracks per `fold`. Fold f holds out tracks with any row where `seq % folds == f`."""
    fold_ratings = select_target_rows(ratings, targets).withColumn(
        "fold", F.explode(F.lit(list(only or range(folds))))
    )
    tracks = fold_ratings.groupBy("target_id", "fold", "track_id").agg(
        F.max_by("rating", "seq").alias("target_rating"),
        F.bool_or(F.pmod("seq", F.lit(folds)) == F.col("fold")).alias("hidden"),
    )
    tracks = checkpoint(tracks)
    return tracks.filter("NOT hidden").drop("hidden"), tracks.filter("hidden").drop(
        "hidden"
    )


def flag_members(
    df: DataFrame, members: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in `members`. Keys in `members` must be unique."""
    flagged = df.join(
        members.select(*join_keys, F.lit(True).alias(flag_col)), list(join_keys), "left"
    )
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def mark_hits(recs: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add `is_hit`: whether the track was held out for its target, regardless of its rating."""
    return flag_members(recs, holdout, ["target_id", "track_id"], "is_hit")


def holdout_hits(recs: DataFrame, holdout: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `held_out`, `recommended` and `hits` counts for each row of `targets`, whose columns identify a list."""
    key_cols = targets.columns
    recommended = recs.select(*key_cols, "track_id", F.lit(True).alias("listed"))
    held_out = holdout.select(*key_cols, "track_id", F.lit(True).alias("hidden"))
    counts = (
        recommended.join(held_out, [*key_cols, "track_id"], "full")
        .groupBy(*key_cols)
        .agg(
            F.count("hidden").alias("held_out"),
            F.count("listed").alias("recommended"),
            F.count_if(F.col("listed") & F.col("hidden")).alias("hits"),
        )
    )
    return targets.join(counts, key_cols, "left").fillna(
        0, ["held_out", "recommended", "hits"]
    )
