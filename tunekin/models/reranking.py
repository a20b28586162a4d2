"""Rerank recommended tracks by hit probability, using models trained on holdout hits."""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekin.functions.vectors import dot
from tunekin.operators.profiles import count_track_raters
from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import checkpoint, save

FOLDS = 3
# Convergence tolerance on the relative change in loss. The iteration limit is a safeguard and logs a warning if reached.
TOLERANCE = 1e-6
MAX_ITERATIONS = 200
_REGULARISATION = 0.001

# No feature depends on the rating scale or on the target's held-out rows.
FEATURES = (
    "ln(rec_rank)",
    "ln(neighbour_rank)",
    "ln(supporters)",
    "supporters / n_neighbours",
    "coalesce(try_divide(support, total_similarity), 0)",
    "ln(1 + raters)",
    "supporters / (1 + raters)",
    "sign(score)",
    "ln(profile_size)",
    "ln(n_neighbours)",
)
_EXPLANATION_COLUMNS = ("rec_rank", "neighbour_rank", "supporters", "support", "score")


def add_list_features(
    explained: DataFrame, train: DataFrame, neighbours: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add `features` and the target's `fold` to recommendations that have explanation columns and an `is_hit` label."""
    neighbour_stats = neighbours.groupBy("target_id")
    neighbour_stats = neighbour_stats.agg(
        F.count("*").alias("n_neighbours"),
        F.sum(F.abs("similarity")).alias("total_similarity"),
    )
    profile_sizes = profile.groupBy("target_id").agg(F.count("*").alias("profile_size"))
    # Checkpoint because a large lookup join scans its input twice and would recompute the explanations each time.
    df = checkpoint(
        explained.select(
            "target_id", "track_id", "is_hit", "already_rated", *_EXPLANATION_COLUMNS
        )
    )
    df = lookup_join(
        df, save(count_track_raters(train)), ["track_id"], how="left"
    ).fillna(0, ["raters"])
    df = df.join(neighbour_stats, "target_id").join(profile_sizes, "target_id")
    with_features = df.selectExpr(
        "target_id",
        "track_id",
        "rec_rank",
        "is_hit",
        "already_rated",
        f"int(pmod(xxhash64(target_id), {FOLDS})) AS fold",
        f"array({', '.join(FEATURES)}) AS features",
    )
    return checkpoint(with_features)


def fit_hit_models(
    df: DataFrame, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit one logistic model (`intercept`, `weights`) per `fold`, training only on targets from the other folds."""
    # A track already in the profile cannot be held out, so it carries no training signal.
    examples = df.filter("NOT already_rated")
    one_row = df.sparkSession.range(1, numPartitions=1)
    models = []
    for fold in range(FOLDS):
        intercept, weights = _fit(
            examples.filter(F.col("fold") != fold), tolerance, max_iterations
        )
        models.append(one_row.select(F.lit(fold), F.lit(intercept), F.lit(weights)))
    return reduce(DataFrame.union, models).toDF("fold", "intercept", "weights")


def _fit(
    examples: DataFrame, tolerance: float, max_iterations: int
) -> tuple[float, list[float]]:
    """Fit the intercept and weights. If either class is missing, fall back to constant smoothed log-odds."""
    hits, misses = examples.selectExpr(
        "count_if(is_hit)", "count_if(NOT is_hit)"
    ).first()
    if not (hits and misses):
        return math.log((hits + 1) / (misses + 1)), [0.0] * len(FEATURES)
    labelled = examples.select(
        array_to_vector("features"), F.col("is_hit").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(
        regParam=_REGULARISATION, maxIter=max_iterations, tol=tolerance
    ).fit(labelled)
    if model.summary.totalIterations >= max_iterations:
        logging.getLogger(__name__).warning(
            "A hit model had not converged after %d iterations", max_iterations
        )
    return model.intercept, model.coefficients.toArray().tolist()


def rerank(df: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each recommendation's `hit_chance` with its fold's model, and assign `new_rank` by that probability."""
    odds_against = F.exp(-F.col("intercept") - dot(F.col("weights"), F.col("features")))
    probability = F.when(F.col("already_rated"), 0.0).otherwise(1 / (1 + odds_against))
    scored = df.join(F.broadcast(models), "fold").select(
        "target_id",
        "track_id",
        F.col("rec_rank").alias("old_rank"),
        "is_hit",
        probability.alias("hit_chance"),
    )
    rank_window = Window.partitionBy("target_id").orderBy(
        F.desc("hit_chance"), "old_rank"
    )
    return scored.withColumn("new_rank", F.row_number().over(rank_window).cast("long"))
