"""Descriptive statistics for the ratings: matrix summaries, track catalogue, suspicious users and audience sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekin.functions.numbers import round_half_up
from tunekin.operators.profiles import last_ratings, rated_pairs
from tunekin.operators.skew import exact_median, top_k
from tunekin.operators.tiles import TILE, Tiles
from tunekin.sources.checkpoints import checkpoint, save

BULK_MEDIAN_MULTIPLIER = 20
REPEAT_ROWS_THRESHOLD = 10
CONSTANT_RATING_TRACKS_THRESHOLD = 20

# Log2 of the HyperLogLog register counts. The standard errors are 1.2% and 2.3%, respectively.
_AUDIENCE_SKETCH_LG_K = 13
_CO_RATER_SKETCH_LG_K = 11
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def summarise_rating_matrices(
    ratings: DataFrame, artist_ratings: DataFrame
) -> DataFrame:
    """Summarise the size, density, repeat ratings, skew and rating scale of both inputs, one row per `source`."""
    all_ratings = ratings.selectExpr(
        "'track' AS source", "user_id", "track_id AS item_id", "rating"
    ).union(artist_ratings.selectExpr("'artist'", "user_id", "artist_id", "rating"))
    pairs = checkpoint(
        _aggregate_pair_ratings(all_ratings, "source", "user_id", "item_id")
    )
    totals = pairs.groupBy("source").agg(
        F.sum("rows").alias("rating_rows"),
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("low") < F.col("high")).alias("changed_pairs"),
        F.min("low").alias("min_rating"),
        F.max("high").alias("max_rating"),
    )

    def summarise_axis(axis: str) -> DataFrame:
        sizes = pairs.groupBy("source", f"{axis}_id").agg(F.sum("rows").alias("rows"))
        return sizes.groupBy("source").agg(
            F.count("*").alias(f"n_{axis}s"), F.max("rows").alias(f"max_{axis}_rows")
        )

    summary = ratings.sparkSession.sql(
        "VALUES ('track'), ('artist') AS sources(source)"
    )
    for stats in (
        totals,
        summarise_axis("user"),
        summarise_axis("item"),
        exact_median(all_ratings, ["source"], "rating"),
    ):
        summary = summary.join(stats, "source", "left")
    count_cols = ["rating_rows", "n_users", "n_items", "n_pairs", "changed_pairs"]
    max_cols = ["max_user_rows", "max_item_rows"]
    density = "try_divide(n_pairs, double(n_users) * n_items) AS density"
    return summary.fillna(0, count_cols + max_cols).selectExpr(
        "source",
        *count_cols,
        density,
        *max_cols,
        "min_rating",
        "median AS median_rating",
        "max_rating",
    )


def build_artist_charts(
    ratings: DataFrame, n: int = 10, prior_raters: int = 10
) -> DataFrame:
    """Return each artist's top `n` tracks by Bayesian average, weighting the global mean as `prior_raters` ratings."""
    tracks = last_ratings(ratings).groupBy("artist_id", "track_id")
    tracks = tracks.agg(F.count("*").alias("raters"), F.sum("rating").alias("total"))
    tracks = save(tracks, mean=F.sum("total") / F.sum("raters"))
    score = (F.col("total") + prior_raters * (tracks.metrics["mean"] or 0.0)) / (
        F.col("raters") + prior_raters
    )
    order_by = [round_half_up(F.col("score"), 9).desc(), "track_id"]
    charts = top_k(
        tracks.frame.withColumn("score", score),
        ["artist_id"],
        order_by,
        n,
        "chart_rank",
    )
    return charts.select("artist_id", "chart_rank", "track_id", "raters", "score")


def build_track_catalogue(ratings: DataFrame) -> DataFrame:
    """Map each track to its most frequently credited `artist_id`, breaking ties by the latest credit."""
    credits = ratings.groupBy("track_id", "artist_id").agg(
        F.count("*").alias("rows"), F.max("seq").alias("seq")
    )
    return credits.groupBy("track_id").agg(
        F.max_by("artist_id", F.struct("rows", "seq")).alias("artist_id"),
        F.count("*").alias("artists"),
        F.sum("rows").alias("rating_rows"),
        (F.sum("rows") - F.max("rows")).alias("conflicting_rows"),
    )


def find_suspicious_raters(ratings: DataFrame) -> DataFrame:
    """Return users who rate in bulk, rate the same track repeatedly, or give every track the same rating."""
    users = (
        _aggregate_pair_ratings(ratings, "user_id", "track_id")
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rating_rows"),
            F.count("*").alias("tracks"),
            (F.max("rows") >= REPEAT_ROWS_THRESHOLD).alias("is_repeater"),
            (
                (F.count("*") >= CONSTANT_RATING_TRACKS_THRESHOLD)
                & (F.min("low") == F.max("high"))
            ).alias("is_flat"),
        )
    )
    users = checkpoint(users)
    is_bulk = F.col("tracks") > BULK_MEDIAN_MULTIPLIER * (
        exact_median(users, [], "tracks").first().median or 0.0
    )
    flagged = users.select(
        "user_id",
        "rating_rows",
        "tracks",
        is_bulk.alias("is_bulk"),
        "is_repeater",
        "is_flat",
    )
    return flagged.filter("is_bulk OR is_repeater OR is_flat")


def estimate_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Estimate `p10`, `p50` and `p90` of the latest track ratings for each artist."""
    quantiles = F.percentile_approx(
        "rating", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    ).alias("quantiles")
    artist_stats = (
        last_ratings(ratings)
        .groupBy("artist_id")
        .agg(F.count("*").alias("ratings"), quantiles)
    )
    return artist_stats.selectExpr(
        "artist_id",
        "ratings",
        "quantiles[0] AS p10",
        "quantiles[1] AS p50",
        "quantiles[2] AS p90",
    )


def build_audience_sketches(ratings: DataFrame, artist_ratings: DataFrame) -> DataFrame:
    """Build a mergeable HLL `sketch` of users per artist and `source`. Sketches from later loads can be appended."""
    artist_users = ratings.selectExpr(
        "artist_id", "'track' AS source", "user_id"
    ).union(artist_ratings.selectExpr("artist_id", "'artist'", "user_id"))
    sketch = F.hll_sketch_agg("user_id", _AUDIENCE_SKETCH_LG_K).alias("sketch")
    return artist_users.groupBy("artist_id", "source").agg(
        F.count("*").alias("rating_rows"), sketch
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct user count, per source and across both sources."""
    return sketches.groupBy("artist_id").agg(
        F.sum("rating_rows").alias("rating_rows"),
        _estimate_distinct_users(
            F.when(F.col("source") == "track", F.col("sketch"))
        ).alias("track_raters"),
        _estimate_distinct_users(
            F.when(F.col("source") == "artist", F.col("sketch"))
        ).alias("artist_raters"),
        _estimate_distinct_users(F.col("sketch")).alias("audience"),
    )


def estimate_co_raters(ratings: DataFrame) -> DataFrame:
    """Estimate each user's number of `co_raters` by merging the bounded-size HLL sketches of their tracks."""
    pairs = save(rated_pairs(ratings))
    sketch = F.hll_sketch_agg("user_id", _CO_RATER_SKETCH_LG_K).alias("sketch")
    track_sketches = save(
        pairs.frame.groupBy("track_id").agg(F.count("*").alias("raters"), sketch)
    )
    # A sketch uses four bytes per rater while sparse, then one byte per register once it becomes dense.
    num_registers = 2**_CO_RATER_SKETCH_LG_K
    sketch_bytes = F.expr(
        f"IF(count <= {num_registers * 3 // 32}, 4 * count, {num_registers})"
    )
    with Tiles(pairs, "user_id", "track_id", sketch_bytes) as tiles:
        return checkpoint(tiles.join(_co_raters_from_sketches, track_id=track_sketches))


def _co_raters_from_sketches(sketches: DataFrame, user: list[str]) -> DataFrame:
    aggregates = {
        "tracks": F.count("*"),
        "raters": F.max("raters"),
        "sketch": F.hll_union_agg("sketch"),
    }
    if TILE in user:
        # A window reuses the tile's existing sort order, whereas groupBy would sort all the sketches.
        window = Window.partitionBy(*user).orderBy("track_id")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        agg_cols = [
            expr.over(unbounded_window).alias(name) for name, expr in aggregates.items()
        ]
        users = sketches.select(
            *user, *agg_cols, F.row_number().over(window).alias("place")
        ).filter("place = 1")
    else:
        users = sketches.groupBy(*user).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    return users.select(
        "user_id",
        "tracks",
        (F.greatest(_estimate_cardinality(F.col("sketch")), "raters") - 1).alias(
            "co_raters"
        ),
    )


def _aggregate_pair_ratings(ratings: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row count (`rows`) and the minimum (`low`) and maximum (`high`) rating per key."""
    rating_bounds = [F.min("rating").alias("low"), F.max("rating").alias("high")]
    return ratings.groupBy(*key_cols).agg(F.count("*").alias("rows"), *rating_bounds)


def _estimate_distinct_users(sketch: Column) -> Column:
    """Merge a group's HLL sketches and estimate the distinct user count."""
    return _estimate_cardinality(F.hll_union_agg(sketch))


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself to discard its running estimate, which depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
