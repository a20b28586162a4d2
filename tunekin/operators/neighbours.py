"""Find the users most similar to each target.

A profile has `target_id`, `track_id` and `target_rating`. Any additional column, such as a fold, becomes part of
the profile key, so a target can have several profiles, each with its own neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekin.functions.correlation import (
    correlation_from_moments,
    merge_moments,
    moments,
)
from tunekin.functions.measures import COSINE, JACCARD, OVERLAP, Measure
from tunekin.functions.numbers import round_half_up
from tunekin.functions.sieves import might_contain, bloom_filter_agg
from tunekin.operators.pairing import (
    CROWD,
    ItemIndex,
    Pairing,
    count_partners,
    aggregate_shared_entries,
)
from tunekin.operators.profiles import last_ratings
from tunekin.operators.search import find_top_matches, exclude_self
from tunekin.operators.skew import (
    lookup_join,
    only_keys,
    salted_join,
    repartition_for_fan_out,
    top_k,
    with_group_totals,
)
from tunekin.sources.checkpoints import SizedFrame, checkpoint, save, ensure_sized

NEIGHBOURS = 100
TARGET = ("target_id",)
# A row with a Bloom filter takes as much space as this many ordinary rows.
_BLOOM_FILTER_ROWS = 5

Raters = DataFrame | ItemIndex


def build_rater_index(ratings: DataFrame) -> ItemIndex:
    """Index `ratings` for reuse across calls to `nearest_neighbours`."""
    return ItemIndex(_as_items(ratings))


def nearest_neighbours(
    ratings: Raters,
    profile: DataFrame,
    k: int = NEIGHBOURS,
    crowd: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return each target's `k` most similar users: `neighbour_rank`, `neighbour_id`, `similarity` and `n_neighbours`.

    Equivalent to running `get_co_ratings`, `compute_user_similarity` and `select_top_neighbours` on all user pairs,
    but avoids pairing every target of a popular track with all its raters. `crowd` and `exact` tune the search.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be at least 1, not {k}")
    return _neighbours(_pairing(ratings, profile, crowd), OVERLAP, k, exact)


def normalised_neighbours(
    ratings: DataFrame, profile: DataFrame, k: int = NEIGHBOURS
) -> dict[str, DataFrame]:
    """Return "jaccard" and "cosine" neighbours from the latest ratings. Neither measure favours heavy raters."""

    def with_norms(
        rows: DataFrame, group_cols: Sequence[str], rating_col: str
    ) -> DataFrame:
        l2_norm = F.sqrt(F.sum(F.col(rating_col) * F.col(rating_col)))
        return with_group_totals(
            rows, group_cols, tracks=F.count("*").cast("double"), length=l2_norm
        )

    key_cols = _profile_key_columns(profile)
    queries = with_norms(profile, key_cols, "target_rating").withColumnRenamed(
        "track_id", "feature"
    )
    items = with_norms(
        checkpoint(last_ratings(ratings).drop("seq", "artist_id")),
        ["user_id"],
        "rating",
    )
    items = checkpoint(items).withColumnsRenamed(
        {"user_id": "item_id", "track_id": "feature"}
    )
    jaccard_pairing = Pairing(
        queries.withColumns({"weight": F.lit(1.0), "query_norm": F.col("tracks")}),
        items.withColumns({"value": F.lit(1.0), "item_norm": F.col("tracks")}),
        key_cols,
    )
    cosine_pairing = Pairing(
        queries.withColumnsRenamed({"target_rating": "weight", "length": "query_norm"}),
        items.withColumnsRenamed({"rating": "value", "length": "item_norm"}),
        key_cols,
    )
    return {
        "jaccard": _neighbours(jaccard_pairing, JACCARD, k),
        "cosine": _neighbours(cosine_pairing, COSINE, k),
    }


def pearson_neighbours(
    ratings: DataFrame, profile: DataFrame, k: int = NEIGHBOURS, min_shared: int = 3
) -> DataFrame:
    """Return the `k` users whose latest ratings have the highest positive Pearson correlation with each target's.

    Means are taken over the shared tracks, so a generous and a strict rater can correlate perfectly. Ties go to the
    pair with more `shared_tracks`, then to the lower id.
    """
    pairing = _pairing(checkpoint(last_ratings(ratings)), profile)
    partial_moments = exclude_self("target_id").keep(
        aggregate_shared_entries(pairing, min_shared, moments("weight", "value"))
    )
    merged = partial_moments.select(
        "target_id",
        "item_id",
        merge_moments(F.col("quiet"), F.col("crowded")).alias("moments"),
    )
    pairs = merged.withColumn("correlation", correlation_from_moments(F.col("moments")))
    pairs = pairs.selectExpr(
        "target_id",
        "item_id AS neighbour_id",
        "moments.n AS shared_tracks",
        "correlation",
    )
    rounded_correlation = round_half_up(F.col("correlation"), 9)
    correlated = pairs.filter(
        (F.col("shared_tracks") >= min_shared) & (F.col("correlation") >= 0.5e-9)
    )
    top_pairs = top_k(
        correlated,
        TARGET,
        [rounded_correlation.desc(), F.desc("shared_tracks"), "neighbour_id"],
        k,
        "neighbour_rank",
    )
    correlation = F.least("correlation", F.lit(1.0)).alias("correlation")
    return top_pairs.select(
        "target_id", "neighbour_rank", "neighbour_id", "shared_tracks", correlation
    )


def neighbours_with_co_raters(
    ratings: DataFrame, profile: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the result of `nearest_neighbours`, plus the exact number of `co_raters` they were chosen from.

    The profile must come from `ratings`, because the count assumes it includes the target and subtracts one.
    """
    pairing = _pairing(ratings, profile)
    counts = count_partners(pairing).select(
        *pairing.by, (F.col("partners") - 1).alias("co_raters")
    )
    return _neighbours(pairing, OVERLAP, k).join(counts, pairing.by)


def get_co_ratings(
    ratings: DataFrame, profile: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return all of the neighbour's ratings of profile tracks, for each (`target_id`, `neighbour_id`) in `pairs`.

    Each row includes the `target_rating` and its `contribution` to the pair's similarity: twice the smaller rating.
    """
    pairs = save(pairs.select("target_id", "neighbour_id"))
    histories = ratings.selectExpr(
        "user_id AS neighbour_id", "track_id", "seq", "rating"
    )
    histories = save(
        only_keys(histories, pairs.frame.select("neighbour_id"), pairs.rows)
    )
    co_ratings = lookup_join(
        _expand_by_neighbour(save(profile), pairs),
        histories,
        ["neighbour_id", "track_id"],
    )
    contribution = OVERLAP.term(F.col("target_rating"), F.col("rating")).alias(
        "contribution"
    )
    return co_ratings.select(
        "target_id",
        "neighbour_id",
        "seq",
        "track_id",
        "rating",
        "target_rating",
        contribution,
    )


def get_neighbour_ratings(
    ratings: DataFrame, neighbours: DataFrame, tracks: DataFrame
) -> DataFrame:
    """For each (`target_id`, `track_id`), return the neighbours who rated the track and their latest `rating`.

    Pairs are looked up by key, so the cost does not depend on the length of the neighbours' histories.
    `neighbours` must be unique on (`target_id`, `neighbour_id`).
    """
    queries = save(tracks.select("target_id", "track_id"))
    similarities = save(neighbours.select("target_id", "neighbour_id", "similarity"))
    track_ratings = ratings.select("user_id", "track_id", "seq", "rating")
    track_ids = ensure_sized(queries.frame.select("track_id").distinct(), queries.rows)
    if track_ids.is_small:
        track_ratings = track_ratings.join(track_ids.lookup, "track_id", "left_semi")
    sized_ratings = SizedFrame(track_ratings, track_ratings.count())
    if sized_ratings.is_small:
        return _lookup_by_neighbour(queries, similarities, track_ratings)

    hot_tracks = save(
        track_ratings.groupBy("track_id").count().filter(F.col("count") > CROWD)
    )

    def join_hot_tracks(side: SizedFrame, how: str) -> SizedFrame:
        return SizedFrame(
            lookup_join(side.frame, hot_tracks, ["track_id"], how=how), side.rows
        )

    cold_matches = _lookup_with_bloom_filter(
        join_hot_tracks(queries, "left_anti"),
        similarities,
        join_hot_tracks(sized_ratings, "left_anti"),
    )
    if not hot_tracks.rows:
        return cold_matches
    hot_queries = save(join_hot_tracks(queries, "left_semi").frame)
    return cold_matches.unionByName(
        _lookup_by_neighbour(
            hot_queries, similarities, join_hot_tracks(sized_ratings, "left_semi").frame
        )
    )


def compute_user_similarity(co_ratings: DataFrame) -> DataFrame:
    """Sum `get_co_ratings` output into (`target_id`, `neighbour_id`, `similarity`), including repeated ratings."""
    similarity = round_half_up(F.sum("contribution"), OVERLAP.decimals).alias(
        "similarity"
    )
    return co_ratings.groupBy("target_id", "neighbour_id").agg(similarity)


def select_top_neighbours(similarities: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Keep each target's `k` most similar users, with no minimum similarity. Ties go to the lower id."""
    return _with_neighbour_count(
        top_k(
            similarities,
            TARGET,
            [F.desc("similarity"), "neighbour_id"],
            k,
            "neighbour_rank",
        ),
        TARGET,
    )


def _expand_by_neighbour(rows: SizedFrame, neighbours: SizedFrame) -> DataFrame:
    """Replicate each target's `rows` once per neighbour, spreading large targets across tasks to avoid skew."""
    partitioned = (
        repartition_for_fan_out(rows.frame, rows.frame.columns, rows.rows * NEIGHBOURS)
        if neighbours.is_small
        else rows.frame
    )
    return lookup_join(partitioned, neighbours, TARGET, fan_out=NEIGHBOURS)


def _lookup_by_neighbour(
    queries: SizedFrame, neighbours: SizedFrame, ratings: DataFrame
) -> DataFrame:
    """Look up neighbour ratings using one row per queried track and neighbour, regardless of track popularity."""
    latest_ratings = save(_as_neighbours(last_ratings(ratings)))
    return lookup_join(
        _expand_by_neighbour(queries, neighbours),
        latest_ratings,
        ["neighbour_id", "track_id"],
    )


def _lookup_with_bloom_filter(
    queries: SizedFrame, neighbours: SizedFrame, ratings: SizedFrame
) -> DataFrame:
    """Look up neighbour ratings for tracks with few raters, shuffling the ratings once.

    A Bloom filter of the target's neighbours prefilters the raters of each queried track. The few remaining raters
    are joined back on the target and checked against the exact neighbour list to remove false positives.
    """

    def join_with_salting(
        rows: DataFrame, lookup_df: DataFrame, join_key: str, expected_rows: int
    ) -> DataFrame:
        key_loads = queries.frame.groupBy(join_key).agg(
            (F.count("*") * NEIGHBOURS).alias("load")
        )
        return salted_join(rows, lookup_df, key_loads, expected_rows=expected_rows)

    neighbours_agg = F.collect_list(F.struct("neighbour_id", "similarity")).alias(
        "circle"
    )
    neighbour_lists = neighbours.frame.groupBy(*TARGET).agg(
        neighbours_agg, bloom_filter_agg("neighbour_id").alias("sieve")
    )
    neighbour_lists = save(
        neighbour_lists.selectExpr(
            *TARGET,
            "sieve",
            "circle.neighbour_id AS ids",
            "circle.similarity AS levels",
        )
    )
    queries_with_filter = lookup_join(
        queries.frame,
        SizedFrame(
            neighbour_lists.frame.select(*TARGET, "sieve"), neighbour_lists.rows
        ),
        TARGET,
    )
    shuffle_rows = ratings.rows + _BLOOM_FILTER_ROWS * queries.rows
    latest_ratings = _as_neighbours(
        last_ratings(repartition_for_fan_out(ratings.frame, ["track_id"], shuffle_rows))
    )
    candidates = (
        join_with_salting(queries_with_filter, latest_ratings, "track_id", shuffle_rows)
        .filter(might_contain("sieve", "neighbour_id"))
        .drop("sieve")
    )
    matches = join_with_salting(
        candidates,
        neighbour_lists.frame.drop("sieve"),
        "target_id",
        queries.rows * NEIGHBOURS,
    )
    matches = matches.withColumn(
        "place", F.expr("int(array_position(ids, neighbour_id))")
    ).filter("place > 0")
    return matches.selectExpr(
        *candidates.columns, "get(levels, place - 1) AS similarity"
    )


def _as_neighbours(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("user_id AS neighbour_id", "track_id", "rating")


def _profile_key_columns(profile: DataFrame) -> list[str]:
    return [
        column
        for column in profile.columns
        if column not in ("track_id", "target_rating")
    ]


def _as_items(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnsRenamed(
        {"user_id": "item_id", "track_id": "feature", "rating": "value"}
    )


def _pairing(ratings: Raters, profile: DataFrame, crowd: int | None = None) -> Pairing:
    queries = profile.withColumnsRenamed(
        {"track_id": "feature", "target_rating": "weight"}
    )
    items = ratings if isinstance(ratings, ItemIndex) else _as_items(ratings)
    return Pairing(queries, items, _profile_key_columns(profile), crowd)


def _neighbours(
    pairing: Pairing, measure: Measure, k: int, exact: bool = True
) -> DataFrame:
    matches = find_top_matches(pairing, measure, k, exclude_self("target_id"), exact)
    renamed = matches.withColumnsRenamed(
        {"rank": "neighbour_rank", "item_id": "neighbour_id"}
    )
    return _with_neighbour_count(
        renamed.withColumn(
            "similarity", round_half_up(F.col("score"), measure.decimals)
        ),
        pairing.by,
    )


def _with_neighbour_count(ranked: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    neighbour_count = (
        F.count("*").over(Window.partitionBy(*key_cols)).alias("n_neighbours")
    )
    return ranked.select(
        *key_cols, "neighbour_rank", "neighbour_id", "similarity", neighbour_count
    )
