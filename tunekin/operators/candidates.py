"""Generate recommendation lists from neighbours' ratings.

Each neighbour's rows are ranked by the target's affinity for the artist. Together, the rankings form a grid of
*cells* (neighbour rank i, track rank j), which is traversed diagonally: (1,1), (1,2), (2,1), (1,3) and so on, for
as many diagonals as the target has neighbours. `key_cols` names the columns that identify one list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.operators import skew
from tunekin.operators.neighbours import TARGET
from tunekin.operators.skew import (
    lookup_join,
    only_keys,
    salted_join,
    repartition_for_fan_out,
    estimate_task_count,
    top_k,
)
from tunekin.operators.tiles import TILE, repartition_by_tile, bucket_id
from tunekin.sources.checkpoints import SizedFrame, save

LIST_LENGTH = 50
_CELL_COLUMNS = (
    "visit",
    "neighbour_id",
    "neighbour_rank",
    "track_rank",
    "track_id",
    "artist_id",
    "affinity",
    "score",
)
# Up to this many rows per diagonal, ranking a whole history within its partition is cheaper than shuffling part of it.
_SHORT_HISTORY = 4


def join_neighbour_tracks(
    ratings: DataFrame,
    neighbours: DataFrame,
    max_ratings: int | None = None,
    expected_rows: int | None = None,
    tiles: int | None = None,
) -> DataFrame:
    """Join each neighbour to their rows in `ratings`. Pass `max_ratings`, if known, to avoid counting `ratings`.

    If `tiles` is set, both sides are co-partitioned by neighbour into that many tiles before the join.
    """
    tracks = ratings.withColumnRenamed("user_id", "neighbour_id").drop("rating")
    if tiles:
        tile_id = bucket_id("neighbour_id", tiles)
        return repartition_by_tile(neighbours, tile_id, tiles).join(
            repartition_by_tile(tracks, tile_id, tiles).hint("merge"),
            [TILE, "neighbour_id"],
        )
    history = SizedFrame(tracks, max_ratings or ratings.count())
    return lookup_join(
        neighbours, history, ["neighbour_id"], expected_rows=expected_rows
    )


def score_by_artist(candidates: DataFrame, artist_profile: DataFrame) -> DataFrame:
    """Add the target's `affinity` for the row's artist, and a `score` equal to that affinity, or 0 if it is null."""
    scored = candidates.join(
        artist_profile,
        ["target_id", "artist_id", *{TILE} & {*artist_profile.columns}],
        "left",
    )
    return scored.withColumn("score", F.coalesce("affinity", F.lit(0.0)))


def rank_neighbour_tracks(
    scored: DataFrame, depth: int, key_cols: Sequence[str] = TARGET
) -> DataFrame:
    """Return each neighbour's top `depth` rows by `score`, with their `track_rank`. Ties are broken by `seq`."""
    return top_k(
        scored,
        [*key_cols, "neighbour_id"],
        [F.desc("score"), "seq"],
        depth,
        "track_rank",
    )


def diagonal_interleave(ranked: DataFrame) -> DataFrame:
    """Keep the cells on the first `n_neighbours` diagonals, and number them in traversal order as `visit`."""
    diagonal = F.col("neighbour_rank") + F.col("track_rank") - 1
    visit = count_cells_within(diagonal - 1) + F.col("neighbour_rank")
    return ranked.filter(diagonal <= F.col("n_neighbours")).withColumn("visit", visit)


def count_cells_within(diagonals: Column) -> Column:
    """Return the number of cells on the first `diagonals` diagonals, which is also their highest `visit`."""
    return F.shiftright(diagonals.cast("long") * (diagonals + 1), 1)


def first_appearances(
    cells: DataFrame, key_cols: Sequence[str] = TARGET, expected_rows: int | None = None
) -> DataFrame:
    """Deduplicate tracks within each list, keeping the cell with the lowest `visit`.

    The result is partitioned by list. If given, `expected_rows` determines the partition count.
    """
    value_cols = [
        column for column in cells.columns if column not in (*key_cols, "track_id")
    ]
    partitioned = (
        cells.repartition(*key_cols)
        if expected_rows is None
        else repartition_for_fan_out(cells, key_cols, expected_rows)
    )
    by_track = partitioned.groupBy(*key_cols, "track_id")
    return by_track.agg(
        *[F.min_by(column, "visit").alias(column) for column in value_cols]
    )


def distinct_top_n(
    cells: DataFrame,
    n: int = LIST_LENGTH,
    key_cols: Sequence[str] = TARGET,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return the first `n` distinct tracks of each list, each with its `rec_rank` and source cell."""
    return top_k(
        first_appearances(cells, key_cols, expected_rows),
        key_cols,
        ["visit"],
        n,
        "rec_rank",
    )


def select_from_grid(
    ratings: DataFrame,
    neighbours: SizedFrame,
    artist_profile: SizedFrame,
    select_cells: Callable[[DataFrame], DataFrame],
    depth: int,
    key_cols: Sequence[str] = TARGET,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Apply `select_cells` to each list's grid, building only as much of the grid as the result requires.

    Heavy raters are neighbours of most targets, so joining full histories would cost targets times history length.
    Instead, only the first `depth` diagonals are built. Wherever rows were truncated, a *sentinel* (a cell with a
    null `track_id`) marks the earliest position they could take. A list is complete if no sentinel was selected;
    the others are rebuilt with a greater depth. `select_cells` must decide on each cell using only earlier cells.

    The (`target_id`, `track_id`) pairs in `excluded` are removed before grid positions are assigned.
    """
    key_cols = list(key_cols)
    completed = []
    for growth_factor in count(3, step=3):
        scored = _score_reachable_rows(
            ratings, neighbours, artist_profile, depth, key_cols
        )
        if excluded is not None:
            scored = scored.join(excluded, ["target_id", "track_id"], "left_anti")
        selected = save(
            select_cells(_build_cells(scored, neighbours.frame, depth, key_cols)),
            stops=F.expr("count_if(track_id IS NULL)"),
        )
        if not selected.metrics["stops"]:
            return reduce(DataFrame.unionByName, completed, selected.frame)
        incomplete_keys = selected.frame.filter(F.col("track_id").isNull()).select(
            *key_cols
        )
        completed.append(selected.frame.join(incomplete_keys, key_cols, "left_anti"))
        neighbours = save(neighbours.frame.join(incomplete_keys, key_cols, "left_semi"))
        depth *= growth_factor


def build_full_grid(
    ratings: DataFrame,
    neighbours: SizedFrame,
    artist_profile: SizedFrame,
    depth: int,
    key_cols: Sequence[str] = TARGET,
) -> DataFrame:
    """Build every cell of each list. `depth` must be at least the largest neighbour count of any list.

    Cells far outnumber ratings, so those of a short history are scored and ranked within its partition and never
    shuffled. Long histories, and neighbours with too many cells for one task, are handled by `select_from_grid`.
    """
    history_lengths = ratings.groupBy(F.col("user_id").alias("neighbour_id")).agg(
        F.count("*").alias("length")
    )
    neighbour_stats = (
        neighbours.frame.groupBy("neighbour_id")
        .agg(F.count("*").alias("lists"))
        .join(history_lengths, "neighbour_id")
    )
    is_short = F.expr(
        f"length <= {_SHORT_HISTORY * depth} AND length * lists <= {skew.TASK_ROWS}"
    )
    flagged = lookup_join(
        neighbours.frame,
        save(neighbour_stats.withColumn("is_short", is_short)),
        ["neighbour_id"],
        "lists",
    )
    flagged = save(
        flagged,
        cells=F.expr("sum(IF(is_short, length, 0))"),
        long=F.expr("count_if(NOT is_short)"),
    )
    light_neighbours, heavy_neighbours = (
        flagged.frame.filter(predicate).select(*neighbours.frame.columns)
        for predicate in ("is_short", "NOT is_short")
    )

    tile_count = estimate_task_count(
        light_neighbours,
        max(
            flagged.metrics["cells"] or 0, ratings.count(), artist_profile.rows * depth
        ),
    )
    target_tiles = save(
        light_neighbours.select(
            "target_id", bucket_id("neighbour_id", tile_count).alias(TILE)
        ).distinct()
    )
    tiled_affinities = repartition_by_tile(
        lookup_join(artist_profile.frame, target_tiles, TARGET, fan_out=depth),
        F.col(TILE),
        tile_count,
    )
    scored = score_by_artist(
        join_neighbour_tracks(ratings, light_neighbours, tiles=tile_count),
        tiled_affinities.hint("shuffle_hash"),
    )
    cells = diagonal_interleave(
        rank_neighbour_tracks(scored, depth, [TILE, *key_cols])
    ).select(*key_cols, *_CELL_COLUMNS)
    if not flagged.metrics["long"]:
        return cells
    heavy_neighbours = SizedFrame(heavy_neighbours, flagged.metrics["long"])
    return cells.unionByName(
        select_from_grid(
            ratings, heavy_neighbours, artist_profile, lambda df: df, depth, key_cols
        )
    )


def _build_cells(
    scored: DataFrame, neighbours: DataFrame, depth: int, key_cols: list[str]
) -> DataFrame:
    """Build the cells on the first `depth` diagonals, plus a sentinel for each list that has more diagonals."""
    last_visit = count_cells_within(F.least("n_neighbours", F.lit(depth)))
    cells = diagonal_interleave(rank_neighbour_tracks(scored, depth, key_cols)).filter(
        F.col("visit") <= last_visit
    )
    sentinels = neighbours.filter(f"neighbour_rank = {depth + 1}").select(
        *key_cols, (last_visit + 1).alias("visit")
    )
    return cells.select(*key_cols, *_CELL_COLUMNS).unionByName(
        sentinels, allowMissingColumns=True
    )


def _score_reachable_rows(
    ratings: DataFrame,
    neighbours: SizedFrame,
    affinities: SizedFrame,
    depth: int,
    key_cols: list[str],
) -> DataFrame:
    """Score the rows that can fall within the first `depth` diagonals.

    Score ties are broken by `seq`, so it is enough to read a neighbour's earliest rows for each artist that the
    target has rated, and their earliest rows overall for those that score 0. The first row past each cutoff
    becomes a sentinel.
    """
    top_neighbours = neighbours.frame.filter(f"neighbour_rank <= {depth}").drop(
        "similarity"
    )
    history = ratings.selectExpr(
        "user_id AS neighbour_id", "artist_id", "track_id", "seq"
    )
    history_rows = None if neighbours.is_small else ratings.count()
    history = only_keys(
        history, top_neighbours.select("neighbour_id"), neighbours.rows, history_rows
    )
    per_artist = save(
        top_k(history, ["neighbour_id", "artist_id"], ["seq"], depth + 1, "place")
    )
    per_neighbour = top_k(
        per_artist.frame, ["neighbour_id"], ["seq"], depth + 1, "place"
    )

    # The joins below fan out, and each task sorts its output.
    expected_rows = (
        None
        if per_artist.is_small
        else per_artist.rows + 2 * depth * top_neighbours.count()
    )
    top_neighbours = repartition_for_fan_out(
        top_neighbours,
        [*key_cols, "neighbour_id"],
        neighbours.rows * min(depth, LIST_LENGTH),
    )
    nonzero_affinities = affinities.lookup.filter("affinity != 0")
    earliest, affinity_lookup = (
        join_neighbour_tracks(
            per_neighbour, top_neighbours, per_artist.rows, expected_rows
        ),
        affinities.lookup,
    )
    if affinities.is_small:
        expanded_affinities = top_neighbours.join(nonzero_affinities, "target_id")
    else:
        expanded_affinities = salted_join(
            nonzero_affinities,
            top_neighbours,
            nonzero_affinities.groupBy("target_id").agg(
                (F.count("*") * depth).alias("load")
            ),
        )
        if expected_rows is not None:
            earliest, affinity_lookup = (
                repartition_for_fan_out(side, ["target_id", "artist_id"], expected_rows)
                for side in (earliest, affinity_lookup)
            )
    rated = lookup_join(
        expanded_affinities,
        per_artist,
        ["neighbour_id", "artist_id"],
        fan_out=depth,
        expected_rows=expected_rows,
    )
    rated = rated.withColumn("score", F.col("affinity"))
    earliest = score_by_artist(earliest, affinity_lookup)
    sentinel_rank_sql = f"{depth} - neighbour_rank + 2"
    neutral = earliest.filter(f"score = 0 OR place = {sentinel_rank_sql}").withColumn(
        "score", F.lit(0.0)
    )
    candidates = rated.unionByName(neutral).filter(f"place <= {sentinel_rank_sql}")
    return candidates.withColumn(
        "track_id", F.expr(f"IF(place = {sentinel_rank_sql}, NULL, track_id)")
    )
