"""End-to-end recommendation pipeline, with alternative strategies for selecting from the candidate grid."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekin.operators.candidates import (
    LIST_LENGTH,
    distinct_top_n,
    first_appearances,
    select_from_grid,
    build_full_grid,
)
from tunekin.operators.holdout import training_ratings
from tunekin.operators.neighbours import NEIGHBOURS, TARGET, nearest_neighbours
from tunekin.operators.profiles import Targets, artist_profile, track_profile
from tunekin.operators.skew import top_k
from tunekin.sources.checkpoints import SizedFrame, save, ensure_sized

LIST_COLUMNS = ("target_id", "rec_rank", "track_id")
# During track deduplication, an average neighbour's cells take about as much space as this many regular rows.
_NEIGHBOUR_ROWS = 10


def recommend(
    ratings: DataFrame,
    artist_ratings: DataFrame,
    targets: Targets,
    holdout: DataFrame | None = None,
    k: int = NEIGHBOURS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend up to `n` tracks per target from their `k` nearest neighbours: `target_id`, `rec_rank`, `track_id`.

    Pairs in `holdout` are excluded from the targets' profiles. Tracks a target has already rated may be recommended,
    and a target who shares no track with any other user gets no rows.
    """
    train = ratings if holdout is None else training_ratings(ratings, holdout)
    return (
        Recommender.of(ratings, artist_ratings, track_profile(train, targets), k)
        .lists(n)
        .select(*LIST_COLUMNS)
    )


@dataclass(frozen=True)
class Recommender:
    """Generates recommendation lists from precomputed neighbours.

    Each recommended track includes its source grid cell: `visit`, `neighbour_id`, `neighbour_rank`, `track_rank`,
    `artist_id`, `affinity` and `score`.
    """

    ratings: DataFrame
    artist_ratings: DataFrame
    neighbours: SizedFrame
    by: Sequence[str] = TARGET

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        artist_ratings: DataFrame,
        profile: DataFrame,
        k: int = NEIGHBOURS,
    ) -> Recommender:
        neighbours = nearest_neighbours(ratings, profile, k)
        by = [column for column in profile.columns if column in neighbours.columns]
        return cls(ratings, artist_ratings, save(neighbours), by)

    def lists(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return the first `n` distinct tracks of each candidate grid."""
        return self._read(
            lambda cells: distinct_top_n(cells, n, self.by, self._load), self._reach(n)
        )

    def lists_without(self, excluded: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
        """Return recommendations as if the neighbours had never rated the target's `excluded` tracks."""
        return self._read(
            lambda cells: distinct_top_n(cells, n, self.by, self._load),
            2 * self._reach(n),
            excluded,
        )

    def varied_lists(self, max_per_artist: int, n: int = LIST_LENGTH) -> DataFrame:
        """Return recommendation lists with at most `max_per_artist` tracks from each artist."""

        def select_diverse_tracks(cells: DataFrame) -> DataFrame:
            # A stop sentinel (null `track_id`) represents tracks of any artist, so the per-artist cap must not drop it.
            tracks = first_appearances(cells, self.by, self._load).withColumn(
                "is_stop", F.col("track_id").isNull()
            )
            tracks = top_k(
                tracks,
                [*self.by, "artist_id", "is_stop"],
                ["visit"],
                max_per_artist,
                "place",
            )
            return top_k(
                tracks.drop("is_stop", "place"), self.by, ["visit"], n, "rec_rank"
            )

        return self._read(select_diverse_tracks, 2 * self._reach(n))

    def candidates(self) -> DataFrame:
        """Return every cell of each candidate grid, including duplicate tracks."""
        diagonals = self.neighbours.frame.agg(F.max("n_neighbours")).first()[0] or 1
        # The extra depth usually covers the rows that move ahead of tracks by disliked artists.
        return build_full_grid(
            self.ratings,
            self.neighbours,
            self._affinities(),
            diagonals + diagonals // 4,
            self.by,
        )

    @property
    def _load(self) -> int | None:
        """Estimated size of all cells in regular rows, or None to leave small inputs to adaptive query execution."""
        return (
            None if self.neighbours.is_small else _NEIGHBOUR_ROWS * self.neighbours.rows
        )

    def _reach(self, n: int) -> int:
        """Return the initial depth in diagonals. Over-fetching is cheaper for few lists, retrying some for many."""
        if n < 1:
            raise ValueError(f"The list length must be at least 1, not {n}")
        cells_per_track = 6 if self.neighbours.is_small else 3
        return math.isqrt(2 * cells_per_track * n)

    def _read(
        self,
        selector: Callable[[DataFrame], DataFrame],
        depth: int,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        return select_from_grid(
            self.ratings,
            self.neighbours,
            self._affinities(),
            selector,
            depth,
            self.by,
            excluded,
        )

    def _affinities(self) -> SizedFrame:
        targets = ensure_sized(
            self.neighbours.frame.filter("neighbour_rank = 1").select("target_id"),
            self.neighbours.rows,
        )
        return save(artist_profile(self.artist_ratings, targets))
