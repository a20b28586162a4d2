"""Co-partitioned joins that avoid reshuffling the large side.

A regular join shuffles the large side by join key, and a subsequent aggregation shuffles it again. Here it is
partitioned once into *tiles*, one per task, and each lookup row is replicated once to every tile that needs it. Tiles
are persisted to executor disk for the duration of a `with` block, and a lost tile is recomputed from its checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.operators import skew
from tunekin.sources.checkpoints import SizedFrame, save

TILE = "_tile"
# Per-tile memory budget for a lookup table, and the estimated in-memory size of a narrow numeric row.
TABLE_BYTES = 512 << 20
_ROW_BYTES = 100


def bucket_id(key: str, num_buckets: int) -> Column:
    """Hash the id in column `key` to a deterministic bucket in [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(num_buckets)).cast("int")


def repartition_by_tile(rows: DataFrame, tile_id: Column, num_tiles: int) -> DataFrame:
    """Repartition `rows` by `tile_id`. Later joins and aggregations whose keys include `TILE` need no shuffle."""
    return rows.withColumn(TILE, tile_id).repartitionById(num_tiles, TILE)


class _PersistScope(ExitStack):
    def _keep(self, rows: DataFrame) -> DataFrame:
        self.callback(rows.persist(StorageLevel.DISK_ONLY).unpersist)
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        rows.count()
        return rows


class Grid(_PersistScope):
    """2D hash partitioning of distinct id pairs for aggregation by either id, with one tile per grid cell.

    Each id maps to one *band* (grid row or column), so it spans about sqrt(tiles) tiles regardless of its pair count.
    """

    # Multiplier on the usual rows per task. Tiles can be larger because they are the streamed side of the join.
    _GAIN = 10

    def __init__(self, pairs: SizedFrame, row_key: str, col_key: str):
        super().__init__()
        min_tiles = skew.estimate_task_count(pairs.frame, pairs.rows // self._GAIN)
        cardinalities = pairs.frame.agg(
            F.approx_count_distinct(row_key), F.approx_count_distinct(col_key)
        ).first()
        grid_rows, grid_cols = (
            math.ceil(count * _ROW_BYTES / TABLE_BYTES) for count in cardinalities
        )
        grid_rows = max(grid_rows, math.isqrt(min_tiles))
        grid_cols = max(grid_cols, math.ceil(min_tiles / grid_rows))
        row_offset = bucket_id(row_key, grid_rows) * grid_cols
        col_index = bucket_id(col_key, grid_cols)
        self._count = grid_rows * grid_cols
        self._bands = {
            row_key: F.sequence(row_offset, row_offset + grid_cols - 1),
            col_key: F.sequence(col_index, F.lit(self._count - 1), F.lit(grid_cols)),
        }
        self.pairs = self._keep(
            repartition_by_tile(pairs.frame, row_offset + col_index, self._count)
        )

    def join(self, table: DataFrame, key: str) -> DataFrame:
        """Inner join the pairs with `table` on `key`, replicating each table row across its key's band."""
        replicated = repartition_by_tile(
            table, F.explode(self._bands[key]), self._count
        )
        return self.pairs.join(replicated.hint("shuffle_hash"), [TILE, key])


class Tiles(_PersistScope):
    """Rows tiled by `partition_key` and sorted by it and `key`. Skewed groups too large for one task stay untiled.

    `value_bytes` is the size of any large values joined to each key, and may reference the key's row `count`.
    """

    _GAIN = 5

    def __init__(
        self,
        rows: SizedFrame,
        partition_key: str,
        key: str,
        value_bytes: Column | int = 0,
    ):
        super().__init__()
        self.owner = partition_key
        self.key = key
        self.rows = rows.rows
        self._count = skew.estimate_task_count(rows.frame, rows.rows // self._GAIN)
        non_skewed_rows, self._outsized = rows.frame, None
        if rows.rows > skew.TASK_ROWS:
            self._count = _required_tile_count(
                rows.frame.groupBy(key).count(), value_bytes, self._count
            )
            skewed_keys = save(
                rows.frame.groupBy(partition_key)
                .count()
                .filter(F.col("count") > skew.TASK_ROWS)
            )
            if skewed_keys.rows:
                non_skewed_rows = skew.lookup_join(
                    rows.frame, skewed_keys, [partition_key], "count", "left_anti"
                )
                self._outsized = save(
                    skew.lookup_join(
                        rows.frame, skewed_keys, [partition_key], "count", "left_semi"
                    )
                )
        tiled = repartition_by_tile(
            non_skewed_rows, bucket_id(partition_key, self._count), self._count
        )
        self._tiled = self._keep(tiled.sortWithinPartitions(TILE, partition_key, key))
        self._routes = self._keep(
            self._tiled.select(TILE, key).distinct().repartition(self._count, key)
        )

    def join(
        self,
        transform: Callable[[DataFrame, list[str]], DataFrame],
        **tables: SizedFrame,
    ) -> DataFrame:
        """Join the rows with each of `tables`. Each keyword names the join key, which must be unique in its table.

        `transform` receives the joined rows and their grouping columns: the partition key, plus `TILE` for tiled rows.
        """
        tiled = self._tiled
        for column, table in tables.items():
            if column == self.owner:
                tiled_lookup = repartition_by_tile(
                    table.frame, bucket_id(column, self._count), self._count
                )
            else:
                routed = self._routes.join(
                    table.frame.repartition(self._count, column).hint("shuffle_hash"),
                    column,
                )
                tiled_lookup = repartition_by_tile(routed, F.col(TILE), self._count)
            tiled = tiled.join(tiled_lookup.hint("shuffle_hash"), [TILE, column])
        result = transform(tiled, [TILE, self.owner]).drop(TILE)
        if self._outsized is None:
            return result
        skewed_rows = self._outsized.frame
        for column, table in tables.items():
            skewed_rows = skew.lookup_join(skewed_rows, table, [column])
        return result.unionByName(transform(skewed_rows, [self.owner]))


def _required_tile_count(
    key_counts: DataFrame, value_bytes: Column | int, min_tiles: int
) -> int:
    """Step up from `min_tiles` until the expected lookup size per tile fits `TABLE_BYTES` or the candidates run out."""
    tile_counts = [
        min(min_tiles * round(1.5**step), skew.MAX_PARTITIONS) for step in range(12)
    ]
    sizes = [
        F.sum((1 - F.exp(-F.col("count") / n)) * (_ROW_BYTES + value_bytes))
        for n in tile_counts
    ]
    return next(
        (
            n
            for n, size in zip(tile_counts, key_counts.agg(*sizes).first())
            if size <= TABLE_BYTES
        ),
        tile_counts[-1],
    )
