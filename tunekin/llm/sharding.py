"""Size-balanced sharding that never splits a group, using minimax contiguous partitioning.

Groups are sorted and assigned consecutive offset ranges. A capacity is feasible if greedily filling each shard with
whole groups needs no more than the available shards. Bisection finds the minimum feasible capacity, and the shard
boundaries are chosen to respect it. Rows are processed only by built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.documents import text_or_empty
from tunekin.llm.ordering import long_array, with_running_totals
from tunekin.sources.checkpoints import checkpoint, release_checkpoints, save

# Number of capacities checked together, so that one pass over the groups replaces twelve bisection steps.
CAPACITIES_PER_PASS = 4096
_GROUPS_PER_CELL = 8


def text_size() -> Column:
    """Return a text's size on disk in bytes: its UTF-8 length (0 if null) plus a separator."""
    return (F.octet_length(text_or_empty()) + 1).cast("long")


def text_group() -> Column:
    """Return the text's hash as a group key, treating null as empty. Sorting by it orders the corpus pseudo-randomly."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position within the shard) columns, replacing any columns of those names.

    Rows with equal `group` share a shard, and groups are assigned in ascending order. The result minimises the largest
    shard over all contiguous partitions, measured by the sum of `size`, which must be positive. The defaults are
    `text_group` and `text_size`. Slots are ordered by group and then `doc_id`, nulls first; duplicate rows each get a
    slot. Shards are empty only if there are too few groups, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    size = text_size() if size is None else size
    group = text_group() if group is None else group
    payload = F.struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns))
    keyed = checkpoint(
        df.select(
            payload.alias("row"), size.alias("size"), group.alias("group"), "doc_id"
        )
    )
    with_offsets = checkpoint(
        with_running_totals(
            keyed, ["group", "doc_id"], start=F.col("size"), rank=F.lit(1)
        )
    )
    release_checkpoints(keyed)

    first_ranks = long_array(_first_ranks(with_offsets, num_shards))
    sharded = with_offsets.withColumn(
        "shard",
        F.size(F.filter(first_ranks, lambda first_rank: first_rank <= F.col("rank")))
        - 1,
    )
    return sharded.select(
        "row.*", "shard", (F.col("rank") - first_ranks[F.col("shard")]).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. A shard's rows are in slot order when its files are read in name order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _GroupRangeIndex:
    """The [`start`, `end`) ranges of `groups`. Offsets are matched to groups by a range join on fixed-width cells."""

    groups: DataFrame
    cell_width: int
    total: int
    largest: int

    def walkers(self, capacities: range, offset: int) -> DataFrame:
        candidates = self.groups.sparkSession.range(
            capacities.start, capacities.stop, capacities.step, numPartitions=1
        )
        return candidates.selectExpr(
            "id AS capacity",
            f"{offset}L AS at",
            "CAST(array() AS array<long>) AS trail",
        )

    def walk(
        self,
        cursors: DataFrame,
        steps: int,
        target_offset: Callable[[int], Column],
        boundary: Column,
    ) -> DataFrame:
        """Advance a bounded number of `cursors` from their offsets `at`, appending each visited boundary to `trail`.

        Each step looks up the group that contains `target_offset(step)` and moves to the offset given by `boundary`.
        """
        cells = f"explode(sequence(start div {self.cell_width}, (end - 1) div {self.cell_width})) AS cell"
        for step in range(steps):
            targets = cursors.withColumn(
                "aim",
                F.greatest(
                    F.least(target_offset(step), F.lit(self.total - 1)), F.lit(0)
                ),
            )
            targets = save(targets, low=F.min("aim"), high=F.max("aim"))
            # The groups are stored sorted, so only the range between the lowest and highest target is scanned.
            groups_in_range = self.groups.filter(
                "end > {low} AND start <= {high}".format(**targets.metrics)
            )
            probes = F.broadcast(
                targets.frame.withColumn("cell", F.expr(f"aim div {self.cell_width}"))
            )
            matched = (
                groups_in_range.selectExpr("start", "end", cells)
                .join(probes, "cell")
                .filter("start <= aim AND aim < end")
            )
            cursors = matched.select(
                "capacity",
                boundary.alias("at"),
                F.array_append("trail", boundary).alias("trail"),
            )
        return cursors


def _first_ranks(with_offsets: DataFrame, num_shards: int) -> list[int]:
    """Return the rank of the first row of each non-empty shard."""
    group_ranges = with_offsets.groupBy("group").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("size")).alias("end"),
        F.min("rank").alias("rank"),
    )
    sorted_ranges = group_ranges.drop("group").orderBy("start")
    groups = save(
        sorted_ranges, total=F.max("end"), largest=F.max(F.col("end") - F.col("start"))
    )
    if not groups.rows:
        return [0]
    cell_width = -(-groups.metrics["total"] * _GROUPS_PER_CELL // groups.rows)
    index = _GroupRangeIndex(groups.frame, cell_width, **groups.metrics)

    # Each boundary must leave at least one group for every remaining shard.
    max_offsets = [
        group["start"]
        for group in groups.frame.orderBy(F.desc("start")).take(num_shards)
    ][-2::-1]
    boundaries = _balanced_boundaries(
        index, *_min_feasible_capacity(index, len(max_offsets) + 1), max_offsets
    )
    ranks = sorted(
        group["rank"]
        for group in groups.frame.filter(F.col("start").isin(0, *boundaries)).collect()
    )
    release_checkpoints(groups)
    return ranks


def _min_feasible_capacity(
    index: _GroupRangeIndex, num_shards: int
) -> tuple[int, list[int]]:
    """Return the minimum feasible capacity and the minimum offset of each shard boundary at that capacity.

    The greedy check fills shards backwards from the last group, which yields the earliest possible boundaries.
    """
    mean_shard_size = -(-index.total // num_shards)
    low = max(mean_shard_size, index.largest)
    high = mean_shard_size + index.largest
    while True:
        stride = -(-(high - low + 1) // CAPACITIES_PER_PASS)
        cursors = index.walkers(range(high, low - 1, -stride), index.total)
        min_start = F.col("at") - F.col("capacity")
        final_cursors = index.walk(
            cursors,
            num_shards - 1,
            lambda _: min_start,
            F.expr("IF(aim = start, start, end)"),
        )
        best = final_cursors.filter("at <= capacity").orderBy("capacity").first()
        low = max(low, best["capacity"] - stride + 1)
        high = best["capacity"]
        if low == high:
            return high, best["trail"][::-1]


def _balanced_boundaries(
    index: _GroupRangeIndex,
    capacity: int,
    min_offsets: list[int],
    max_offsets: list[int],
) -> list[int]:
    """Choose boundaries that split the remainder evenly within `capacity`. Greedy ones would underfill the last shards."""

    def target_offset(step: int) -> Column:
        target_size = F.expr(f"({index.total} - at) div {len(min_offsets) + 1 - step}")
        return F.least(
            F.greatest(F.col("at") + target_size, F.lit(min_offsets[step])),
            F.lit(max_offsets[step]),
        )

    nearest_boundary = F.expr(
        "IF(end - at <= capacity AND (start = at OR end - aim < aim - start), end, start)"
    )
    cursor = index.walkers(range(capacity, capacity + 1), 0)
    return index.walk(
        cursor, len(min_offsets), target_offset, nearest_boundary
    ).collect()[0]["trail"]
