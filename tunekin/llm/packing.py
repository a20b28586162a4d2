"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous passes.

A gap is the remaining capacity of a sequence. Each pass sorts the unassigned pieces and the gaps together by descending
size, into ranges that are processed in parallel. Assignment then reduces to bracket matching, where a gap opens a
bracket and a piece closes one: each piece matches the smallest gap that fits it and that no larger piece has taken.
Matches are therefore adjacent among rows of equal nesting depth, and pieces that compete for a gap are assigned by
rank. Each gap is reduced by the sizes of its matched pieces before the next pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunekin.llm.ordering import with_running_totals
from tunekin.llm.tokens import token_pieces, tokenizer_file
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    release_checkpoints,
    save,
)

# Each range of the sort order covers one size and one id bucket (`stretch`), which spreads skewed sizes across tasks.
_RANGE_KEY = ("size", "is_gap", "stretch")


def packing_plan(
    docs: DataFrame, capacity: int = 4096, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the `token_pieces` of `docs` using the standard word-level tokenizer, replacing `ids` with `ids_crc32`."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces_df = token_pieces(docs, tokenizer, capacity, end_id=1, by_word=True)
    return pack_best_fit(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, replacing any existing columns with those names.

    `pieces_df` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises `ValueError`.
    Ties in length are broken by `doc_id` and `piece`, which may be null. Duplicate rows are packed separately, and
    empty input gives empty output.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    has_invalid_length = ~F.coalesce(
        F.col("row.length").between(1, capacity), F.lit(False)
    )
    saved_input = save(
        input_df.select(F.struct("*").alias("row")),
        misfits=F.count_if(has_invalid_length),
    )
    if saved_input.metrics["misfits"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    order_by = [F.desc("row.length"), "row.doc_id", "row.piece"]
    indexed_df = checkpoint(
        with_running_totals(saved_input.frame, order_by, id=F.lit(1))
    )
    release_checkpoints(saved_input)

    assigned_df = _assign_sequences(
        indexed_df.selectExpr("CAST(row.length AS long) AS size", "id"),
        saved_input.rows,
        capacity,
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("row.length").over(preceding_window), F.lit(0)).alias(
        "offset"
    )
    return (
        indexed_df.join(assigned_df, "id")
        .select("row", "sequence_id", offset)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and each piece's `doc_id`, `piece` and `offset`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _assign_sequences(
    pieces_df: DataFrame, num_pieces: int, capacity: int
) -> DataFrame:
    """Return the `sequence_id` for each piece `id`. The pieces must be numbered in descending order of `size`."""
    spark = pieces_df.sparkSession
    # No two pieces larger than half the capacity can share a sequence, so each starts one with its own id.
    large_df = pieces_df.where(f"2 * size > {capacity}")
    small_df = pieces_df.where(f"2 * size <= {capacity}")
    assignments = [large_df.selectExpr("id", "id AS sequence_id")]
    gaps_df = large_df.selectExpr(f"{capacity} - size AS size", "id", "true AS is_gap")
    state_df = gaps_df.union(small_df.selectExpr("size", "id", "false"))
    next_id = num_pieces
    bucket_size = num_pieces // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1

    while True:
        state_df = state_df.withColumn("stretch", F.expr(f"id div {bucket_size}"))
        # Pieces of equal size have consecutive ids and are matched in order, so there are far fewer ranges than rows.
        ranges = state_df.groupBy(*_RANGE_KEY).count().toArrow().to_pandas()
        pending_sizes = ranges["size"][~ranges["is_gap"]]
        if pending_sizes.empty:
            return reduce(DataFrame.union, assignments)
        min_size = int(pending_sizes.min())
        max_size = int(pending_sizes.max())

        num_new = _count_extra_sequences(ranges, capacity)
        new_gaps_df, new_ranges = _empty_sequences(
            spark, range(next_id, next_id + num_new), bucket_size, capacity
        )
        next_id += num_new
        state_df = state_df.where(F.col("size") >= min_size).unionByName(new_gaps_df)
        ranges = pd.concat(
            [ranges[ranges["size"] >= min_size], new_ranges], ignore_index=True
        )

        result_df = checkpoint(
            _apply_matches(_match_pieces_to_gaps(state_df, ranges, max_size))
        )
        assignments.append(result_df.where("home IS NOT NULL").select("id", "home"))
        state_df = result_df.where("home IS NULL").select("size", "id", "is_gap")


def _count_extra_sequences(ranges: pd.DataFrame, capacity: int) -> int:
    """Return the fewest new sequences needed for total gap space to cover the pieces at or above every size."""
    tokens = ranges["size"] * ranges["count"] * np.where(ranges["is_gap"], -1, 1)
    shortfall = (
        tokens.groupby(ranges["size"]).sum().sort_index(ascending=False).cumsum().max()
    )
    return max(0, -(-int(shortfall) // capacity))


def _empty_sequences(
    spark: SparkSession, ids: range, bucket_size: int, capacity: int
) -> tuple[DataFrame, pd.DataFrame]:
    """Return a full-capacity gap for each of `ids`, and the row counts of those gaps per range."""
    buckets = np.arange(ids.start // bucket_size, ids.stop // bucket_size + 1)
    counts = np.diff(
        np.clip(np.append(buckets, buckets[-1] + 1) * bucket_size, ids.start, ids.stop)
    )
    gaps_df = spark.range(ids.start, ids.stop).selectExpr(
        f"{capacity}L AS size",
        "id",
        "true AS is_gap",
        f"id div {bucket_size} AS stretch",
    )
    return gaps_df, pd.DataFrame(
        {"size": capacity, "is_gap": True, "stretch": buckets, "count": counts}
    )


def _match_pieces_to_gaps(
    state_df: DataFrame, ranges: pd.DataFrame, max_size: int
) -> DataFrame:
    """Set `home` to the id of each piece's matching gap, or null. Gaps are exploded to one row per `slot`.

    A gap has one slot for each piece of `max_size`, the largest unassigned size, that it could hold, and at least one.
    This keeps the number of passes low when there are many small pieces.
    """
    ranges = ranges.sort_values(list(_RANGE_KEY), ascending=[False, False, True])
    depth_delta = ranges["count"] * np.where(
        ranges["is_gap"], np.maximum(ranges["size"] // max_size, 1), -1
    )
    offsets = pa.table(
        {name: ranges[name] for name in _RANGE_KEY}
        | {"carry": depth_delta.cumsum() - depth_delta}
    )
    offsets = SizedFrame(state_df.sparkSession.createDataFrame(offsets), len(ranges))

    ranked_df = state_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*_RANGE_KEY).orderBy("id"))
    )
    slots_df = ranked_df.join(offsets.lookup, list(_RANGE_KEY)).withColumn(
        "slots", F.expr(f"greatest(size div {max_size}, 1)")
    )
    depths_df = slots_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), "slots"))
    ).withColumn(
        "depth", F.expr("carry + IF(is_gap, (rank - 1) * slots + slot, 1 - rank)")
    )
    # Each depth occurs at most twice per size, so a window partition has at most 2 * capacity rows.
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), F.desc("is_gap"))
    prev_gap_id = F.lag(F.when(F.col("is_gap"), F.col("id"))).over(depth_window)
    return depths_df.select(
        "size",
        "id",
        "is_gap",
        "slot",
        F.when(~F.col("is_gap"), prev_gap_id).alias("home"),
    )


def _apply_matches(matched_df: DataFrame) -> DataFrame:
    """Return each piece with its `home`, and one row per gap with the sizes of its matched pieces subtracted."""
    entries_df = matched_df.where("slot = 1").selectExpr(
        "stack(2, is_gap, id, home, size, true, home, CAST(NULL AS long), -size) AS (is_gap, id, home, size)"
    )
    return (
        entries_df.where("id IS NOT NULL")
        .groupBy("is_gap", "id", "home")
        .agg(F.sum("size").alias("size"))
    )
