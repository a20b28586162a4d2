"""Skew-tolerant ranking, joins and running totals for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunekin.sources.checkpoints import SizedFrame, checkpoint, save, ensure_sized

# Target number of input or output rows per task.
TASK_ROWS = 2_000_000
MAX_PARTITIONS = 200_000
# No key outside the 10,000 most frequent can hold more than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
_TOP_K_SALTS = 256
_LOAD_BUCKETS = 1 << 14

Order = Sequence[Column | str]


def repartition_for_fan_out(
    rows: DataFrame, partition_cols: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition `rows` ahead of a step that expands them to about `expected_rows`.

    Adaptive query execution sizes tasks by their input, so a small input with a large output would run as one task.
    """
    return rows.repartition(estimate_task_count(rows, expected_rows), *partition_cols)


def estimate_task_count(rows: DataFrame, expected_rows: int) -> int:
    """Estimate the tasks needed for `expected_rows`: a multiple of the core count, capped at `MAX_PARTITIONS`."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, math.ceil(expected_rows / TASK_ROWS / num_cores))
    return min(tasks_per_core * num_cores, MAX_PARTITIONS)


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, rank: str
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, with a 1-based row number in the column `rank`.

    Spark limits each group to `k` rows per task before the shuffle, so a hot group is never sent whole to one task.
    That optimisation only applies to moderate `k`; above the threshold, the same limit is applied to salted subgroups.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked = df.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(f"{rank} <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(rows, *group_cols, _salt(rows, F.lit(_TOP_K_SALTS)))
    return limit_per_group(rows, *group_cols).withColumn(rank, F.col(rank).cast("long"))


def lookup_join(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    load: str | None = None,
    how: str = "inner",
    fan_out: int = 1,
    expected_rows: int | None = None,
) -> DataFrame:
    """Join a lookup table of about `fan_out` rows per key, broadcasting it if small and salting hot keys otherwise.

    If the table's keys are unique, `load` may name its column holding each key's row count in `rows`.
    Otherwise the counts are computed. If `expected_rows` is given, it determines a shuffle join's partition count.
    """
    if table.is_small:
        return rows.join(table.lookup, list(on), how)
    key_counts = (
        table.frame.select(*on, load)
        if load
        else _filter_hot_key_candidates(rows, on, fan_out).groupBy(*on).count()
    )
    key_counts = key_counts.toDF(*on, "load").withColumn(
        "load", F.col("load") * fan_out
    )
    return salted_join(rows, table.frame, key_counts, how, expected_rows)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    expected_rows: int | None = None,
) -> DataFrame:
    """Join on the key columns of `key_counts`, salting each hot key in proportion to its row count (`load`)."""

    def partition_and_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if expected_rows is not None:
            left = repartition_for_fan_out(left, join_keys, expected_rows)
            right = repartition_for_fan_out(right, join_keys, expected_rows)
        return left.join(right, join_keys, how)

    on = key_counts.drop("load").columns
    hot_keys = (
        key_counts.filter(F.col("load") > TASK_ROWS)
        .orderBy(F.desc("load"))
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = save(
        hot_keys.select(*on, F.ceil(F.col("load") / TASK_ROWS).alias("_salts"))
    )
    if not salt_counts.rows:
        return partition_and_join(rows, table, on)
    num_salts = F.coalesce("_salts", F.lit(1))
    left = rows.join(salt_counts.lookup, on, "left").withColumn(
        "_salt", _salt(rows, num_salts)
    )
    right = table.join(salt_counts.lookup, on, "left").withColumn(
        "_salt", _explode_salts(num_salts)
    )
    return partition_and_join(
        left.drop("_salts"), right.drop("_salts"), [*on, "_salt"]
    ).drop("_salt")


def only_keys(
    rows: DataFrame,
    keys: DataFrame,
    max_keys: int | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Semi-join `rows` with `keys`, which must contain only the key columns. Pass `max_keys` to avoid counting them.

    If `rows` must be shuffled, `expected_rows` determines the partition count.
    """
    distinct_keys = (
        save(keys.distinct())
        if max_keys is None
        else ensure_sized(keys.distinct(), max_keys)
    )
    return lookup_join(
        rows, distinct_keys, keys.columns, how="left_semi", expected_rows=expected_rows
    )


def join_in_blocks(
    left: SizedFrame, right: DataFrame, on: Sequence[str], block_rows: int
) -> DataFrame:
    """Run a many-to-many inner join, limiting each task to about `block_rows` rows per key from each side."""
    expected_rows = left.rows * block_rows
    if left.is_small:
        return repartition_for_fan_out(right, right.columns, expected_rows).join(
            left.lookup, list(on)
        )
    tagged_keys = left.frame.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        F.expr("count_if(is_left) AS _left"), F.expr("count_if(NOT is_left) AS _right")
    )
    key_counts = save(key_counts.filter("_left > 0 AND _right > 0"))
    join_keys = [*on, "_left_block", "_right_block"]

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = lookup_join(rows, key_counts, on, side)
        salted = with_counts.withColumn(
            f"{side}_block", _salt(rows, F.ceil(F.col(side) / block_rows))
        )
        replicated = salted.withColumn(
            f"{other_side}_block",
            _explode_salts(F.ceil(F.col(other_side) / block_rows)),
        )
        return repartition_for_fan_out(
            replicated.drop(side, other_side), join_keys, expected_rows
        )

    joined = assign_blocks(left.frame, "_left", "_right").join(
        assign_blocks(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left_block", "_right_block")


def with_group_totals(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one partition."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    group_totals = save(
        rows.groupBy(*group_cols).agg(F.count("*").alias("_rows"), *agg_exprs)
    )
    return lookup_join(rows, group_totals, group_cols, "_rows").drop("_rows")


def with_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add each group's exclusive prefix sum of `value` (0 for the first row) and its overall sum as `group_total`.

    Rows are range-partitioned and summed per range; only one subtotal per range is shared across the group.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order_by).withColumns(
        {"_range": F.spark_partition_id(), "_all": F.lit(0)}
    )
    partitioned = checkpoint(partitioned)
    key_cols = [*group_cols, "_all"]

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    offsets = (
        partitioned.groupBy(*key_cols, "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *key_cols,
            "_range",
            sum_preceding(
                F.col("_subtotal"), Window.partitionBy(*key_cols).orderBy("_range")
            ).alias("_offset"),
            F.sum("_subtotal").over(Window.partitionBy(*key_cols)).alias("group_total"),
        )
    )
    local_sums = partitioned.withColumn(
        name,
        sum_preceding(
            value, Window.partitionBy(*key_cols, "_range").orderBy(*order_by)
        ),
    )
    joined = local_sums.join(offsets, [*key_cols, "_range"])
    return joined.select(
        *rows.columns, (F.col(name) + F.col("_offset")).alias(name), "group_total"
    )


def with_row_index(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add each row's 0-based index within its group, and the group's row count as `group_total`."""
    return with_prefix_sum(rows, group_cols, order_by, F.lit(1), name)


def join_top_ranked_rows(
    queries: DataFrame,
    limit: Column,
    ranking: DataFrame,
    order_by: Order,
    page_rows: int,
) -> DataFrame:
    """Join each row of `queries` to the first `limit` rows of a global `ranking`, rounded up to whole pages."""
    page_requests = queries.withColumn(
        "_page", _explode_salts(F.ceil(limit / page_rows))
    )
    pages = with_row_index(ranking, [], order_by, "_place").selectExpr(
        *ranking.columns, f"_place div {page_rows} AS _page"
    )
    pages = save(
        pages.join(page_requests.select("_page").distinct(), "_page", "left_semi")
    )
    return lookup_join(page_requests, pages, ["_page"]).drop("_page")


def with_lag(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    piece: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the previous row's `value` within each group, or null for the first row.

    `piece` splits a group into contiguous ranges of `order_by`. Only the first and last row of each range go
    through the group-wide window.
    """
    range_window = Window.partitionBy(*group_cols, piece).orderBy(order_by)
    is_first = F.row_number().over(range_window) == 1
    is_last = F.lead(F.lit(False), 1, True).over(range_window)
    flagged = rows.withColumns(
        {
            name: F.lag(value).over(range_window),
            "_first": is_first,
            "_end": is_first | is_last,
        }
    )
    cross_range_lag = F.lag(value).over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    )
    boundary_rows = flagged.filter("_end").withColumn(
        name, F.when(F.col("_first"), cross_range_lag).otherwise(F.col(name))
    )
    return flagged.filter("NOT _end").unionByName(boundary_rows).drop("_first", "_end")


def exact_median(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact `median` from its value counts, averaging the middle two for even-sized groups."""
    value_counts = rows.groupBy(*group_cols, value).agg(F.count("*").alias("_count"))
    cumulative_counts = with_prefix_sum(
        value_counts, group_cols, [value], F.col("_count"), "_before"
    )
    middle_values = cumulative_counts.filter(
        "2 * _before <= group_total AND 2 * (_before + _count) >= group_total"
    )
    return middle_values.groupBy(*group_cols).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def _filter_hot_key_candidates(
    rows: DataFrame, on: Sequence[str], fan_out: int
) -> DataFrame:
    """Return the rows whose key could exceed the per-task row target.

    Composite keys are mostly distinct, so counting them all would shuffle as much as the join itself.
    A key can only be hot if its hash bucket is.
    """
    if len(on) == 1:
        return rows
    keys = rows.select(
        *on, F.pmod(F.xxhash64(*on), F.lit(_LOAD_BUCKETS)).alias("_bucket")
    )
    hot_buckets = (
        keys.groupBy("_bucket").count().filter(F.col("count") * fan_out > TASK_ROWS)
    )
    return keys.join(F.broadcast(hot_buckets), "_bucket", "left_semi")


def _salt(rows: DataFrame, count: Column) -> Column:
    """Derive a salt from the row's hash, so that it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*rows.columns), count)


def _explode_salts(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
