"""Global running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunekin.sources.checkpoints import checkpoint


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add a column for each named integer expression, holding its sum over all preceding rows in `order_by` order.

    The rows are range-partitioned, and each partition's running sum is offset by the subtotals of earlier partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    subtotals = {row["_range"]: row for row in subtotals_df.collect()}
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_running_total(name: str) -> Column:
        sums = (
            subtotals[index][name] if index in subtotals else 0
            for index in range(max(subtotals, default=0))
        )
        partition_offset = long_array(accumulate(sums, initial=0))[F.col("_range")]
        return partition_offset + F.coalesce(
            F.sum(exprs[name]).over(preceding_window), F.lit(0)
        )

    return partitioned_df.withColumns(
        {name: build_running_total(name) for name in exprs}
    ).drop("_range")


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal from one SQL expression, which avoids a JVM call per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )
