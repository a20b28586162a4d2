"""Helpers for running streams that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tunekin.sources.checkpoints import checkpoint, temporary_checkpoints


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch and checkpoints its progress under `output_dir`.

    Each batch is materialized exactly once, even if `process_batch` skips it as a replay, because stateful operators
    only commit their state once their output is fully consumed.
    """
    spark = df.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints():
            # AQE is disabled in a stateful stream's session. The union rebinds the batch to the job's session.
            process_batch(
                spark.createDataFrame([], batch.schema)
                .limit(0)
                .union(checkpoint(batch)),
                batch_id,
            )

    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .foreachBatch(run_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
