"""Streaming ingestion of rating lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tunekin.sources.rating_files import malformed_lines, parse_lines, valid_lines
from tunekin.sources.stored import StoredTable
from tunekin.streaming.batches import for_each_batch


def load_lines(
    lines: DataFrame, fields: Sequence[str], output_dir: str
) -> DataStreamWriter:
    """Append valid lines to the typed `ratings` table and malformed lines to the `quarantine` table."""

    def select_valid_ratings(parsed: DataFrame) -> DataFrame:
        return valid_lines(parsed).select("file_name", "line_no", *fields)

    parsed = parse_lines(lines, fields)
    ratings = StoredTable(lines.sparkSession, f"{output_dir}/ratings").create(
        select_valid_ratings(parsed).schema
    )
    quarantine = StoredTable(lines.sparkSession, f"{output_dir}/quarantine").create(
        malformed_lines(parsed, fields).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ratings.add(select_valid_ratings(batch), batch_id=batch_id)
        quarantine.add(malformed_lines(batch, fields), batch_id=batch_id)

    return for_each_batch(parsed, process_batch, output_dir)
