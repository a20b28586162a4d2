"""Strict loading of rating files. Line order matters to the recommender, so it is preserved in the `seq` column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.functions.parsing import (
    ARTIST_FIELDS,
    TRACK_FIELDS,
    parse_error_reason,
    parse_fields,
    first_bad_field,
)
from tunekin.operators.skew import lookup_join, top_k, with_prefix_sum
from tunekin.sources.checkpoints import SizedFrame, save
from tunekin.sources.inputs import InvalidInput
from tunekin.sources.text_files import is_single_file, read_lines


class LoadedFiles(NamedTuple):
    """The records from accepted files (`rows`) and the first malformed line of each rejected file (`refused`)."""

    rows: DataFrame
    refused: SizedFrame


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `line` into typed `fields` columns and add `bad_field`, which is null for a valid line."""
    return lines.withColumns(parse_fields(F.col("line"), fields)).withColumn(
        "bad_field", first_bad_field(fields)
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("bad_field").isNull()).drop("bad_field")


def malformed_lines(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the raw lines that failed to parse, with their `bad_field` and a `reason`."""
    reason = parse_error_reason(F.col("line"), F.col("bad_field"), fields).alias(
        "reason"
    )
    return parsed.filter(F.col("bad_field").isNotNull()).select(
        "file_name", "line_no", "line", "bad_field", reason
    )


def load_rating_files(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> LoadedFiles:
    """Load the files under `path`, rejecting any with a malformed line. Raise if `path` is itself a rejected file.

    `seq` numbers the accepted lines consecutively from 1, ordered by file name and line number.
    """
    line_if_malformed = F.when(F.col("bad_field").isNotNull(), F.col("line"))
    lines = read_lines(
        spark,
        path,
        lambda df: parse_lines(df, fields).withColumn("line", line_if_malformed),
    )
    rejected = save(
        top_k(
            malformed_lines(lines, fields), ["file_name"], ["line_no"], 1, "place"
        ).drop("place")
    )
    if rejected.rows and is_single_file(spark, path):
        raise _malformed_file_error(rejected)
    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count("bad_field").alias("faults")
    )
    accepted = file_stats.filter("faults = 0").drop("faults")
    offsets = save(
        with_prefix_sum(accepted, [], ["file_name"], F.col("lines"), "offset")
    )
    rows = lookup_join(
        lines.select("file_name", "line_no", *fields), offsets, ["file_name"], "lines"
    )
    return LoadedFiles(
        rows.select((F.col("offset") + F.col("line_no")).alias("seq"), *fields),
        rejected,
    )


def read_track_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read `user,track,artist,rating` lines, failing on any malformed one."""
    return _rows_or_raise(load_rating_files(spark, path, TRACK_FIELDS))


def read_artist_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read `user,artist,rating` lines, raising if any is malformed."""
    return _rows_or_raise(load_rating_files(spark, path, ARTIST_FIELDS))


def _rows_or_raise(loaded: LoadedFiles) -> DataFrame:
    if loaded.refused.rows:
        raise _malformed_file_error(loaded.refused)
    return loaded.rows


def _malformed_file_error(rejected: SizedFrame) -> InvalidInput:
    first_error = rejected.frame.orderBy("file_name").first()
    return InvalidInput(
        f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason}"
    )
