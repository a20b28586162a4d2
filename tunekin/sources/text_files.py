"""Read and write text files as rows of `file_name`, `line_no` and `line`.

Files are processed in chunks so that no task handles an entire large file. Each output file is a directory of numbered
chunks, `file_name=NAME/piece=N/`, which is read back as one logical file NAME. Regular files are named by their path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunekin.sources.checkpoints import checkpoint, save
from tunekin.sources.inputs import glob_statuses

LINES_PER_CHUNK = 2_000_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/piece=[0-9]+/[^/]+\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_lines(
    lines: DataFrame, output_dir: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Write each file's lines in `line_no` order to `output_dir`, which must not exist yet."""
    line_index = F.col("line_no") - 1
    # Readers strip one BOM from the start of a chunk, so a first line that begins with a BOM needs an extra one.
    needs_bom = (line_index % piece_lines == 0) & F.col("line").startswith(
        _BYTE_ORDER_MARK
    )
    chunks = lines.select(
        F.url_encode("file_name").alias("file_name"),
        F.lpad(F.floor(line_index / piece_lines).cast("string"), 12, "0").alias(
            "piece"
        ),
        "line_no",
        F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "line"))
        .otherwise(F.col("line"))
        .alias("line"),
    )
    ordered = chunks.repartition("file_name", "piece").sortWithinPartitions(
        "file_name", "piece", "line_no"
    )
    ordered.drop("line_no").write.partitionBy("file_name", "piece").text(output_dir)


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read the lines under `path`, numbered from 1 within each file regardless of input splits.

    Each task numbers its own rows, so only per-split line counts are shuffled. `parse` may add columns, which are
    computed once and checkpointed for reuse.
    """
    scan = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    # The IDs depend on how this scan was partitioned, so checkpoint to prevent recomputation.
    lines = checkpoint(parse(scan))
    splits = lines.groupBy("_path", "_start").agg(
        F.count("*").alias("lines"), F.min("_id").alias("first_id")
    )
    splits = splits.withColumn("file_name", _file_name(F.col("_path")))
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_path", "_start")
    ) - F.col("lines")
    offsets = save(
        splits.select(
            "_path",
            "_start",
            "file_name",
            (lines_before + 1 - F.col("first_id")).alias("_shift"),
        )
    )
    line_no = (F.col("_id") + F.col("_shift")).alias("line_no")
    data_columns = lines.drop("_path", "_start", "_id").columns
    return lines.join(offsets.lookup, ["_path", "_start"]).select(
        "file_name", line_no, *data_columns
    )


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` matches exactly one regular file or one chunked file's directory."""
    matches = glob_statuses(spark, path)
    return len(matches) == 1 and (
        matches[0].isFile() or matches[0].getPath().getName().startswith("file_name=")
    )


def _file_name(path: Column) -> Column:
    encoded_name = F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1)
    # The name was escaped three times: by `write_lines`, as a partition value, and as part of a URI.
    name = F.url_decode(F.url_decode(F.url_decode(encoded_name)))
    decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return (
        F.when(encoded_name == "", decoded_path)
        .when(encoded_name == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(name)
    )
