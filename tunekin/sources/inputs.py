"""Input table schemas, and the batch and streaming readers that enforce them."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekin.functions.numbers import is_finite
from tunekin.sources.stored import StoredTable

_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}

SCHEMAS = {
    "track_ratings": {
        "seq": "bigint",
        "user_id": "bigint",
        "track_id": "bigint",
        "artist_id": "bigint",
        "rating": "double",
    },
    "artist_ratings": {
        "seq": "bigint",
        "user_id": "bigint",
        "artist_id": "bigint",
        "rating": "double",
    },
    "target_users": {"target_id": "bigint"},
    "track_rating_lines": _LINE_SCHEMA,
    "artist_rating_lines": _LINE_SCHEMA,
    "rating_feed": {
        "event_id": "bigint",
        "user_id": "bigint",
        "track_id": "bigint",
        "artist_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp",
        "received_at": "timestamp",
    },
    "list_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "list_size": "int",
        "requested_at": "timestamp",
    },
}

# Stored types that can be read as a declared type without loss. A timestamp without a time zone is treated as UTC.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"timestamp_ntz"},
}


class InvalidInput(ValueError):
    """Raised when an input is missing, does not match its schema, or contains an invalid row."""


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` with exactly its declared columns and types.

    The source is either `<table_name>.parquet` (a file or directory) or a `StoredTable` written by another job.
    `data_dir` may be a comma-separated list of directories; the first one that contains the table is used.
    """
    for directory in data_dir.split(","):
        path = f"{directory}/{table_name}.parquet"
        if glob_statuses(spark, path):
            _require_columns(spark.read.parquet(path), table_name)
            return spark.read.schema(_schema_ddl(table_name)).parquet(path)
        if (table := StoredTable(spark, f"{directory}/{table_name}")).exists():
            _require_columns(df := table.read(), table_name)
            return df.select(
                *(
                    F.col(column).cast(dtype)
                    for column, dtype in SCHEMAS[table_name].items()
                )
            )
    raise InvalidInput(f"{data_dir} has no table {table_name}")


def glob_statuses(spark: SparkSession, pattern: str) -> list:
    """Return the Hadoop `FileStatus` of each file or directory matching `pattern`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_ratings_and_targets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the recommender's three inputs: track ratings, artist ratings and target users."""
    return read_inputs(
        spark, data_dir, "track_ratings", "artist_ratings", "target_users"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(_schema_ddl(table_name))
    # The streaming file source rejects a single-file path, but accepts a glob matching a file or directory.
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def is_incomplete(df: DataFrame) -> Column:
    """Return a predicate for rows with a null or a non-finite rating. One NaN would corrupt many similarities."""
    conditions = [F.col(column).isNull() for column in df.columns]
    if "rating" in df.columns:
        conditions.append(~is_finite(F.col("rating")))
    return reduce(operator.or_, conditions)


def first_incomplete_row(df: DataFrame) -> Column:
    """Return an aggregate for `raise_if_incomplete`: one incomplete row as a string, or null if there is none."""
    return F.min(F.when(is_incomplete(df), F.struct(*df.columns).cast("string")))


def raise_if_incomplete(table_name: str, incomplete_row: str | None) -> None:
    if incomplete_row:
        raise InvalidInput(
            f"{table_name} has a null or non-finite value in the row {incomplete_row}"
        )


def require_complete(**inputs: DataFrame) -> dict[str, str]:
    """Raise if any input has an incomplete row. Return each input's order-independent digest from the same pass."""
    summaries = []
    for table_name, df in inputs.items():
        digest = F.concat_ws(
            ":", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*sorted(df.columns))))
        )
        summaries.append(df.agg(F.lit(table_name), first_incomplete_row(df), digest))
    results = reduce(DataFrame.union, summaries).collect()
    for table_name, incomplete_row, _ in results:
        raise_if_incomplete(table_name, incomplete_row)
    return {table_name: digest for table_name, _, digest in results}


def _require_columns(df: DataFrame, table_name: str) -> None:
    actual_types = dict(df.dtypes)
    for column, expected in SCHEMAS[table_name].items():
        if column not in actual_types:
            raise InvalidInput(f"{table_name} has no column {column}")
        if actual_types[column] != expected and actual_types[
            column
        ] not in _COMPATIBLE_TYPES.get(expected, ()):
            raise InvalidInput(
                f"{table_name}.{column} is {actual_types[column]}, expected {expected}"
            )


def _schema_ddl(table_name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
