"""Helpers for running this package's array code in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunekin.llm.arrays import text_slices
from tunekin.sources.checkpoints import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's sources to the executors, once per application, so that they need not have it installed."""
    context = spark.sparkContext
    with _ship_lock:
        # If the library is not a directory, it was imported from an archive that Spark has already distributed.
        if context in _shipped_contexts or not _LIBRARY_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _LIBRARY_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_LIBRARY_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{get_shared_folder(spark)}/{_LIBRARY_DIR.name}.zip"
        )
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path)
        stream.write(buffer.getvalue())
        stream.close()
        fs.deleteOnExit(path)
        context.addPyFile(path.toString())
        _shipped_contexts.add(context)


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, casting its output batches to `schema`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (batch.cast(arrow_schema) for batch in function(batches))
        release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `function` with one Arrow array per input column."""
    ship_library(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        release_unused_memory()
        return result

    return F.arrow_udf(lambda *columns: process_batch(*columns), return_type)


def text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    **limits: int,
) -> Callable[..., Column]:
    """Create a UDF that calls `function(texts, *others)` on each slice from `text_slices`, bounded by `limits`."""

    def process_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], **limits)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    return batch_udf(spark, process_slices, return_type)
