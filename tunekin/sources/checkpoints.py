"""Persist intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count
from threading import Event, Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES = 16 << 20
# Size estimates for variable-length values in lookup tables: file paths, factor vectors, and small sketches or bitmaps.
_LONG_VALUE_BYTES = {StringType: 2100, ArrayType: 2100, BinaryType: 4200}
_SWEEP_SECONDS = 15
# A checkpoint larger than this implies enough shuffle data to justify an immediate cleanup.
_SWEEP_BYTES = 16 << 20

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_current_passes: ContextVar[tuple[list, ...]] = ContextVar("current_passes", default=())
_removers: WeakKeyDictionary[DataFrame, Callable[[], Any]] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tunekin-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `output` if provided, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def create_scratch_folder(
    spark: SparkSession, name: str
) -> tuple[str, Callable[[], Any]]:
    """Create a temporary folder under the shared folder and return its path and a callback that deletes it.

    If not deleted earlier, it is deleted when the enclosing `temporary_checkpoints` block or the application exits.
    """
    path = resolve_output_folder(spark, None, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    delete_folder = partial(fs.delete, hadoop_path, True)
    if (cleanup_stack := _cleanup.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(delete_folder)
    for pass_cleanups in _current_passes.get():
        pass_cleanups.append(delete_folder)
    return path, delete_folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise `frame` and truncate its lineage by writing it to a scratch folder.

    `DataFrame.checkpoint` retains the plan's size estimate, which every join multiplies, so in iterative jobs it
    quickly reaches millions of digits. Parquet gives the optimiser the actual size and enables column pruning.
    """
    spark = frame.sparkSession
    path, delete_folder = create_scratch_folder(spark, "step")
    # Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
    frame.write.mode("append").option("parquet.enable.dictionary", False).parquet(path)
    checkpointed_df = spark.read.schema(frame.schema).parquet(path)
    _removers[checkpointed_df] = delete_folder
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(hadoop_path)
        .getLength()
        > _SWEEP_BYTES
    ):
        clean_up_shuffles(spark)
    return checkpointed_df


def release_checkpoints(*frames: DataFrame | SizedFrame | None) -> None:
    """Delete the files of checkpoints that will not be read again. Frames that are not checkpoints are ignored."""
    for frame in filter(None, frames):
        if delete_folder := _removers.pop(
            frame.frame if isinstance(frame, SizedFrame) else frame, None
        ):
            delete_folder()


def checkpointed_passes() -> Iterator[int]:
    """Yield iteration numbers starting at 1, deleting old checkpoints as the loop advances.

    Each iteration may read only checkpoints from the current or previous iteration. Checkpoints from the last two
    iterations are retained after the loop ends.
    """
    previous_cleanups: list[Callable[[], Any]] = []
    for iteration in count(1):
        current_cleanups: list[Callable[[], Any]] = []
        outer_passes = _current_passes.get()
        _current_passes.set((*outer_passes, current_cleanups))
        try:
            yield iteration
        finally:
            _current_passes.set(outer_passes)
        for delete_folder in previous_cleanups:
            delete_folder()
        previous_cleanups = current_cleanups


def clean_up_shuffles(spark: SparkSession) -> None:
    """Force a JVM garbage collection, since Spark only deletes unreferenced shuffle files after GC."""
    # Run a trivial query because Spark's listeners retain a reference to the most recent one.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


@contextmanager
def dropping_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Run periodic GC to free unused shuffle files during a long call with no cleanup hook, such as an MLlib fit."""
    stop_event = Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(_SWEEP_SECONDS):
            spark._jvm.System.gc()

    gc_thread = Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete checkpoints created inside the block on exit so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def build_in_batches(
    num_batches: int, build_batch: Callable[[int], DataFrame]
) -> DataFrame:
    """Call `build_batch` for each zero-based batch index and union the results.

    With multiple batches, each batch's shuffle files and intermediate checkpoints are deleted once it is written.
    """
    if num_batches <= 1:
        return build_batch(0)
    batch_dfs, outer_context = [], copy_context()
    for batch_index in range(num_batches):
        with temporary_checkpoints():
            batch_dfs.append(outer_context.run(checkpoint, build_batch(batch_index)))
        clean_up_shuffles(batch_dfs[-1].sparkSession)
    return reduce(DataFrame.unionByName, batch_dfs)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame, usually checkpointed, with its row count and any metrics observed while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.rows * _width(self.frame.schema) <= BROADCAST_BYTES

    @property
    def lookup(self) -> DataFrame:
        """Return the DataFrame for the lookup side of a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame


def save(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint `frame`, counting its rows and computing the named aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(
        frame.observe(observation, F.count("*").alias("rows"), *metric_cols)
    )
    observed_metrics = observation.get
    return SizedFrame(checkpointed_df, observed_metrics.pop("rows"), observed_metrics)


def ensure_sized(frame: DataFrame, max_rows: int) -> SizedFrame:
    """Wrap `frame` as is if `max_rows` is small enough to broadcast, otherwise checkpoint it to get its row count."""
    bounded = SizedFrame(frame, max_rows)
    return bounded if bounded.is_small else save(frame)


def _width(kind: DataType) -> int:
    if isinstance(kind, StructType):
        return sum(_width(column.dataType) for column in kind)
    return _LONG_VALUE_BYTES.get(type(kind), 8)
