"""Parquet tables with atomic commits, so an interrupted job never exposes a partial result."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunekin.operators import skew

# Compact the newest parts once there are this many and the oldest of them is no larger than the rest combined.
MERGED_PARTS = 8
BUCKET_ROWS = 2_000_000

# Parts and version files written by this process, keyed by table path. Cleanup never deletes any other files.
_own_files: defaultdict[str, set[str]] = defaultdict(set)


class _Part(NamedTuple):
    name: str
    rows: int
    buckets: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    batch_id: int = -1
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    parts: list[_Part] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"_versions/{self.number:010d}.json"

    @property
    def files(self) -> set[str]:
        return {self.file, *(part.name for part in self.parts)}


class StoredTable:
    """A versioned, single-writer table stored under `path` as Parquet directories called parts.

    Each commit writes a new part, then publishes a small version file listing the active parts. Readers use the
    latest version file, so commits are atomic. A write with a `batch_id` is skipped if that batch or a later one
    has already been committed, which makes micro-batch replays idempotent.

    Write cost scales with the size of the change. Only similarly sized parts are compacted, so a row is rewritten
    about once each time the table doubles. Large parts are hash-bucketed on the `bucket_by` columns so that
    `read_near` can prune most of the table. If the table has a `key`, `bucket_by` must be a subset of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid after the next commit, but not the one after that."""
        version = self._published()
        return self._live_rows(version, None)

    def read_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Like `read`, but scan only the buckets that could match `lookup_keys` on the `bucket_by` columns."""
        version = self._published()
        max_buckets = max((part.buckets for part in version.parts), default=1)
        if max_buckets == 1:
            return self._live_rows(version, None)
        matching_buckets = (
            lookup_keys.select(self._bucket(version, max_buckets)).distinct().collect()
        )
        return self._live_rows(version, [bucket for (bucket,) in matching_buckets])

    def create(self, schema: StructType | str) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                _Version(),
                _Version(1, -1, struct_type.jsonValue(), self.key, self.bucket_by),
            )
        return self

    def replace(self, rows: DataFrame) -> StoredTable:
        """Overwrite the table with `rows`."""
        self._change(self._current(), rows, None, kept_parts=[], batch_id=None)
        return self

    def add(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> StoredTable:
        """Append `rows`. In a keyed table, upsert them, replacing all rows per key, and delete the `removed` keys."""
        version = self._current()
        if batch_id is None or batch_id > version.batch_id:
            self._change(version, rows, removed, version.parts, batch_id)
        return self

    def leftovers(self) -> list[str]:
        """List the paths of obsolete parts and version files. A run only cleans up the files it wrote."""
        statuses = [
            *self._files.globStatus(self._at("part-*")),
            *self._files.globStatus(self._at("_versions/*")),
        ]
        active_names = {name.rpartition("/")[2] for name in self._current().files}
        return [
            status.getPath().toString()
            for status in statuses
            if status.getPath().getName() not in active_names
        ]

    def _change(
        self,
        old: _Version,
        rows: DataFrame,
        removed: DataFrame | None,
        kept_parts: list[_Part],
        batch_id: int | None,
    ) -> None:
        new = _Version(
            number=old.number + 1,
            batch_id=old.batch_id if batch_id is None else batch_id,
            schema=rows.schema.jsonValue(),
            key=self.key or old.key,
            bucket_by=self.bucket_by or old.bucket_by,
        )
        changes = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(*new.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        part = self._write(new, changes.withColumn("_version", F.lit(new.number)))
        self._publish(
            old,
            replace(
                new,
                parts=(
                    self._merged(new, [*kept_parts, part]) if part.rows else kept_parts
                ),
            ),
        )

    def _merged(self, version: _Version, parts: list[_Part]) -> list[_Part]:
        """Compact the newest parts if eligible, bucket them if large, and return the updated part list."""
        sizes = [part.rows for part in parts]
        eligible_starts = (
            i
            for i in range(len(parts) - MERGED_PARTS + 1)
            if 2 * sizes[i] <= sum(sizes[i:])
        )
        start = next(eligible_starts, len(parts) - 1)
        # Bucket counts are powers of two, so each bucket maps to exactly one bucket of any smaller part.
        num_buckets = (
            1 << (sum(sizes[start:]) // BUCKET_ROWS).bit_length()
            if version.bucket_by
            else 1
        )
        if start == len(parts) - 1 and num_buckets == 1:
            return parts
        rows = self._newest_rows(version, parts[start:], None)
        # Retain tombstones while an older part may still contain their keys.
        return [
            *parts[:start],
            self._write(
                version, rows if start else rows.filter("NOT _removed"), num_buckets
            ),
        ]

    def _write(self, version: _Version, rows: DataFrame, num_buckets: int = 1) -> _Part:
        name = f"part-{version.number:010d}-{uuid.uuid4().hex}"
        observation = Observation()
        _own_files[self.path].add(name)
        if num_buckets > 1:
            rows = rows.withColumn("_bucket", self._bucket(version, num_buckets)).hint(
                "rebalance", "_bucket"
            )
        writer = rows.observe(observation, F.count("*").alias("rows")).write
        writer.parquet(
            f"{self.path}/{name}", partitionBy="_bucket" if num_buckets > 1 else None
        )
        return _Part(name, observation.get["rows"], num_buckets)

    def _publish(self, old: _Version, new: _Version) -> None:
        temp_path = self._at(f"_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(new)).encode())
        finally:
            stream.close()
        if self._current().number != old.number or not self._files.rename(
            temp_path, self._at(new.file)
        ):
            raise RuntimeError(f"Another writer changed {self.path} first")

        owned_files = _own_files[self.path]
        owned_files.add(new.file)
        for expired in owned_files - new.files - old.files:
            self._files.delete(self._at(expired), True)
            owned_files.remove(expired)

    def _current(self) -> _Version:
        version_files = self._files.globStatus(self._at("_versions/*.json"))
        if not version_files:
            return _Version()
        stream = self._files.open(version_files[len(version_files) - 1].getPath())
        try:
            version = _Version(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()
        return replace(version, parts=[_Part(*part) for part in version.parts])

    def _published(self) -> _Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def _live_rows(self, version: _Version, bucket_ids: list[int] | None) -> DataFrame:
        return (
            self._newest_rows(version, version.parts, bucket_ids)
            .filter("NOT _removed")
            .drop("_removed", "_version")
        )

    def _newest_rows(
        self, version: _Version, parts: list[_Part], bucket_ids: list[int] | None
    ) -> DataFrame:
        """Return the rows and tombstones in `parts` that are not superseded by a later part in the list."""
        rows = self._scan(version, parts, bucket_ids)
        if not version.key or len(parts) < 2:
            return rows
        latest = (
            self._scan(version, parts[1:], bucket_ids)
            .groupBy(*version.key)
            .agg(F.max("_version").alias("_newest"))
        )
        joined = rows.join(latest, version.key, "left")
        return joined.filter("_newest IS NULL OR _version = _newest").select(
            rows.columns
        )

    def _scan(
        self, version: _Version, parts: list[_Part], bucket_ids: list[int] | None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_removed", "boolean")
            .add("_version", "integer")
        )
        scans = [
            self._scan_buckets(schema, part, bucket_ids)
            for part in parts
            if bucket_ids and part.buckets > 1
        ]
        if unpruned_paths := [
            f"{self.path}/{part.name}"
            for part in parts
            if bucket_ids is None or part.buckets == 1
        ]:
            scans.append(
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*unpruned_paths)
            )
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def _scan_buckets(
        self, schema: StructType, part: _Part, bucket_ids: list[int]
    ) -> DataFrame:
        part_dir = f"{self.path}/{part.name}"
        part_bucket_ids = sorted({bucket % part.buckets for bucket in bucket_ids})
        reader = self.spark.read.schema(
            StructType([*schema]).add("_bucket", "long")
        ).option("basePath", part_dir)
        try:
            # Without the glob, Spark would list the files of every bucket before partition pruning.
            rows = reader.parquet(
                f"{part_dir}/_bucket={{{','.join(map(str, part_bucket_ids))}}}"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # An empty bucket has no directory, but the part itself must exist.
            rows = reader.parquet(part_dir)
        return rows.filter(F.col("_bucket").isin(part_bucket_ids)).drop("_bucket")

    def _bucket(self, version: _Version, num_buckets: int) -> Column:
        schema = StructType.fromJson(version.schema)
        columns = [
            F.col(name).cast(schema[name].dataType) for name in version.bucket_by
        ]
        return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows).read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the stored table at `path`."""
    return StoredTable(spark, path).read()


def write_recommendations(recs: DataFrame, path: str, format: str = "parquet") -> None:
    """Export recommendations as plain files in a new directory. Each user's list is in one file, sorted by rank."""
    row_count = recs.count()
    partitioned = (
        skew.repartition_for_fan_out(recs, ["target_id"], row_count)
        if row_count > skew.TASK_ROWS
        else recs.repartition("target_id")
    )
    partitioned.sortWithinPartitions("target_id", "rec_rank").write.format(format).save(
        path
    )
