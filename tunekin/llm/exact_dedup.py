"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the `name` column).
Adjacent pairs of ids are then encoded the same way, level by level, until each text has a single id. Ids are assigned
by comparing actual values, so different texts cannot collide, and no sort ever handles a value larger than a block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.documents import filter_kept_documents, text_hash, text_or_empty
from tunekin.llm.workers import Batches, map_batches
from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    release_checkpoints,
    save,
)

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_DOCUMENT_KEY = ("doc_id", "text_tag")
# An id is the partition id, followed by this many bits for the value's dense rank within the partition.
_RANK_BITS = 40


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """For each row of `docs`, report which row to keep among those with the same `text`, ignoring whitespace.

    The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without whitespace),
    `text_tag`, and `level` and `name`, which identify the text within this result. Other input columns are ignored.

    The row with the most code points is kept, with ties broken by smallest `doc_id`, nulls last. A null text counts as
    empty. Identical rows each count towards the group size, and at most one of them is `kept`.
    """
    texts = assign_text_ids(docs, block_bytes)
    sort_key = F.struct(-F.col("code_points"), F.col("doc_id").isNull(), *_DOCUMENT_KEY)
    groups = texts.groupBy("level", "name").agg(
        F.sum("repeats").alias("size"), F.min(sort_key).alias("first")
    )
    rows = lookup_join(
        texts, save(groups.filter("size > 1")), ["level", "name"], "size", "left"
    )
    canonical_key = F.coalesce("first", sort_key)
    return rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats"))).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        ((sort_key == canonical_key) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "text_tag",
        "level",
        "name",
    )


def remove_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` flags as `kept`, with all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct document with its `repeats` count and a (`level`, `name`) id shared only by equal texts."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    finished, steps = [], []
    units = _split_into_blocks(docs, block_bytes)
    while not steps or steps[-1].metrics["unfinished"]:
        steps.append(_assign_local_ids(units))
        encoded = _reconcile_boundary_ids(steps[-1])
        finished.append(
            encoded.filter("units = 1").withColumn("level", F.lit(len(finished)))
        )
        units = _adjacent_pairs(encoded.filter("units > 1"))
    texts = reduce(DataFrame.union, finished).select("*", "about.*")
    by_document = texts.groupBy(
        *_DOCUMENT_KEY, "level", "name", "code_points", "text_sha256"
    )
    text_ids = checkpoint(by_document.agg(F.sum("repeats").alias("repeats")))
    release_checkpoints(*steps)
    return text_ids


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Strip whitespace and split each text into one or more blocks. The first holds the text's metadata in `about`."""
    stripped = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit("")),
        _WHITE_SPACE,
        text_or_empty(),
    )
    code_points = F.length(text_or_empty()).alias("code_points")
    texts = docs.select(
        "doc_id", text_hash(), code_points, stripped.cast("binary").alias("bytes")
    ).withColumns(
        {
            "units": F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
                "int"
            ),
            "about": F.struct("code_points", F.sha2("bytes", 256).alias("text_sha256")),
        }
    )
    is_first = F.col("place") == 0
    return texts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("units") - 1))
    ).select(
        *_DOCUMENT_KEY,
        "units",
        "place",
        F.when(is_first, F.col("about")).alias("about"),
        is_first.cast("long").alias("repeats"),
        F.substring(
            "bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes)
        ).alias("value"),
    )


def _adjacent_pairs(encoded: DataFrame) -> DataFrame:
    """Build the next level by pairing the ids at positions 0 and 1, 2 and 3, etc. An unpaired id is padded with -1."""

    def get_id_at(offset: int) -> Column:
        return F.max(F.when(F.col("place") % 2 == offset, F.col("name")).otherwise(-1))

    pair_keys = [
        F.shiftright(F.col("units") + 1, 1).alias("half"),
        F.shiftright("place", 1).alias("pair"),
    ]
    pairs = encoded.groupBy(*_DOCUMENT_KEY, *pair_keys).agg(
        F.max("about").alias("about"),
        F.sum("repeats").alias("repeats"),
        F.concat_ws(",", get_id_at(0), get_id_at(1)).cast("binary").alias("value"),
    )
    return pairs.withColumnsRenamed({"half": "units", "pair": "place"})


def _assign_local_ids(units: DataFrame) -> SizedFrame:
    """Range-partition and sort the units, then replace each `value` with a partition-local id in `name`.

    The leading sort key is a hash only to keep the range bounds small. Bounds may fall within a run of equal values,
    which avoids skew: a block shared by a third of the corpus is spread over a third of the partitions.
    """
    partitioned = units.withColumn("lead", _lead()).repartitionByRange(
        "lead", *_DOCUMENT_KEY, "place"
    )
    passthrough_schema = ", ".join(
        f"{column} {dtype}" for column, dtype in units.drop("value").dtypes
    )
    sorted_units = partitioned.sortWithinPartitions("lead", "value")
    encoded = map_batches(
        sorted_units,
        _number_distinct_values,
        f"{passthrough_schema}, name long, edge binary",
    )
    return save(
        encoded, unfinished=F.count_if(F.col("units") > 1), edges=F.count("edge")
    )


def _lead() -> Column:
    return F.xxhash64("value")


def _number_distinct_values(batches: Batches) -> Batches:
    """Assign consecutive ids to the distinct values of one sorted partition.

    Values with the partition's first or last hash may also occur in other partitions. Each such boundary value is
    emitted once in an extra row, with its id in `name`, the value in `edge` and all other columns null.
    """
    last_id, last_value, boundaries = (
        TaskContext.get().partitionId() << _RANK_BITS,
        pa.nulls(1, pa.binary()),
        None,
    )
    for batch in batches:
        values = batch["value"].cast(pa.binary())
        is_new = pc.not_equal(
            values, pa.concat_arrays([last_value, values[:-1]])
        ).fill_null(True)
        ids = pa.array(last_id + np.cumsum(is_new.to_numpy(zero_copy_only=False)))
        last_id, last_value = ids[-1].as_py(), values[-1:]

        runs = pa.table({"lead": batch["lead"], "name": ids, "edge": values})
        boundary_hashes = pa.array(
            [(runs if boundaries is None else boundaries)["lead"][0], batch["lead"][-1]]
        )
        runs = runs.filter(pc.and_(is_new, pc.is_in(runs["lead"], boundary_hashes)))
        boundaries = (
            runs
            if boundaries is None
            else pa.concat_tables(
                [boundaries.filter(pc.is_in(boundaries["lead"], boundary_hashes)), runs]
            )
        )

        passthrough = batch.drop_columns(["lead", "value"])
        yield passthrough.append_column("name", ids).append_column(
            "edge", pa.nulls(len(batch), pa.binary())
        )
    if boundaries is not None:
        null_columns = {
            field.name: pa.nulls(len(boundaries), field.type)
            for field in passthrough.schema
        }
        yield from pa.table(
            null_columns | {"name": boundaries["name"], "edge": boundaries["edge"]}
        ).combine_chunks().to_batches()


def _reconcile_boundary_ids(step: SizedFrame) -> DataFrame:
    """Return the units of `step`, mapping each value that spans several partitions to its smallest id."""
    boundaries = (
        step.frame.filter("edge IS NOT NULL")
        .groupBy("edge")
        .agg(F.collect_list("name").alias("names"))
    )
    id_mapping = SizedFrame(
        boundaries.selectExpr("explode(names) AS name", "array_min(names) AS shared"),
        step.metrics["edges"],
    )
    units = step.frame.filter("units IS NOT NULL").join(
        id_mapping.lookup, "name", "left"
    )
    return units.withColumn("name", F.coalesce("shared", "name")).drop("shared", "edge")
