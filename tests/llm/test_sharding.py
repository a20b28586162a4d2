"""Tests for minimax sharding, checked against the optimal contiguous partitioning from dynamic programming."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_null_safe, documents, odd_rows
from tunekin.llm.jobs import document_shards
from tunekin.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.side_by_side


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_optimal(assignments, num_shards):
    """Assert that the (group, size, shard, slot) assignments are valid and minimise the largest shard."""
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in sorted(assignments):
        group_sizes[group, shard] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    shard_ids = [shard for _, shard in group_sizes]
    assert len(group_sizes) == len(
        {group for group, _ in group_sizes}
    ) and shard_ids == sorted(shard_ids)
    assert sorted(shard_sizes) == list(range(min(num_shards, len(group_sizes))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        group_sizes.values(), num_shards
    )


SIZES = {
    "long-tailed": lambda rng: [
        (rng.randrange(150), int(rng.paretovariate(1) * 1e7)) for _ in range(200)
    ],
    "one group has a third": lambda rng: [
        (rng.choice([40, group, group]), 9) for group in range(200)
    ],
    "a giant comes last": lambda rng: [*((group, 1) for group in range(9)), (9, 1000)],
    "all equal": lambda rng: [(group, 5) for group in range(23)],
    "fewer groups than shards": lambda rng: [(1, 4), (1, 4), (2, 1)],
}


@pytest.mark.parametrize("kind", SIZES)
def test_minimises_max_shard_size_over_contiguous_partitions(spark, kind):
    df = spark.createDataFrame(
        SIZES[kind](random.Random(kind)), "group long, size long"
    )
    sharded_df = assign_shards(
        df.withColumn("doc_id", F.lit(1)), 5, F.col("size"), F.col("group")
    )
    assert_optimal(sharded_df.select("group", "size", "shard", "slot").collect(), 5)


@pytest.mark.parametrize("shards", [1, 3])
def test_edge_case_documents_keep_their_columns_and_are_written_in_slot_order(
    spark, tmp_path, shards
):
    sharded_df = assign_shards(documents(spark, odd_rows()), shards)
    rows = sharded_df.collect()
    assert sort_null_safe((row.doc_id, row.text) for row in rows) == sort_null_safe(
        odd_rows()
    )
    assert {(row.size, row.group, row.rank) for row in rows} == {
        ("size", "group", "rank")
    }
    encoded = [((row.text or "").encode(), row.shard, row.slot) for row in rows]
    assert_optimal(
        [
            (hashlib.sha256(text).digest(), len(text) + 1, *position)
            for text, *position in encoded
        ],
        shards,
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 0 for row in rows)))


def test_splits_sample_corpus_into_sixteen_balanced_shards(spark, sample_dir):
    sharded_pdf = document_shards(spark, sample_dir).toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    groups = sharded_pdf.groupby(["text_crc32", "size"])
    assert len(shard_sizes) == 16 and (groups.shard.nunique() == 1).all()
    assert shard_sizes.max() <= shard_sizes.mean() + groups["size"].sum().max()


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
