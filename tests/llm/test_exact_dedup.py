"""Test block-based exact deduplication against full-text comparison in SQL."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_null_safe, documents, documents_table, odd_rows
from tunekin.llm import exact_dedup
from tunekin.llm.exact_dedup import find_exact_duplicates, remove_exact_duplicates
from tunekin.llm.jobs import exact_duplicate_groups
from tunekin.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL


def assert_matches_sql(actual_df, table: pa.Table):
    with duckdb.connect() as connection:
        expected = connection.register("documents", table).sql(
            EXACT_DUPLICATE_GROUPS_SQL
        )
        assert sort_null_safe(
            actual_df.select(*expected.columns).collect()
        ) == sort_null_safe(expected.fetchall())


def similar_rows():
    """Return rows whose texts use a two-letter alphabet and share most blocks. A third of the texts are identical."""
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab ", [8, 1, 1], k=rng.randrange(18))) for _ in range(400)
    ]
    return list(enumerate([*texts, *["ab ba ab ba ab"] * 200]))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("rows", "block_bytes"), [(odd_rows, 2048), (similar_rows, 3), (list, 8)]
)
def test_duplicate_groups_match_full_text_comparison(spark, rows, block_bytes):
    assert_matches_sql(
        find_exact_duplicates(documents(spark, rows()), block_bytes),
        documents_table(rows()),
    )


@pytest.mark.side_by_side
def test_duplicate_groups_match_sql_on_sample_corpus(spark, sample_dir):
    table = spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    assert_matches_sql(exact_duplicate_groups(spark, sample_dir), table)


@pytest.mark.side_by_side
def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "ab"),
        (4, "b a"),
        (4, "b a"),
        (4, "c"),
        (None, "d"),
        (None, "d"),
        (None, "c"),
        (6, None),
    ]
    docs = documents(spark, [*rows, (7, ""), (6, None)]).withColumn(
        "nested", F.create_map(F.lit(1), F.lit(2))
    )
    deduped_df = remove_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, "a b"), (4, "b a"), (4, "c"), (None, "d"), (6, None)]
    assert sort_null_safe(
        deduped_df.select("doc_id", "text", "kept", "key").collect()
    ) == sort_null_safe((*row, "kept", "key") for row in expected)


def test_block_ids_are_consistent_across_ranges_despite_hash_collisions(
    spark, monkeypatch, large_data_limits
):
    monkeypatch.setattr(exact_dedup, "_lead", lambda: F.crc32("value") % 3)
    actual_df = find_exact_duplicates(documents(spark, similar_rows()), block_bytes=5)
    assert_matches_sql(actual_df, documents_table(similar_rows()))
