"""Tests for stored tables, checkpoints and input validation."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.made_up import input_frame
from tunekin import read_table, write_recommendations
from tunekin.sources import stored
from tunekin.sources.checkpoints import (
    checkpoint,
    checkpointed_passes,
    release_checkpoints,
    get_shared_folder,
    temporary_checkpoints,
)
from tunekin.sources.inputs import InvalidInput, read_input, require_complete
from tunekin.sources.stored import StoredTable, publish


def pairs(spark, values):
    return spark.sql(f"VALUES {values} AS pairs(key, value)")


def test_publish_overwrites_existing_rows(spark, tmp_path):
    previous_snapshot = publish(pairs(spark, "(1, 'a')"), str(tmp_path))
    publish(pairs(spark, "(2, 'b')"), str(tmp_path))
    assert sorted_rows(read_table(spark, str(tmp_path))) == [(2, "b")]
    assert sorted_rows(previous_snapshot) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    publish(pairs(spark, "(1, 'a')"), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(8).selectExpr(
                "id AS key", "IF(id < 7, 'b', raise_error('lost')) AS value"
            ),
            str(tmp_path),
        )
    assert sorted_rows(read_table(spark, str(tmp_path))) == [(1, "a")]


def test_upserts_and_deletes_apply_to_all_rows_of_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGED_PARTS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"]).replace(
        pairs(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd')")
    )
    table.add(
        pairs(spark, "(1, 'e')"), removed=pairs(spark, "(1, ''), (2, '')"), batch_id=0
    )
    assert sorted_rows(read_table(spark, str(tmp_path))) == [(1, "e"), (3, "d")]
    table.add(pairs(spark, "(4, 'f')"), removed=pairs(spark, "(3, '')"), batch_id=1)
    table.add(pairs(spark, "(2, 'g'), (2, 'h')"), batch_id=2)
    table.add(pairs(spark, "(2, 'replayed')"), batch_id=2)
    assert sorted_rows(table.read()) == [(1, "e"), (2, "g"), (2, "h"), (4, "f")]


def row_counts_by_file(folder):
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


def test_appends_have_bounded_space_and_write_amplification(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    written = {}
    for num_appends in range(1, 101):
        table.add(
            spark.range(100 * num_appends - 100, 100 * num_appends, numPartitions=1)
        )
        written |= (on_disk := row_counts_by_file(tmp_path))
        assert sum(on_disk.values()) <= 2 * 100 * num_appends
    assert sorted_rows(table.read()) == [(i,) for i in range(10_000)]
    assert sum(written.values()) < 5 * 10_000
    assert len(list(tmp_path.glob("_versions/*.json"))) == 2


def test_files_from_previous_run_are_reported_but_not_deleted(spark, tmp_path):
    publish(pairs(spark, "(1, 'a')"), str(tmp_path))
    previous_paths = set(tmp_path.rglob("*"))
    del stored._own_files[str(tmp_path)]
    for _ in range(3):
        table = StoredTable(spark, str(tmp_path)).replace(pairs(spark, "(2, 'b')"))
    assert (
        previous_paths <= set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("part-*"))) == 3
    )
    assert (
        len({Path(urlparse(path).path) for path in table.leftovers()} & previous_paths)
        == 2
    )


def test_bucketed_table_matches_reference_dict_and_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BUCKET_ROWS", 20)
    monkeypatch.setattr(stored, "MERGED_PARTS", 3)
    rng, expected = random.Random(0), dict.fromkeys(range(300), -1)
    table = StoredTable(spark, str(tmp_path), ["key"], bucket_by=["key"])
    table.replace(spark.range(300).selectExpr("int(id) AS key", "-1 AS value"))
    for batch in range(7):
        keys = rng.sample(range(40), 16)
        table.add(
            *(
                pairs(spark, ", ".join(f"({key}, {batch})" for key in subset))
                for subset in (keys[:10], keys[10:])
            )
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict.fromkeys(keys[:10], batch)
    assert dict(sorted_rows(read_table(spark, str(tmp_path)))) == expected

    pruned = table.read_near(spark.range(3).toDF("key"))
    assert sorted_rows(pruned.filter("key < 3")) == sorted(
        pair for pair in expected.items() if pair[0] < 3
    )
    assert (
        sum(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in pruned.inputFiles()
        )
        < len(expected) / 2
    )


def test_partition_pruning_handles_empty_buckets(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(stored, "BUCKET_ROWS", 20)
    table = StoredTable(spark, str(tmp_path), bucket_by=["key"]).replace(
        spark.range(300).selectExpr("7L AS key", "id")
    )
    for start, stop, expected_count in [
        (0, 0, 0),
        (0, 1, 0),
        (7, 8, 300),
        (0, 100, 300),
    ]:
        pruned = table.read_near(spark.range(start, stop).toDF("key"))
        assert sorted_rows(pruned) == [(7, i) for i in range(expected_count)]
    pruned.explain("formatted")
    assert re.search(r"PartitionFilters: .*_bucket", capsys.readouterr().out)


def test_missing_bucketed_part_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "BUCKET_ROWS", 20)
    table = StoredTable(spark, str(tmp_path), bucket_by=["id"]).replace(spark.range(50))
    expired_version = table._current()
    table.replace(spark.range(1)).replace(spark.range(1))
    monkeypatch.setattr(table, "_current", lambda: expired_version)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        table.read_near(spark.range(3))


def test_loop_retains_only_last_two_checkpoints(spark):
    initial_df = checkpoint(spark.range(3))
    folders = []
    df = initial_df
    for iteration in checkpointed_passes():
        df = checkpoint(df.selectExpr("id + 1 AS id"))
        folders.append(Path(urlparse(df.inputFiles()[0]).path))
        if iteration == 4:
            break
    assert [folder.exists() for folder in folders] == [False, False, True, True]
    assert sorted_rows(df) == [(4,), (5,), (6,)] and initial_df.count() == 3
    release_checkpoints(df, spark.read.parquet(str(folders[2])))
    assert [folder.exists() for folder in folders[2:]] == [True, False]


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
def test_exported_recommendations_round_trip(spark, tmp_path, format):
    recs = spark.range(12).selectExpr(
        "id % 3 AS target_id", "id div 3 + 1 AS rec_rank", "100 - id AS track_id"
    )
    write_recommendations(recs, str(tmp_path / "lists"), format)
    assert sorted_rows(
        spark.read.schema(recs.schema).format(format).load(str(tmp_path / "lists"))
    ) == sorted_rows(recs)


def test_temporary_checkpoints_deletes_only_checkpoints_in_scope(spark):
    outer_df = checkpoint(spark.range(3))
    with temporary_checkpoints():
        inner_path = Path(urlparse(checkpoint(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_narrower_types_are_widened(spark, tmp_path):
    columns = "1 AS request_id, 2S AS user_id, 3Y AS list_size, TIMESTAMP_NTZ'1970-01-01 00:00:01' AS requested_at"
    spark.sql(f"SELECT {columns}, 'ignored' AS note").write.parquet(
        f"{tmp_path}/list_requests.parquet"
    )
    requests = read_input(spark, str(tmp_path), "list_requests")
    assert [dtype for _, dtype in requests.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "timestamp",
    ]
    assert sorted_rows(
        requests.withColumn("requested_at", F.unix_seconds("requested_at"))
    ) == [(1, 2, 3, 1)]


@pytest.mark.parametrize(
    ("column", "message"),
    [
        ("1 AS id", "no column target_id"),
        ("'1' AS target_id", "is string, expected bigint"),
    ],
)
def test_invalid_schemas_are_rejected(spark, tmp_path, column, message):
    spark.sql(f"SELECT {column}").write.parquet(f"{tmp_path}/target_users.parquet")
    with pytest.raises(InvalidInput, match=message):
        read_input(spark, str(tmp_path), "target_users")


@pytest.mark.parametrize(
    "row",
    [
        (2, None, 1, 1.0),
        (2, 1, 1, None),
        (2, 1, 1, float("nan")),
        (2, 1, 1, float("-inf")),
    ],
)
def test_nulls_and_non_finite_ratings_are_rejected(spark, row):
    with pytest.raises(
        InvalidInput, match="artist_ratings has a null or non-finite value"
    ):
        require_complete(
            artist_ratings=input_frame(spark, "artist_ratings", [(1, 1, 1, 1.0), row])
        )
