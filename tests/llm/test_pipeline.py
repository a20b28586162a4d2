"""Test the pipeline on a synthetic corpus with injected bad records."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    sort_null_safe,
    documents,
    generate_junk_text,
    odd_rows,
    generate_prose,
    write_corpus,
)

pytestmark = pytest.mark.side_by_side


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    rng = random.Random(8)
    clean_rows = [
        (doc_id, generate_prose(rng, lang, rng.randrange(60, 200)), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 60)
    ]
    bad_rows_by_stage = {
        "language_id": [
            (200, None, "aa"),
            (201, "404 ... 500", "aa"),
            (202, "まったく別の文字 " * 20, None),
        ],
        "quality_classifier": [
            (300 + i, generate_junk_text(rng), "aa") for i in range(60)
        ],
        "exact_dedup": [
            (400, *clean_rows[0][1:]),
            (401, clean_rows[1][1].replace(" ", "", 2), "bb"),
            clean_rows[2],
        ],
        "simhash_near_dedup": [
            (500, clean_rows[3][1][0].lower() + clean_rows[3][1][1:], "bb")
        ],
    }
    labels = [(row[0], 1) for row in clean_rows[::3]] + [
        (row[0], 0) for row in bad_rows_by_stage["quality_classifier"][::2]
    ]
    data_dir = write_corpus(
        tmp_path, sum(bad_rows_by_stage.values(), clean_rows), labels
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output")

    for name, _ in corpus_pipeline.STAGES[:-1]:
        del bad_rows_by_stage[name]
        output_df = spark.read.parquet(f"{tmp_path}/output/{name}")
        assert output_df.columns == DOCUMENTS.names
        assert sort_null_safe(
            output_df.select("doc_id", "text", "lang").collect()
        ) == sort_null_safe(sum(bad_rows_by_stage.values(), clean_rows))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(
        range(len(clean_rows))
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_filter_edge_case_rows_without_modifying_them(spark, tmp_path, name):
    docs = documents(
        spark,
        [(doc_id, text and text[:9000]) for doc_id, text in odd_rows(ordinary=10)],
    )
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, [], [(9, 1), (4, 0), (10, None)])
    )
    rows = output_df.collect()
    assert (
        output_df.columns == docs.columns and rows and set(rows) <= set(docs.collect())
    )


@pytest.mark.parametrize(
    "name", ["language_id", "quality_classifier", "best_fit_packing"]
)
def test_stages_that_decode_text_accept_invalid_utf8(spark, tmp_path, name):
    # Deliberately invalid UTF-8: a Latin-1 byte and a truncated multibyte sequence.
    docs = documents(spark, [(1, "ka lo", "aa")]).withColumn(
        "text", F.lit(b"ka lo\xe9 mi \xe2\x82").cast("string")
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, docs, write_corpus(tmp_path, [])
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
