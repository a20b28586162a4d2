"""Tests for the co-training quality classifier, evaluated on held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    sort_null_safe,
    documents,
    generate_junk_text,
    odd_rows,
    generate_prose,
)
from tunekin.llm.quality import CoTrainingConfig, co_train, fit_logistic

pytestmark = pytest.mark.side_by_side


def is_good(doc_id):
    return doc_id % 4 > 0


def mixed_rows(count=400):
    rng = random.Random(2)
    return [
        (
            doc_id,
            generate_prose(rng) if is_good(doc_id) else generate_junk_text(rng),
            "aa",
            "web",
        )
        for doc_id in range(count)
    ]


def labels_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = co_train(docs, labels.where("doc_id % 2 = 0"))
    holdout = (
        model.score(docs)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .drop("text")
        .toPandas()
    )
    assert all(model.pseudo_labels)
    assert np.mean(holdout.kept == holdout.quality) > 0.97
    for score_col in ("content_score", "metadata_score", "score"):
        assert (
            np.mean((holdout[score_col] - holdout.quality) ** 2)
            < 0.4 * holdout.quality.var()
        )
        assert holdout[score_col].mean() == pytest.approx(
            holdout.quality.mean(), abs=0.05
        )


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    rng = random.Random(3)

    def make_row(doc_id):
        if is_good(doc_id):
            return doc_id, generate_prose(rng, words=150), "aa", "library"
        # Labelled junk is upper case. Unlabelled junk is equally short and from the same source, but is full of digits.
        words = generate_prose(rng, words=25).split()
        return (
            doc_id,
            " ".join(words).upper() if doc_id < 200 else "7 ".join(words),
            "bb",
            "farm",
        )

    docs = documents(spark, [make_row(doc_id) for doc_id in range(600)])
    labels = labels_frame(
        spark, [(doc_id, int(is_good(doc_id))) for doc_id in range(200)]
    )

    def score_unlabelled_junk(rounds):
        scored_df = co_train(docs, labels, CoTrainingConfig(rounds=rounds)).score(docs)
        return (
            scored_df.where("doc_id >= 200 AND source = 'farm'")
            .selectExpr("avg(content_score)")
            .first()[0]
        )

    assert score_unlabelled_junk(2) < 0.5 * score_unlabelled_junk(0)


def test_model_trained_on_bounded_sample_is_independent_of_partitioning(spark):
    labels = labels_frame(
        spark, [(doc_id, int(is_good(doc_id))) for doc_id in range(200)]
    )
    config = CoTrainingConfig(max_labelled=80, rounds=1, per_round=40)
    model_a, model_b = (
        co_train(documents(spark, mixed_rows(), num_partitions), labels, config)
        for num_partitions in (1, 4)
    )
    np.testing.assert_allclose(
        model_a.classifiers[0].weights, model_b.classifiers[0].weights, atol=1e-9
    )
    assert max(model_a.pseudo_labels) <= 40
    accepted_df = model_a.accepted(documents(spark, mixed_rows()))
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(
        filter(is_good, range(400))
    )


def test_scores_all_edge_case_rows(spark):
    docs = documents(
        spark, [*odd_rows(), *((1000 + row[0], *row[1:]) for row in mixed_rows(80))]
    )
    labels = [(1000 + doc_id, int(is_good(doc_id))) for doc_id in range(80)]
    labels = labels_frame(
        spark,
        [
            *labels,
            (0, 0),
            (12, 1),
            (12, 1),
            (14, 0),
            (14, 1),
            (None, 1),
            (15, None),
            (-9, 0),
        ],
    )
    scored = co_train(docs, labels, CoTrainingConfig(rounds=1)).score(docs).collect()
    assert sort_null_safe((row.doc_id, row.text) for row in scored) == sort_null_safe(
        docs.select("doc_id", "text").collect()
    )
    assert all(
        0 <= row.score <= 1
        and row.kept == (row.score >= 0.5)
        and row.quality == "quality"
        for row in scored
    )
    assert len({row.score for row in scored if row.doc_id == 12}) == 1


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.5, 1), ([(4, 0)], 0, 0.49)],
)
def test_single_class_or_empty_labels_predict_same_class_for_all_documents(
    spark, labels, low, high
):
    docs = documents(spark, mixed_rows(20))
    model = co_train(docs, labels_frame(spark, labels), CoTrainingConfig(rounds=1))
    assert all(low <= row.score <= high for row in model.score(docs).collect())


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert co_train(docs, labels_frame(spark, [(1, 1)])).score(docs).count() == 0


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2)) * [1, 10]
    targets = rng.random(20_000) < 1 / (1 + np.exp(-features @ [2, -0.1] - 0.5))
    model = fit_logistic(features, targets.astype(float), np.ones(20_000), penalty=0.1)
    np.testing.assert_allclose([*model.weights, model.bias], [2, -0.1, 0.5], rtol=0.1)
