"""Tests for trained models, checked against exact solutions and against simple baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import sorted_rows
from tests.made_up import write_tables
from tunekin.models import reranking
from tunekin.operators.holdout import split_profile
from tunekin.plans import evaluation, graphs, statistics
from tunekin.sources.inputs import SCHEMAS

ON_LEARNABLE_TABLES = pytest.mark.parametrize("tables", ["built", "sample"])

# Compares `found` with a popularity baseline. Requires the `known`, `hidden` (held-out) and `training` pairs.
POPULARITY_BASELINE_SQL = """
popular AS (
    SELECT * FROM (FROM (SELECT DISTINCT user_id FROM known), (SELECT track_id, count(*) AS n FROM training GROUP BY 1))
    ANTI JOIN known USING (user_id, track_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, track_id) <= 50)
SELECT (SELECT count(DISTINCT (user_id, track_id)) FROM found ANTI JOIN known USING (user_id, track_id)),
       (SELECT count(*) FROM popular),
       (SELECT count(*) FROM found JOIN hidden USING (user_id, track_id)),
       (SELECT count(*) FROM popular JOIN hidden USING (user_id, track_id))"""


def vector_frame(spark, id_col, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_col} long, vector array<double>"
    )


@pytest.mark.side_by_side
def test_target_labels_do_not_leak_into_own_predictions(spark):
    def predict_hit_probabilities(target_label):
        candidates_df = spark.range(900).selectExpr(
            "id div 10 AS target_id",
            "id AS track_id",
            "id % 10 + 1 AS rec_rank",
            f"int(target_id % {reranking.FOLDS}) AS fold",
            f"IF(target_id = 0, {target_label}, id % 7 > rec_rank) AS is_hit",
            "false AS already_rated",
            "array(double(rec_rank)) AS features",
        )
        return dict(
            sorted_rows(
                reranking.rerank(
                    candidates_df, reranking.fit_hit_models(candidates_df)
                ),
                "track_id",
                "hit_chance",
            )
        )

    with_hits = predict_hit_probabilities("true")
    without_hits = predict_hit_probabilities("false")
    assert [with_hits[track] for track in range(10)] == pytest.approx(
        [without_hits[track] for track in range(10)]
    )
    assert with_hits[19] > without_hits[19]


@pytest.mark.parametrize(
    "job",
    [
        graphs.taste_communities,
        evaluation.sample_evaluation_users,
        statistics.approx_co_rater_counts,
    ],
)
@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []))).count() == 0
