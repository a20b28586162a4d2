"""Test the distribution, reproducibility and round-trip decoding of sampled subword segmentations."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import sort_null_safe, documents, odd_rows, tokenizer_path
from tunekin.llm.jobs import sampled_segmentations
from tunekin.llm.piece_model import PieceModel
from tunekin.llm.piece_sampling import decode_pieces, sample_pieces

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def all_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in all_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.15, 50.0])
def test_sampled_segmentations_follow_exact_distribution(
    spark, model, processor, alpha
):
    num_samples = 40_000
    log_probs = {
        ids: model.log_probabilities[list(ids)].sum()
        for ids in all_segmentations(processor, "▁then▁▁so")
    }
    weights = {
        ids: math.exp(alpha * (log_prob - max(log_probs.values())))
        for ids, log_prob in log_probs.items()
    }
    docs = spark.range(num_samples, numPartitions=2).selectExpr(
        "id AS doc_id", "'then  so' AS text"
    )
    observed = Counter(
        map(tuple, sample_pieces(docs, model, alpha).toArrow()["ids"].to_pylist())
    )
    assert observed.keys() <= log_probs.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_edge_case_texts_round_trip_with_custom_and_sentencepiece_decoders(
    spark, model, processor
):
    rows = decode_pieces(
        sample_pieces(documents(spark, odd_rows()), model), model
    ).collect()
    assert sort_null_safe((row.doc_id, row.decoded) for row in rows) == sort_null_safe(
        odd_rows()
    )
    assert all(processor.decode(row.ids) == row.text for row in rows if row.text)
    assert {row.text: row.ids for row in rows if not row.text} == {None: None, "": []}


def test_sampling_depends_on_key_and_seed_but_not_batching(spark, model):
    def sample_ids(rows, num_partitions, seed):
        sampled_df = sample_pieces(
            documents(spark, rows, num_partitions), model, seed=seed
        )
        return sort_null_safe(sampled_df.select("doc_id", "ids").collect())

    rows = odd_rows(ordinary=20)
    assert (
        sample_ids(rows, 1, 0) == sample_ids(rows[::-1], 4, 0) != sample_ids(rows, 1, 1)
    )
    (_, first_ids), (_, second_ids) = sample_ids(
        [(1, rows[15][1]), (2, rows[15][1])], 1, 0
    )
    assert first_ids != second_ids


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_empty_and_null_inputs_round_trip(spark, model, rows):
    decoded_df = decode_pieces(sample_pieces(documents(spark, rows), model), model)
    assert sort_null_safe(decoded_df.select("doc_id", "decoded").collect()) == rows


def test_encoding_is_lossless_on_sample_corpus(spark, sample_dir):
    totals = (
        sampled_segmentations(spark, sample_dir)
        .selectExpr("count_if(lossless AND n_pieces > 0)")
        .first()
    )
    assert totals[0] == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
