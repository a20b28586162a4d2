"""Test the sharded trie model against reference probabilities computed from raw n-gram counts."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_rows, write_corpus
from tunekin.llm.jobs import language_model_scores
from tunekin.llm.ngrams import Smoothing, encode_corpus, train_model

pytestmark = pytest.mark.side_by_side

END = b""


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams_of(text)):
            self.ngrams.update(ngram[start:] for start in range(order))
            self.contexts.update(ngram[start:-1] for start in range(order))
        self.words = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]
        self.total = self.contexts[()]

    def ngrams_of(self, text):
        padded = [END] * (self.order - 1) + tokenize(text)
        return zip(*(padded[start:] for start in range(self.order)))

    def unigram(self, word):
        return (self.ngrams[word,] + 1) / (self.total + len(self.words) + 1)

    def probability(self, ngram):
        numerator = self.unigram(ngram[-1])
        denominator = 1
        for start in range(self.order - 1):
            expected_count = self.total * math.prod(
                self.ngrams[word,] / self.total for word in ngram[start:-1]
            )
            prior_mass = 10 * (1 + expected_count) ** 0.7
            numerator += self.ngrams[ngram[start:]] / prior_mass
            denominator += self.contexts[ngram[start:-1]] / prior_mass
        return numerator / denominator

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram)) for ngram in self.ngrams_of(text)
        )


def markov_chain_rows(seed, num_rows):
    """Generate rows from a second-order Markov chain, where the previous two words usually determine the next."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_rows):
        words = [rng.randrange(12), rng.randrange(12)]
        while rng.random() < 0.97:
            words.append(
                (3 * words[-2] + words[-1]) % 12
                if rng.random() < 0.9
                else rng.randrange(14)
            )
        rows.append((doc_id, " ".join(f"W{word}" for word in words)))
    return rows


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in markov_chain_rows(0, 50)], 3)
    for context in [
        (END, END),
        (END, b"w1"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
        (b"w2", b"new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in (*model.words, b"new")
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_unseen_document_scores_match_reference(spark, order):
    train_rows = [*markov_chain_rows(0, 200), (1, None), (None, "")]
    test_rows = list(
        enumerate(
            [
                *(text for _, text in markov_chain_rows(1, 30)),
                None,
                "w1",
                "new w1 w2 new new w3",
            ]
        )
    )
    model = train_model(
        encode_corpus(documents(spark, train_rows)),
        order,
        Smoothing(steps_per_unit=2**30),
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    actual = dict(
        model.score(documents(spark, test_rows)).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in test_rows}, abs=1e-6
    )
    assert model.tries.frame.selectExpr("sum(ngrams)").first()[0] == len(
        reference.ngrams
    ) - len(reference.words)


def test_edge_case_scores_are_within_quantisation_error(spark, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2

    reference = ReferenceModel(
        [text for doc_id, text in odd_rows() if not is_held_out(doc_id)], 3
    )
    expected = []
    for doc_id, text in odd_rows():
        tokens = tokenize(text)
        counts = (
            len(tokens),
            sum(reference.ngrams[token,] > 0 for token in tokens),
            reference.total,
        )
        unigram_score = pytest.approx(
            sum(math.log10(reference.unigram(token)) for token in tokens), rel=1e-9
        )
        score = pytest.approx(reference.score(text), abs=len(tokens) / 128)
        expected.append((doc_id, is_held_out(doc_id), *counts, unigram_score, score))
    actual = map(
        tuple,
        language_model_scores(spark, write_corpus(tmp_path, odd_rows())).collect(),
    )
    assert sorted(actual, key=lambda row: repr(row[:4])) == sorted(
        expected, key=lambda row: repr(row[:4])
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    corpus = encode_corpus(documents(spark, []))
    model = train_model(corpus)
    assert model.score(corpus).count() == 0
    assert tuple(model.score(documents(spark, [(1, "ka lo")])).first()) == (
        1,
        False,
        3,
        0,
        0.0,
        0.0,
    )
