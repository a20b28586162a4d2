"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    sort_null_safe,
    documents,
    odd_rows,
    generate_prose,
    write_corpus,
)
from tunekin.llm.jobs import document_languages
from tunekin.llm.language import learn_profiles

pytestmark = pytest.mark.side_by_side


def labelled_rows():
    rng = random.Random(1)
    return [
        (1000 + i, generate_prose(rng, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]


def reference_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    counts.pop(" ", None)
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]


def test_out_of_place_distances_match_reference(spark):
    lang_profile_size, doc_profile_size = 120, 40
    train_rows = [*labelled_rows(), (1, None, "dd"), (2, "zzz", None)]
    profiles = {
        lang: reference_profile(
            [row[1] for row in train_rows if row[2] == lang], lang_profile_size
        )
        for lang in SYLLABLES
    }

    def predict_language(text):
        doc_profile = reference_profile([text], doc_profile_size)
        if not doc_profile:
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    (
                        abs(profile.index(ngram) - rank)
                        if ngram in profile
                        else lang_profile_size
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (lang_profile_size * len(doc_profile))

    actual_df = learn_profiles(
        documents(spark, train_rows), lang_profile_size, doc_profile_size
    ).identify(documents(spark, odd_rows()))
    expected = [(doc_id, *predict_language(text)) for doc_id, text in odd_rows()]
    assert sort_null_safe(
        actual_df.select("doc_id", "lang_pred", "score").collect()
    ) == sort_null_safe(expected)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (*row[:2], "secret" if zlib.crc32(b"%d" % row[0]) % 5 == 0 else row[2])
        for row in labelled_rows()
    ]
    actual_df = document_languages(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", "held_out", "lang_pred"
    )
    expected = [
        (doc_id, input_row[2] == "secret", lang)
        for (doc_id, _, lang), input_row in zip(labelled_rows(), rows)
    ]
    assert sort_null_safe(actual_df.collect()) == sort_null_safe(expected)


def test_accepts_only_documents_in_allowed_languages(spark):
    docs = documents(
        spark, [*labelled_rows(), (1, "これは別の文字です"), (2, None), (3, "1 2 3")]
    )
    profiles = learn_profiles(docs)
    assert sort_null_safe(profiles.accepted(docs).collect()) == sort_null_safe(
        docs.filter("lang IS NOT NULL").collect()
    )
    assert sort_null_safe(
        profiles.accepted(docs, languages=["bb"]).collect()
    ) == sort_null_safe(docs.filter("lang = 'bb'").collect())


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = learn_profiles(documents(spark, []))
    docs = documents(spark, [(1, "ka"), (2, "7")])
    assert profiles.identify(documents(spark, [])).count() == 0
    assert (
        sort_null_safe(profiles.identify(docs).select("lang_pred", "score").collect())
        == [("und", 0.0)] * 2
    )
    assert [row.doc_id for row in profiles.accepted(docs).collect()] == [1]
