"""Test the filtered containment join against brute-force block-template matching. The licensed texts are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import sort_null_safe, documents, odd_rows, generate_prose
from tunekin.llm.license_templates import PHRASES, TEMPLATES
from tunekin.llm.licenses import scan_licenses

pytestmark = pytest.mark.side_by_side


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text, templates, threshold):
    words = tokenize_words(text)
    stride = max(len(tokenize_words(template)) for _, template in templates)
    template_words = [set(tokenize_words(template)) for _, template in templates]
    for start in range(0, max(len(words) - stride, 1), stride):
        block = set(words[start : start + 2 * stride])
        for i, (label, _) in enumerate(templates):
            if (
                containment := Fraction(
                    len(block & template_words[i]), len(template_words[i])
                )
            ) >= Fraction(str(threshold)):
                yield start, i, label, float(containment)


def reference_summary(text):
    words = tokenize_words(text)
    template_matches = list(reference_matches(text, TEMPLATES, 0.8))
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    phrase_matches = [
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels = [
        ",".join(sorted(names))
        for names in (
            phrase_labels,
            phrase_labels | {match[2] for match in template_matches},
        )
    ]
    score = (
        1.0
        if phrase_matches
        else max((match[3] for match in template_matches), default=0.0)
    )
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def licensed_rows():
    """Return rows with license notices embedded in prose, with words randomly dropped and line breaks inserted."""
    rng, rows = random.Random(4), []
    for i, (_, template) in enumerate(TEMPLATES * 4):
        notice_words = [
            word + rng.choice("   \n")
            for word in template.split()
            if rng.random() > 0.1 * (i % 4)
        ]
        rows.append(
            (
                500 + i,
                f"{generate_prose(rng, words=rng.randrange(200))} {''.join(notice_words)} {generate_prose(rng)}",
            )
        )
    return [
        *rows,
        (900, "MIT License"),
        (
            901,
            "the mit-license, the APACHE\nlicense, and a General_Public License; mit license",
        ),
        (
            902,
            "submit license, mit licenses, mit élicense, general license, license mit",
        ),
    ]


def test_document_summaries_match_reference(spark):
    rows = [
        *odd_rows(),
        *licensed_rows(),
        (None, "All rights reserved"),
        (900, "MIT License"),
    ]
    actual = scan_licenses(documents(spark, rows)).documents.collect()
    assert sort_null_safe(actual) == sort_null_safe(
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    )
    assert {label for label, _ in TEMPLATES} <= {
        label for row in actual for label in row.labels.split(",")
    }
    assert not any(row.labels for row in actual if row.doc_id in range(500))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_text(length):
        return " ".join(
            rng.choices(
                [f"w{rank}" for rank in range(40)],
                [1 / rank for rank in range(1, 41)],
                k=length,
            )
        )

    templates = [(f"t{i}", generate_text(rng.randrange(1, 16))) for i in range(25)]
    rows = [(doc_id, generate_text(rng.randrange(120))) for doc_id in range(150)]
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in reference_matches(text, templates, threshold)
    ]
    assert expected
    assert sort_null_safe(
        scan_licenses(
            documents(spark, rows), templates, (), threshold
        ).matches.collect()
    ) == sort_null_safe(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).documents.count() == 0


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"templates": []}, {"templates": [("blank", "--")]}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **settings)
