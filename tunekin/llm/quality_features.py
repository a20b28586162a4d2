"""Feature extraction for the two views of the document quality model: text content and page metadata."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunekin.llm.arrays import from_binary, hash_buckets, run_starts, split_words

# Each punctuation mark has its own class. Lowercase letters and all non-ASCII bytes are class 0.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "".join(map(chr, range(32))),
    " ",
    *string.punctuation,
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_WORD_BUCKETS = 64
_FIELD_BUCKETS = 32
# Scale down the one-hot features so that a source or language needs many labels to influence a prediction.
_FIELD_WEIGHT = 0.03
# Frequencies above this cap indicate repetition, where the specific word should not matter.
_MAX_WORD_SHARE = 0.1
_KNOTS = np.arange(0, 4, 0.1)
_REPETITION_MEASURES = 8
_FORM_MEASURES = 5 + 3 * len(_KNOTS)

FEATURE_WIDTHS = (
    len(_CHAR_CLASSES) + 1 + _WORD_BUCKETS + _REPETITION_MEASURES,
    _FORM_MEASURES + 2 * _FIELD_BUCKETS,
)


def extract_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, sizes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and metadata feature matrices, one row per full text. Null texts are treated as empty."""
    texts = texts.fill_null("")
    return _content_features(texts).astype(np.float32), _metadata_features(
        texts, sources, languages, sizes
    ).astype(np.float32)


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute character class, hashed word and repetition frequencies, all normalised by text length."""
    num_texts = len(texts)
    data, sizes = from_binary(texts)
    char_freqs = _class_frequencies(
        _BYTE_TO_CHAR_CLASS[data], sizes, len(_CHAR_CLASSES) + 1
    )

    words, codes, lengths = split_words(pc.ascii_lower(texts))
    word_freqs = _class_frequencies(
        hash_buckets(words, _WORD_BUCKETS)[codes], lengths, _WORD_BUCKETS
    ).clip(max=_MAX_WORD_SHARE)

    text_indices = np.repeat(np.arange(num_texts), lengths)
    base = len(words) + 1
    unigrams = text_indices * base + codes
    bigrams = (unigrams[:-1] * base + codes[1:])[text_indices[:-1] == text_indices[1:]]
    repetition = np.column_stack(
        [
            *_repetition_ratios(unigrams, base, lengths),
            *_repetition_ratios(bigrams, base * base, lengths),
        ]
    )
    return np.column_stack(
        [np.sqrt(char_freqs), word_freqs, repetition, np.sqrt(repetition)]
    )


def _metadata_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, sizes: pa.Array
) -> np.ndarray:
    """Encode each page's source, declared language and size, raw and compressed size, and line and space counts."""
    pages = texts.cast(pa.binary()).to_pylist()
    page_stats = [
        (len(page), len(zlib.compress(page, 1)), page.count(b"\n"), page.count(b" "))
        for page in pages
    ]
    log_size, log_compressed_size, log_lines, log_spaces = np.log1p(
        np.array(page_stats).reshape(-1, 4)
    ).T
    log_declared_size = np.log1p(
        np.maximum(pc.coalesce(sizes, pc.utf8_length(texts)).to_numpy(), 0)
    )
    log_ratios = log_size[:, None] - np.column_stack(
        [log_compressed_size, log_lines, log_spaces]
    )
    # Good pages have mid-range ratios and poor ones lie at either extreme. Splines let a linear model capture that.
    spline_basis = np.clip(log_ratios[:, :, None] - _KNOTS, 0, _KNOTS[1]).reshape(
        len(pages), -1
    )
    one_hot = np.eye(_FIELD_BUCKETS) * _FIELD_WEIGHT
    encoded_fields = [
        one_hot[hash_buckets(field.fill_null(""), _FIELD_BUCKETS)]
        for field in (sources, languages)
    ]
    return np.column_stack(
        [log_size, log_declared_size, log_ratios, spline_basis, *encoded_fields]
    )


def _class_frequencies(
    classes: np.ndarray, lengths: np.ndarray, num_classes: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * num_classes, lengths) + classes
    return (
        np.bincount(flat_indices, minlength=len(lengths) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(lengths, 1)[:, None]
    )


def _repetition_ratios(
    keys: np.ndarray, keys_per_text: int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's repeat count for all n-grams and for its most frequent one, divided by its word count."""
    keys = np.sort(keys)
    starts = run_starts(keys)
    text_indices = keys[starts] // keys_per_text
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.bincount(text_indices, repeats, len(lengths)) / np.maximum(
        lengths, 1
    ), max_repeats / np.maximum(lengths, 1)
