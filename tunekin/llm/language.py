"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length 1 to 3 in descending order of frequency. Each document is
assigned the language whose profile has the smallest out-of-place distance to the document's own profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.arrays import from_binary, lengths_to_offsets, run_starts, text_slices
from tunekin.llm.documents import valid_text
from tunekin.llm.workers import Batches, map_batches, text_udf
from tunekin.operators.skew import top_k

UNDETERMINED = "und"
# Limit the number of languages because the profiles are sent to every task.
MAX_LANGUAGES = 500

# Each n-gram is packed into one integer as three code points. Shorter n-grams are right-padded with zeros.
_CODE_POINT_BITS = 21
_UNUSED, _BLANK = 0, 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Zero-based `ranks` of `ngrams` for each of `languages`. N-grams missing from a profile have rank `size`."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int
    document_size: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language from `text`, adding or replacing the `lang_pred` and `score` columns.

        The score is 1 for identical profiles and 0 for disjoint ones. Ties go to the language that sorts first. The
        result is `und` with a score of 0 if the text is null or has no letters, or if no profiles were learned.
        """
        prediction = self._nearest(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.2,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return rows classified as one of `languages` (default: all learned) with a score of at least `min_score`.

        If no profiles were learned, only texts without any letters are filtered out.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        pred = self._nearest(docs)
        return docs.where(
            pred["lang_pred"].isin(*(languages or self.languages))
            & (pred["score"] >= min_score)
        )

    def _nearest(self, docs: DataFrame) -> Column:
        return text_udf(
            docs.sparkSession, self._compare, "lang_pred string, score double"
        )(valid_text())

    def _compare(self, texts: pa.Array) -> pa.StructArray:
        doc_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        frequency_order = np.argsort((doc_idx << 32) - counts, kind="stable")
        doc_ranks = (
            np.arange(len(doc_idx))
            - lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))[doc_idx]
        )
        in_profile = doc_ranks < self.document_size
        doc_idx = doc_idx[in_profile]
        doc_ranks = doc_ranks[in_profile]
        ngrams = ngrams[frequency_order[in_profile]]

        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and len(doc_idx):
            ngram_idx = pd.Index(self.ngrams).get_indexer(ngrams)
            ranks = np.where(ngram_idx[:, None] >= 0, self.ranks[ngram_idx], self.size)
            out_of_place = np.where(
                ranks < self.size,
                np.abs(ranks - doc_ranks[:, None].astype(np.int32)),
                self.size,
            )
            starts = run_starts(doc_idx)
            distances = np.add.reduceat(out_of_place, starts, dtype=np.int64)
            labels[doc_idx[starts]] = np.array(self.languages, object)[
                distances.argmin(axis=1)
            ]
            scores[doc_idx[starts]] = 1 - distances.min(axis=1) / (
                self.size * np.diff(starts, append=len(doc_idx))
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def learn_profiles(
    docs: DataFrame, size: int = 1000, document_size: int = 300
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, using the full `text` of all its documents.

    Rows with a null in either column are skipped, and duplicate rows are counted each time. Frequency ties are broken
    by code point. At prediction time, only a document's `document_size` most frequent n-grams are compared.
    """
    if not 0 < document_size <= size:
        raise ValueError("document_size must be between 1 and size")
    labelled = docs.dropna(subset=["lang", "text"]).select("lang", valid_text())
    counts = map_batches(
        labelled, _count_by_language, "lang string, ngram long, count long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    ranked = top_k(totals, ["lang"], [F.desc("count"), "ngram"], size, "rank")
    entries = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()

    languages, lang_idx = np.unique(
        np.array(entries["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, ngram_idx = np.unique(entries["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.int32)
    ranks[ngram_idx, lang_idx] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size, document_size)


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            languages = batch["lang"][rows].dictionary_encode()
            lang_idx, ngrams, counts = _count_ngrams(
                batch["text"][rows], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_idx),
                    "ngram": ngrams,
                    "count": counts,
                }
            )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group id, n-gram, count) arrays sorted by group and n-gram, given one group id per text.

    N-grams do not cross word boundaries. A word is a lowercased run of letters padded with a space on each side.
    """
    symbols, alphabet, lengths = _encode_characters(texts)
    base = len(alphabet)
    keys = np.repeat(group_ids.astype(np.int64), lengths)[:-2]
    for shift in range(3):
        keys *= base
        keys += symbols[shift : len(symbols) - 2 + shift]
    keys.sort()
    starts = run_starts(keys)
    trigrams = keys[starts]
    trigram_counts = np.diff(starts, append=len(keys))

    # Trigrams with a common prefix are adjacent after sorting, so their counts roll up to the shorter n-grams.
    keys, counts = [], []
    for divisor in (base * base, base, 1):
        prefixes = trigrams // divisor * divisor
        starts = run_starts(prefixes)
        keys.append(prefixes[starts])
        counts.append(np.add.reduceat(trigram_counts, starts))
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    sort_idx = np.argsort(keys, kind="stable")
    rest, third = np.divmod(keys[sort_idx], base)
    rest, second = np.divmod(rest, base)
    group_ids, first = np.divmod(rest, base)

    in_word = (second > _BLANK) | ((first > _BLANK) & (third == _UNUSED))
    ngrams = (
        (alphabet[first] << 2 * _CODE_POINT_BITS)
        | (alphabet[second] << _CODE_POINT_BITS)
        | alphabet[third]
    )
    return group_ids[in_word], ngrams[in_word], counts[sort_idx][in_word]


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad the texts and dictionary-encode their characters, returning (indices, sorted alphabet, padded lengths)."""
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), "  ", ""
    )
    code_points = np.frombuffer(
        from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    observed = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(character.lower()[0] if character.isalpha() else " ")
        for character in map(chr, observed)
    ]
    alphabet = np.unique([0, *normalised])
    symbol_lookup = np.zeros(observed[-1] + 1, np.int32)
    symbol_lookup[observed] = np.searchsorted(alphabet, normalised)
    return symbol_lookup[code_points], alphabet, pc.utf8_length(padded).to_numpy()
