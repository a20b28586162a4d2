"""License detection using an exact set-similarity join between text blocks and license templates.

A block matches a template if it contains at least a given fraction of the template's distinct words. Words are sorted
by ascending corpus frequency, and length, prefix and positional filters (Xiao, Wang, Lin and Yu, 2008) prune candidate
pairs without false negatives. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.documents import text_or_empty
from tunekin.llm.license_templates import PHRASES, TEMPLATES
from tunekin.sources.checkpoints import checkpoint

LabelledTexts = Sequence[tuple[str, str]]

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseScan:
    """The result of a license scan.

    `documents` has one row per input row: `doc_id`, `n_words`, the number of phrase matches (`n_base`), the positions
    of the first and last phrase match (`first_word` and `last_word`, null if none), the phrase labels (`base_labels`),
    the combined phrase and template `labels`, and a `score`. Labels are deduplicated, sorted and comma-separated. The
    score is 1 if a phrase matches, otherwise the highest containment of a matching template, or 0 if nothing matches.

    `matches` has one row per matching (block, template) pair: `doc_id`, the block's start position (`first_word`), the
    `template` index, its `label` and the `containment`.
    """

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> LicenseScan:
    """Scan each row's full `text` for `phrases` and `templates`, given as (label, text) pairs, ignoring ASCII case.

    Blocks are sliding windows with twice as many words as the longest template and 50% overlap, so every notice fits
    within one block regardless of line breaks. Null text is treated as empty. Each row is scanned independently, even
    if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    tokenised = [(label, _words(text)) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not tokenised
        or not all(_words(text) for _, text in (*templates, *phrases))
    ):
        raise ValueError(
            "A scan needs a threshold in (0, 1], a template, and words in every template and phrase"
        )
    stride = max(len(words) for _, words in tokenised)
    vocabulary = sorted({word for _, words in tokenised for word in words})

    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    doc_words = docs.select(
        "doc_id", F.array_remove(F.split(lowercased, _SEPARATORS), "").alias("words")
    )
    scanned = checkpoint(
        doc_words.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _phrase_positions(phrases).alias("places"),
            _block_word_sets(vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned.select(
        "row", "doc_id", F.posexplode("blocks").alias("block", "tokens")
    )
    matches = checkpoint(
        _containment_join(
            blocks, tokenised, _order_by_frequency(blocks, vocabulary), threshold
        )
    )
    row_matches = matches.groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("best")
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    documents = scanned.join(row_matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )
    first_word = (F.col("block").cast("long") * stride).alias("first_word")
    return LicenseScan(
        documents,
        matches.select("doc_id", first_word, "template", "label", "containment"),
    )


def _words(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATORS, text.translate(_LOWER_A_TO_Z)) if word
    ]


def _word_array(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _phrase_positions(phrases: LabelledTexts) -> Column:
    """Return an array with the start position (`word`) and `label` of each phrase match in the `words` column."""

    def find_matches(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                operator.and_,
                (
                    F.get("words", start + shift) == word
                    for shift, word in enumerate(phrase)
                ),
            )

        has_words = reduce(
            operator.and_,
            (F.array_contains("words", word) for word in reversed(phrase)),
        )
        starts = F.when(
            has_words, F.filter(F.sequence(F.lit(0), F.size("words") - 1), matches_at)
        ).otherwise(F.array())
        return F.transform(
            starts,
            lambda pos: F.struct(
                pos.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )

    empty_array = F.array().cast("array<struct<word: long, label: string>>")
    return F.concat(
        empty_array, *(find_matches(label, _words(text)) for label, text in phrases)
    )


def _block_word_sets(vocabulary: list[str], stride: int) -> Column:
    """Return each block's distinct words that are in the template vocabulary. Other words cannot affect containment."""

    def get_block_words(start: Column) -> Column:
        return F.array_distinct(
            F.filter(
                F.slice("words", start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        )

    return F.transform(
        F.sequence(
            F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
        ),
        get_block_words,
    )


def _order_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by the number of blocks containing each word, rarest first."""
    block_counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (block_counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[str]]],
    word_order: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per (block, template) pair with a containment of at least `threshold`."""
    entries, min_overlap = [], math.inf
    for template_idx, (label, words) in enumerate(templates):
        sorted_words = [word for word in word_order if word in words]
        required_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_words))
        min_overlap = min(min_overlap, required_overlap)
        entries.append(
            F.struct(
                F.lit(template_idx),
                F.lit(label),
                F.lit(required_overlap),
                _word_array(sorted_words),
            )
        )

    # Prefix filter: two ordered sets with n words in common still overlap after dropping the last n - 1 from each.
    index = blocks.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*entries)))
    index = index.toDF("template", "label", "needed", "wanted")
    index = index.selectExpr(
        "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token"
    )
    # Length filter: drop blocks with fewer words than the smallest overlap required by any template.
    eligible_blocks = blocks.filter(F.size("tokens") >= min_overlap)
    probes = eligible_blocks.withColumn(
        "tokens", F.array_intersect(_word_array(word_order), "tokens")
    ).selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (token_at, token)",
    )
    # Positional filter: the block needs enough words from the join token onward to reach the required overlap.
    candidates = probes.join(F.broadcast(index), "token").filter(
        "size(tokens) - token_at >= needed"
    )
    verified = candidates.withColumn("shared", F.array_intersect("wanted", "tokens"))
    # Deduplicate pairs by keeping only the row that joined on their rarest shared word.
    verified = verified.filter("size(shared) >= needed AND get(shared, 0) = token")
    containment = "size(shared) / size(wanted) AS containment"
    return verified.selectExpr(
        "row", "doc_id", "block", "template", "label", containment
    )
