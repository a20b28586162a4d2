"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its page metadata. In every round, each scores all unlabelled
documents and passes its most confident predictions to the other as pseudo-labels. Both are then calibrated on
out-of-fold predictions for the true labels (Platt, 1999) and combined into one probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekin.llm.arrays import from_binary, to_binary
from tunekin.llm.documents import text_hash
from tunekin.llm.quality_features import FEATURE_WIDTHS, extract_features
from tunekin.llm.workers import Batches, map_batches, text_udf
from tunekin.operators.skew import lookup_join
from tunekin.sources.checkpoints import (
    SizedFrame,
    checkpoint,
    release_checkpoints,
    save,
)

VIEWS = ("content", "metadata")
_INPUT_COLUMNS = ("text", "source", "lang", "n_chars")
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_FOLDS = 4
_BATCH_ROWS = 2048
# L2 penalties on standardised features, for the high-dimensional views and the low-dimensional calibration models.
_VIEW_PENALTY, _CALIBRATION_PENALTY = 2.0, 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training collects at most `max_labelled + 2 * rounds * per_round` feature rows."""

    # Maximum number of labelled documents to train on. Larger sets are sampled by a hash of the id.
    max_labelled: int = 20_000
    rounds: int = 3
    # Pseudo-labels produced by each view per round, stratified by the class distribution of the true labels.
    per_round: int = 2_000
    # Minimum predicted probability for a pseudo-label, and its sample weight relative to a true label.
    confidence: float = 0.95
    pseudo_weight: float = 0.5


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def logit(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives each row the same result regardless of the other rows in the batch.
        return (features * self.weights).sum(axis=1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """The classifier, calibration and pseudo-label count for each of `VIEWS`, and the model that combines the views."""

    classifiers: tuple[LogisticModel, ...]
    calibrations: tuple[LogisticModel, ...]
    combination: LogisticModel
    pseudo_labels: tuple[int, ...]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add per-view and combined probabilities of good quality, and a `kept` flag for `score >= threshold`.

        `content_score`, `metadata_score`, `score` and `kept` replace any columns of those names. Every row is scored
        from its own `text`, `source`, `lang` and `n_chars`; nulls are treated as empty or unknown.
        """
        scores = self._scores(docs)
        return docs.withColumns(
            {name: scores[name] for name in _SCORE_COLUMNS}
            | {"kept": scores["score"] >= threshold}
        )

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` whose score is at least `threshold`."""
        return docs.filter(self._scores(docs)["score"] >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        return text_udf(
            docs.sparkSession,
            self._predict,
            ", ".join(f"{name} double" for name in _SCORE_COLUMNS),
        )(*_INPUT_COLUMNS)

    def _predict(self, *inputs: pa.Array) -> pa.StructArray:
        per_view = zip(extract_features(*inputs), self.classifiers, self.calibrations)
        logits = [
            calibration.logit(classifier.logit(view)[:, None])
            for view, classifier, calibration in per_view
        ]
        logits.append(self.combination.logit(np.column_stack(logits)))
        return pa.StructArray.from_arrays(
            [pa.array(_sigmoid(logit)) for logit in logits], _SCORE_COLUMNS
        )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a quality model on `docs`, given `labels` (`doc_id`, `quality` of 0 or 1) for a subset of them.

    Null labels are ignored, and multiple labels for a document are averaged. Pseudo-labels are deduplicated by text.
    With single-class labels, every score is biased towards that class; with no labels, every score is 0.5.
    """
    doc_labels = save(
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    packed = text_udf(
        docs.sparkSession, _packed_views, "content binary, metadata binary"
    )(*_INPUT_COLUMNS)
    features = docs.select(
        "doc_id", text_hash(), *(packed[view].alias(view) for view in VIEWS)
    )
    if not doc_labels.is_small:
        features = checkpoint(features)
    examples = checkpoint(lookup_join(features, doc_labels, ["doc_id"], how="left"))
    release_checkpoints(features, doc_labels)

    labelled = examples.filter("quality IS NOT NULL").withColumn(
        "draw", F.xxhash64("doc_id", "text_tag")
    )
    sample_keys = (
        labelled.select("draw").distinct().orderBy("draw").limit(config.max_labelled)
    )
    sample = _collect_examples(labelled, sample_keys, "draw").sort_by("draw")
    true_labels = sample["quality"].to_numpy()
    train_sets = [
        _TrainingSet(_unpack(sample[view], index), true_labels)
        for index, view in enumerate(VIEWS)
    ]

    unlabelled = examples.filter("quality IS NULL")
    for _ in range(config.rounds if len(true_labels) else 0):
        selected = _select_most_confident(
            unlabelled,
            [train_set.fit() for train_set in train_sets],
            true_labels.mean(),
            config,
        )
        if not selected.rows:
            break
        pseudo_labelled = _collect_examples(
            unlabelled, selected.frame, "text_tag"
        ).sort_by("text_tag")
        for student, view in enumerate(VIEWS):
            new_examples = pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy() != student
            )
            train_sets[student].add(
                _unpack(new_examples[view], student),
                new_examples["verdict"].to_numpy(),
                config.pseudo_weight,
            )
        unlabelled = unlabelled.join(selected.lookup, "text_tag", "left_anti")
    release_checkpoints(examples)

    # Assign folds by text hash so that duplicates cannot leak between the training and calibration data.
    oof_logits = [
        train_set.unseen_logits(sample["text_tag"].to_numpy() % _FOLDS)[:, None]
        for train_set in train_sets
    ]
    calibrations = [_calibrate(logits, true_labels) for logits in oof_logits]
    calibrated = np.column_stack(
        [
            calibration.logit(logits)
            for calibration, logits in zip(calibrations, oof_logits)
        ]
    )
    return QualityModel(
        classifiers=tuple(train_set.fit() for train_set in train_sets),
        calibrations=tuple(calibrations),
        combination=_calibrate(calibrated, true_labels),
        pseudo_labels=tuple(
            len(train_set.targets) - len(true_labels) for train_set in train_sets
        ),
    )


class _TrainingSet:
    """Training data for one view: the labelled rows, followed by any pseudo-labelled rows."""

    def __init__(self, features: np.ndarray, true_labels: np.ndarray):
        self.features = features
        self.targets = true_labels
        self.weights = np.ones(len(true_labels))

    def add(
        self, features: np.ndarray, pseudo_labels: np.ndarray, weight: float
    ) -> None:
        self.features = np.concatenate([self.features, features])
        self.targets = np.concatenate([self.targets, pseudo_labels])
        self.weights = np.concatenate(
            [self.weights, np.full(len(pseudo_labels), weight)]
        )

    def fit(self, without: np.ndarray | None = None) -> LogisticModel:
        rows = np.arange(len(self.targets))
        rows = rows if without is None else np.delete(rows, without)
        return fit_logistic(
            self.features[rows], self.targets[rows], self.weights[rows], _VIEW_PENALTY
        )

    def unseen_logits(self, folds: np.ndarray) -> np.ndarray:
        """Return the out-of-fold logit of each row that has a true label."""
        logits = np.zeros(len(folds))
        for fold in np.unique(folds):
            rows = np.flatnonzero(folds == fold)
            logits[rows] = self.fit(without=rows).logit(self.features[rows])
        return logits


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit L2-regularised logistic regression using Newton's method with step halving, until the loss converges."""
    if not len(targets):
        return LogisticModel(np.zeros(features.shape[1]), 0.0)
    # Floor the scale so that a feature that was near-constant in training cannot dominate at inference time.
    centre = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0, dtype=float), 0.05)
    design = np.column_stack([features, np.ones(len(targets))])
    design[:, :-1] -= centre
    design[:, :-1] /= scale
    ridge = np.append(np.full(len(centre), penalty), 1e-3)

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ coefficients**2 / 2
        )

    coefficients, improvement = np.zeros(len(ridge)), math.inf
    while improvement > 1e-6 * len(targets):
        probs = _sigmoid(design @ coefficients)
        previous_loss = loss(coefficients)
        row_scales = np.sqrt(weights * probs * (1 - probs))[:, None]
        hessian = np.diag(ridge)
        for start in range(0, len(targets), _BATCH_ROWS):
            scaled = (
                design[start : start + _BATCH_ROWS]
                * row_scales[start : start + _BATCH_ROWS]
            )
            hessian += scaled.T @ scaled
        gradient = design.T @ (weights * (probs - targets)) + ridge * coefficients
        step = np.linalg.solve(hessian, gradient)
        while (improvement := previous_loss - loss(coefficients - step)) < 0:
            step /= 2
        coefficients -= step
    slopes = coefficients[:-1] / scale
    return LogisticModel(slopes, float(coefficients[-1] - slopes @ centre))


def _calibrate(logits: np.ndarray, true_labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling. Smoothing the targets prevents overconfidence when there are few labels."""
    positives = true_labels.sum()
    negatives = (1 - true_labels).sum()
    smoothed = true_labels * (positives + 1) / (positives + 2) + (1 - true_labels) / (
        negatives + 2
    )
    return fit_logistic(
        logits, smoothed, np.ones(len(true_labels)), _CALIBRATION_PENALTY
    )


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: list[LogisticModel],
    positive_rate: float,
    config: CoTrainingConfig,
) -> SizedFrame:
    """Return each view's most confident predictions over all unlabelled texts as (`text_tag`, `teacher`, `verdict`)."""
    features = unlabelled.select("text_tag", *VIEWS)
    predictions = map_batches(
        features,
        partial(_predict_by_view, classifiers),
        "text_tag long, teacher int, logit double",
    )
    confident = predictions.filter(
        F.abs("logit") >= math.log(config.confidence / (1 - config.confidence))
    )
    deduplicated = checkpoint(
        confident.groupBy("text_tag", "teacher").agg(F.max("logit").alias("logit"))
    )
    selections = []
    for teacher, (label, fraction) in product(
        range(len(VIEWS)), enumerate([1 - positive_rate, positive_rate])
    ):
        margin = F.col("logit") * (2 * label - 1)
        candidates = deduplicated.filter(
            (F.col("teacher") == teacher) & (margin > 0)
        ).withColumn("verdict", F.lit(label))
        selections.append(
            candidates.orderBy(margin.desc(), "text_tag")
            .limit(int(fraction * config.per_round))
            .drop("logit")
        )
    most_confident = save(reduce(DataFrame.union, selections))
    release_checkpoints(deduplicated)
    return most_confident


def _predict_by_view(classifiers: list[LogisticModel], batches: Batches) -> Batches:
    for batch in batches:
        for teacher, (view, classifier) in enumerate(zip(VIEWS, classifiers)):
            teachers = np.full(len(batch), teacher, np.int32)
            logits = classifier.logit(_unpack(batch[view], teacher))
            yield pa.record_batch(
                {"text_tag": batch["text_tag"], "teacher": teachers, "logit": logits}
            )


def _collect_examples(
    examples: DataFrame, selected: DataFrame, join_key: str
) -> pa.Table:
    """Collect one example to the driver for each row of `selected`, whose size is bounded by the config."""
    example = F.min(F.struct(*VIEWS, "quality", "text_tag")).alias("example")
    matched = (
        examples.join(F.broadcast(selected), join_key)
        .groupBy(*selected.columns)
        .agg(example)
    )
    return matched.drop("text_tag").select("*", "example.*").drop("example").toArrow()


def _packed_views(*inputs: pa.Array) -> pa.StructArray:
    packed = [
        to_binary(view.ravel(), np.arange(len(view) + 1) * view.shape[1])
        for view in extract_features(*inputs)
    ]
    return pa.StructArray.from_arrays(packed, VIEWS)


def _unpack(packed: pa.Array | pa.ChunkedArray, view_index: int) -> np.ndarray:
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return (
        from_binary(combined)[0]
        .view(np.float32)
        .reshape(-1, FEATURE_WIDTHS[view_index])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
