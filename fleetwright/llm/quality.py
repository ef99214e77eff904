"""A text quality classifier trained without negative examples by positive-unlabelled (PU) learning.

Web text is a mixture of positive (high-quality) text, with class prior p, and negative text. The
loss on negatives can therefore be estimated as the loss on the mixture minus p times the loss on
trusted text. A flexible model drives that estimate below zero by overfitting, so it is constrained
to be non-negative (Kiryo et al., 2017). The prior comes from best bin estimation on a
positive-versus-unlabelled classifier (Garg et al., 2021).
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.adam import Adam
from fleetwright.llm.columns import column, filter_by_ids
from fleetwright.llm.tasks import map_texts
from fleetwright.plans.sampling import sample_exact

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
FEATURES = (
    *_BYTE_CLASSES,
    "brevity",
    "word_length",
    "commonest_word",
    "repeated_words",
    "repeated_lines",
    "compressed_size",
)

_CONFIDENCE = 0.9
_NEWTON_STEPS = 15


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        max_documents: Maximum sample size, applied separately to trusted and unlabelled documents.
        prior: Fraction of high-quality text in the corpus. Estimated from the data if not set.
        penalty: L2 regularisation strength, divided by the number of trusted documents.
    """

    max_documents: int = 20_000
    prior: float | None = None
    steps: int = 600
    learning_rate: float = 0.05
    penalty: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Logistic model weights for ``FEATURES``, and the class prior used to fit them."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    prior: float | None = None

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is high quality. Blank texts score 0."""
        features = np.array([extract_features(text) for text in texts])
        scores = _sigmoid((features * self.weights).sum(axis=1) + self.intercept)
        return scores * [bool(text.strip()) for text in texts]


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model with ``trusted_ids`` as the positives and all of ``docs`` as unlabelled data.

    Both sets are sampled by a hash of the id, and only their features are collected to the driver.
    Rows with a null id are ignored, and duplicate ids count once. With fewer than two trusted
    documents, returns an untrained model that scores every non-blank text 0.5.
    """
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    ids_df = texts_df.select("id").dropna()
    trusted_df = filter_by_ids(
        ids_df, "id", trusted_ids.select(column(id_column)), "semi"
    )
    sample_dfs = [
        sample_exact(
            df, "id", config.max_documents, config.seed + is_trusted
        ).withColumn("trusted", F.lit(is_trusted))
        for df, is_trusted in ((trusted_df, True), (ids_df, False))
    ]
    features_df = map_texts(
        texts_df.join(F.broadcast(sample_dfs[0].union(sample_dfs[1]).distinct()), "id"),
        lambda batch: [[extract_features(text) for text in batch]],
        "features array<double>",
        "text",
        keep=("id", "trusted"),
    )
    sample = (
        features_df.groupBy("trusted", "id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    sample = sample.sort_by([("trusted", "ascending"), ("id", "ascending")])
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    is_trusted = sample["trusted"].to_numpy()
    return fit_pu_classifier(features[is_trusted], features[~is_trusted], config)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with ``score`` and ``predicted`` (1 if score >= 0.5).

    The score ranges from 0 to 1 and depends only on the row's full text. Null, empty and blank
    texts score 0. Duplicate rows are preserved.
    """

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        scores = model.score(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(
        docs, score_batch, "score double, predicted int", text_column, keep
    )


def extract_features(text: str) -> list[float]:
    """Compute the ``FEATURES`` of a text. None of them depends on a vocabulary."""
    text_bytes = text.encode()
    n_bytes = len(text_bytes) + 1
    class_counts = (
        np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
    )
    words = text_bytes.split()
    word_counts = Counter(words)
    n_words = len(words) + 1
    lines = text_bytes.split(b"\n")
    return [
        *np.sqrt(class_counts / n_bytes),
        n_words**-0.5,
        math.log(n_bytes / n_words),
        max(word_counts.values(), default=0) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        min(len(zlib.compress(text_bytes, 1)) / n_bytes, 1.0),
    ]


def fit_pu_classifier(
    positives: np.ndarray, unlabelled: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    """Fit a model to two feature matrices by minimising non-negative PU risk with sigmoid loss."""
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel()
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0).clip(min=1e-3)
    positives, unlabelled = (
        np.column_stack([(features - mean) / std, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    prior = (
        estimate_prior(positives, unlabelled) if config.prior is None else config.prior
    )

    # The risk is non-convex, so warm-start from a positive-versus-unlabelled classifier, shifting
    # its intercept so that the predicted positive rate matches the prior.
    weights = _fit_logistic_regression(positives, unlabelled)
    weights[-1] -= np.quantile(unlabelled @ weights, 1 - prior)
    optimiser = Adam([weights])
    for step in range(config.steps):
        gradient = risk_gradient(weights, positives, unlabelled, prior)
        gradient[:-1] += config.penalty / len(positives) * weights[:-1]
        optimiser.descend([gradient], config.learning_rate * (1 - step / config.steps))
    coefficients = weights[:-1] / std
    return QualityModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean), prior
    )


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the unbiased PU risk, with the non-negative correction.

    If the estimated negative-class risk is below zero, return that term's negated gradient
    instead, so that a descent step increases it.
    """
    positive_mean, positive_grad = _mean_score_and_gradient(positives, weights)
    unlabelled_mean, unlabelled_grad = _mean_score_and_gradient(unlabelled, weights)
    negative_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_mean - prior * positive_mean < 0:
        return -negative_grad
    return negative_grad - prior * positive_grad


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Above a threshold that no negative reaches, the fraction of unlabelled rows equals the prior
    times the fraction of positive rows. Uses the threshold with the lowest upper confidence bound
    on that ratio. Scores are out-of-fold: each of two folds is scored by a model fit on the other.
    """
    folds = slice(0, None, 2), slice(1, None, 2)
    models = [
        _fit_logistic_regression(positives[fold], unlabelled[fold])
        for fold in reversed(folds)
    ]
    thresholds, scores = (
        np.sort(
            np.concatenate(
                [features[fold] @ model for fold, model in zip(folds, models)]
            )
        )
        for features in (positives, unlabelled)
    )
    positive_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_fraction = 1 - np.searchsorted(scores, thresholds) / len(scores)
    margin = (math.log(4 / (1 - _CONFIDENCE)) / 2) ** 0.5 * (
        len(thresholds) ** -0.5 + len(scores) ** -0.5
    )
    best_index = np.argmin((unlabelled_fraction + margin) / positive_fraction)
    return min(
        float(unlabelled_fraction[best_index] / positive_fraction[best_index]), 1.0
    )


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and its gradient with respect to the weights."""
    scores = _sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression of positive versus unlabelled rows by Newton's method."""
    features = np.vstack([positives, unlabelled])
    labels = np.arange(len(features)) < len(positives)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * (scores * (1 - scores))) @ features + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, (scores - labels) @ features + weights)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
