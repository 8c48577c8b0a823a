"""Shared utilities for model-based filters: folds, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 30
_TOLERANCE = 1e-4


def in_fold(fold: int, folds: int, key: str = "doc_id") -> Column:
    """Check whether the stringified key's CRC-32 modulo ``folds`` is ``fold``. False for nulls."""
    return (crc32(col(key).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) per document labelled 0 or 1, dropping those labelled both."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by ``doc_id`` hash, and add ``label``.

    Only the sampled labels are broadcast, so the texts are not shuffled.
    """
    matched_labels_df = deduplicate_labels(labels, label_col).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return documents.join(broadcast(sampled_labels_df), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float = 0.0,
    warm_start: tuple[float, np.ndarray] | None = None,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimise log loss plus an L1 penalty scaled by ``lasso``.

    Newton steps are solved by coordinate descent. Labels are smoothed as in Platt scaling, which
    keeps the coefficients finite when the classes are separable or only one class is present.
    """
    positives = labels.sum()
    negatives = len(labels) - positives
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    prior = np.log((positives + 1) / (negatives + 1))
    intercept, weights = warm_start or (prior, np.zeros(features.shape[1]))
    if not (positives and negatives):
        return float(prior), np.zeros(features.shape[1])

    def compute_loss(intercept: float, weights: np.ndarray) -> float:
        log_odds = intercept + features @ weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + lasso * abs(
            weights
        ).sum()

    loss = compute_loss(intercept, weights)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(intercept + features @ weights)
        intercept_delta, weight_delta = _newton_step(
            features, probs, targets - probs, weights, lasso
        )
        for step in 0.5 ** np.arange(12):
            new_loss = compute_loss(
                intercept + step * intercept_delta, weights + step * weight_delta
            )
            if new_loss < loss:
                intercept, weights = (
                    intercept + step * intercept_delta,
                    weights + step * weight_delta,
                )
                break
        if loss - new_loss < _TOLERANCE * loss:
            break
        loss = new_loss
    return float(intercept), weights


def _newton_step(
    features: np.ndarray,
    probs: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    lasso: float,
) -> tuple[float, np.ndarray]:
    curvature = np.maximum(probs * (1 - probs), 1e-5)
    means = curvature @ features / curvature.sum()
    neg_gradient = residuals @ features - residuals.sum() * means
    # Active set: a zero weight stays zero unless its gradient magnitude exceeds the L1 penalty.
    active_set = np.flatnonzero((weights != 0) | (abs(neg_gradient) > lasso))
    centred = features[:, active_set] - means[active_set]
    hessian = (centred.T * curvature) @ centred + 1e-6 * np.eye(len(active_set))
    neg_gradient = neg_gradient[active_set]
    active_weights = weights[active_set]
    for _ in range(_MAX_SWEEPS):
        for index, row in enumerate(hessian):
            correlation = neg_gradient[index] + row[index] * active_weights[index]
            new_weight = (
                np.sign(correlation) * max(abs(correlation) - lasso, 0) / row[index]
            )
            if new_weight != active_weights[index]:
                neg_gradient -= row * (new_weight - active_weights[index])
                active_weights[index] = new_weight
    weight_delta = np.zeros_like(weights)
    weight_delta[active_set] = active_weights - weights[active_set]
    return residuals.sum() / curvature.sum() - means @ weight_delta, weight_delta
