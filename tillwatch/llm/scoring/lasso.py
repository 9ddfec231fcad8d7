"""L1-regularized logistic regression for samples that fit in memory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 2e-3


class SparseFeature(NamedTuple):
    """A sparse feature column, stored as unique row indices and their nonzero values."""

    rows: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def smoothed_log_odds(targets: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite on single-class or empty input."""
    return float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5)))


def fit_lasso(
    features: Sequence[SparseFeature],
    targets: np.ndarray,
    penalty: float,
    positive: bool = False,
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimize total log loss plus `penalty` times the L1 norm.

    `targets` may be probabilities. If `positive` is set, weights are constrained to be
    non-negative. Uses cyclic coordinate descent with clipped Newton steps, which favors the first
    of two identical features.
    """
    bias = smoothed_log_odds(targets)
    weights = np.zeros(len(features))
    if not len(targets) or targets.min() == targets.max():
        return bias, weights
    logits = np.full(len(targets), bias)

    def take_step(
        feature: SparseFeature, weight: float, l1: float, min_weight: float
    ) -> float:
        rows, values = feature
        probs = sigmoid(logits[rows])
        hessian = (probs * (1 - probs)) @ values**2 + 1e-9
        unpenalized = weight - (probs - targets[rows]) @ values / hessian
        new_weight = max(
            np.sign(unpenalized) * max(abs(unpenalized) - l1 / hessian, 0), min_weight
        )
        delta = min(max(new_weight - weight, -1), 1)
        logits[rows] += delta * values
        return delta

    bias_feature = SparseFeature(np.arange(len(targets)), np.ones(len(targets)))
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % 10 == 0
        max_delta = 0.0
        for i in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            delta = take_step(
                features[i], weights[i], penalty, 0 if positive else -np.inf
            )
            weights[i] += delta
            max_delta = max(max_delta, abs(delta))
        bias += take_step(bias_feature, bias, 0, -np.inf)
        if is_full_sweep and max_delta < _TOLERANCE:
            break
    return float(bias), weights
