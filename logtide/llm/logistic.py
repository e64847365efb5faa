"""L1-regularized logistic regression with non-negative weights, fitted by coordinate descent on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 0.01

# The bias starts at this prior and is weakly regularized toward it, so it stays finite if one or both classes are missing.
_PRIOR_BIAS = -2.0
_PRIOR_STRENGTH = 0.1


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray,
    biased_rows: int,
    features: int,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the weighted log loss plus an L1 penalty of strength ``sparsity``.

    The feature matrix is in sparse coordinate (COO) format. The bias applies only to the first ``biased_rows`` rows.
    """
    column_order = np.argsort(columns, kind="stable")
    rows = rows[column_order]
    columns = columns[column_order]
    values = values[column_order]
    column_offsets = np.searchsorted(columns, np.arange(features + 1))
    weights = np.zeros(features)
    logits = np.zeros(len(targets))
    bias = _PRIOR_BIAS
    bias_slice = slice(biased_rows)
    logits[bias_slice] = bias

    def compute_newton_step(
        row_indices, signs, gradient: float, hessian: float
    ) -> float:
        probabilities = sigmoid(logits[row_indices])
        sample_weights = row_weights[row_indices]
        gradient += (sample_weights * signs) @ (probabilities - targets[row_indices])
        hessian += sample_weights @ (probabilities * (1 - probabilities))
        return max(-1.0, min(1.0, -gradient / hessian))

    for _ in range(_MAX_ITERATIONS):
        step = compute_newton_step(
            bias_slice, 1.0, _PRIOR_STRENGTH * (bias - _PRIOR_BIAS), _PRIOR_STRENGTH
        )
        logits[bias_slice] += step
        bias, max_step = bias + step, abs(step)
        residuals = row_weights * (sigmoid(logits) - targets)
        # Round so that the order of features with equal gradients does not depend on row order.
        gradients = np.round(
            np.bincount(columns, values * residuals[rows], features) + sparsity, 6
        )
        active_features = np.flatnonzero((weights > 0) | (gradients < 0))
        for column in active_features[
            np.argsort(gradients[active_features], kind="stable")
        ]:
            column_slice = slice(column_offsets[column], column_offsets[column + 1])
            step = max(
                compute_newton_step(
                    rows[column_slice], values[column_slice], sparsity, 1e-6
                ),
                -weights[column],
            )
            logits[rows[column_slice]] += step * values[column_slice]
            weights[column] += step
            max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights, float(bias)
