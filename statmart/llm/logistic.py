"""Sparse non-negative logistic regression with a penalty on the score differences of paired inputs."""

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAX_SWEEPS = 5000
# Interval between full sweeps. The sweeps in between update only the active set of nonzero weights.
_FULL_SWEEP_EVERY = 20
_TOLERANCE = 1e-3
# Maximum logit change per step, which keeps Newton's method from overshooting where the loss is flat.
_MAX_STEP = 1.0
# Upper bound on the logit of an input with no features.
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class SparseColumns:
    """A sparse matrix of 0, 1 and -1. Column ``j`` has the values ``signs[j]`` at row indices ``rows[j]``."""

    n_rows: int
    rows: list[np.ndarray]
    signs: list[np.ndarray]

    @classmethod
    def of(
        cls, n_columns: int, ones: pa.Array, minus_ones: pa.Array | None = None
    ) -> "SparseColumns":
        """Build a matrix from the column indices of each row's 1 and -1 entries."""
        parts = [ones] if minus_ones is None else [ones, minus_ones]
        rows = np.concatenate(
            [part.value_parent_indices().to_numpy() for part in parts]
        )
        columns = np.concatenate([part.flatten().to_numpy() for part in parts])
        signs = np.where(np.arange(len(rows)) < len(ones.flatten()), 1, -1).astype(
            np.int8
        )
        order = np.argsort(columns, kind="stable")
        boundaries = np.searchsorted(columns[order], np.arange(1, n_columns))
        return cls(
            len(ones),
            np.split(rows[order], boundaries),
            np.split(signs[order], boundaries),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseColumns,
    labels: np.ndarray,
    differences: SparseColumns,
    *,
    lasso: np.ndarray,
    ridge: np.ndarray,
    pairing: float,
) -> tuple[float, np.ndarray]:
    """Fit the bias and non-negative weights ``w`` by coordinate descent, minimising

        log loss of the examples + lasso . w + ridge . w^2 / 2 + pairing / 2 * |differences . w|^2

    The examples have binary features, and the loss uses balanced class weights. If the fit doesn't converge,
    it warns and returns the current bias and weights.
    """
    n_positive = int(labels.sum())
    sample_weights = (
        len(labels)
        / 2
        / np.where(labels, max(n_positive, 1), max(len(labels) - n_positive, 1))
    )
    bias, weights = _MAX_BIAS, np.zeros(len(lasso))
    logits, score_diffs = np.full(examples.n_rows, bias), np.zeros(differences.n_rows)

    def newton_step(
        rows: np.ndarray | slice, penalty_gradient: float, penalty_hessian: float
    ) -> float:
        probs = sigmoid(logits[rows])
        gradient = (
            sample_weights[rows] * (probs - labels[rows])
        ).sum() + penalty_gradient
        hessian = (
            (sample_weights[rows] * probs * (1 - probs)).sum() + penalty_hessian + 1e-9
        )
        return max(-_MAX_STEP, min(_MAX_STEP, -gradient / hessian))

    largest_step = math.inf
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0 or largest_step < _TOLERANCE
        step = min(newton_step(slice(None), 1e-2 * bias, 1e-2), _MAX_BIAS - bias)
        bias, largest_step = bias + step, abs(step)
        logits += step
        for column in (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights).tolist()
        ):
            rows, pairs, signs = (
                examples.rows[column],
                differences.rows[column],
                differences.signs[column],
            )
            gradient = (
                lasso[column]
                + ridge[column] * weights[column]
                + pairing * (signs * score_diffs[pairs]).sum()
            )
            step = max(
                newton_step(rows, gradient, ridge[column] + pairing * len(pairs)),
                -weights[column],
            )
            weights[column] += step
            logits[rows] += step
            score_diffs[pairs] += step * signs
            largest_step = max(largest_step, abs(step))
        if is_full_sweep and largest_step < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"The fit has not converged in {_MAX_SWEEPS} sweeps",
            RuntimeWarning,
            stacklevel=2,
        )
    return float(bias), weights
