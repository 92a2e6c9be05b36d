"""A binary linear-chain conditional random field (CRF) with Viterbi decoding and maximum-likelihood fitting.

Sequences are concatenated, and ``offsets`` holds the start of each one followed by the end of the last.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np

_MAX_STEPS = 500
# A fit has converged when the next step's predicted improvement is below this fraction of the loss.
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a labelling as its true items' weighted features plus ``transitions[prev][next]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def best_labels(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence from its items' weighted feature scores. Ties resolve to true."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        # A memoryview yields Python floats lazily, so a long sequence is never materialised as a list.
        labels = bytearray(len(scores))
        scores = memoryview(np.asarray(scores, float))
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_false, best_true = 0.0, scores[start]
            # For each label of every item after the first, the previous label on the best path.
            backpointers = bytearray(), bytearray()
            for score in scores[start + 1 : end]:
                backpointers[False].append(
                    best_true + to_false >= best_false + stay_false
                )
                backpointers[True].append(best_true + stay_true >= best_false + to_true)
                best_false, best_true = (
                    max(best_false + stay_false, best_true + to_false),
                    max(best_false + to_true, best_true + stay_true) + score,
                )
            labels[end - 1] = best_true >= best_false
            for position in reversed(range(start, end - 1)):
                labels[position] = backpointers[labels[position + 1]][position - start]
        return np.frombuffer(labels, bool)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ChainCrf":
        return cls(**json.loads(text))


def fit_chain_crf(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    offsets: np.ndarray,
    prior: ChainCrf,
    ridge: float,
) -> ChainCrf:
    """Fit by maximum likelihood with an L2 penalty: ``ridge / 2`` times the squared distance from the prior.

    Returns the prior if there are no sequences. Raises `ArithmeticError` if the fit doesn't converge.
    """
    feature_matrix = np.column_stack([features[name] for name in prior.weights])
    prior_mean = np.append(list(prior.weights.values()), prior.transitions)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = negative_log_likelihood(params, feature_matrix, labels, offsets)
        return loss + ridge / 2 * ((params - prior_mean) ** 2).sum(), grad + ridge * (
            params - prior_mean
        )

    optimum = _minimise(objective, prior_mean)
    return ChainCrf(
        dict(zip(prior.weights, optimum[:-4].tolist())),
        optimum[-4:].reshape(2, 2).tolist(),
    )


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with the forward-backward algorithm, vectorised over sequences.

    ``params`` holds one weight per feature column, followed by the four transition scores.
    """
    offsets = np.unique(offsets)
    labels = labels.astype(int)
    starts, lengths = offsets[:-1], np.diff(offsets)
    transitions = params[-4:].reshape(2, 2)
    emissions = np.outer(features @ params[:-4], [0, 1])
    timesteps = [
        starts[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]

    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in timesteps:
        forward[indices] += np.logaddexp.reduce(
            forward[indices - 1, :, None] + transitions, axis=1
        )
    for indices in reversed(timesteps):
        next_scores = emissions[indices] + backward[indices]
        backward[indices - 1] = np.logaddexp.reduce(
            transitions + next_scores[:, None], axis=2
        )
    log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
    backward -= np.repeat(log_partition, lengths)[:, None]

    next_idx = np.delete(np.arange(len(labels)), starts)
    expected = np.exp(
        forward[next_idx - 1, :, None]
        + transitions
        + (emissions + backward)[next_idx, None]
    ).sum(axis=0)
    observed_transitions = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    )
    observed = np.append(labels @ features, observed_transitions)
    grad = np.append(np.exp(forward + backward)[:, 1] @ features, expected) - observed
    return log_partition.sum() - params @ observed, grad


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    identity = inv_hessian = np.eye(len(params))
    loss, grad = objective(params)
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ grad
        if -grad @ step <= _TOLERANCE * max(loss, 1):
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        params, (loss, grad) = params + step, trial
        correction = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = correction @ inv_hessian @ correction.T + np.outer(step, step) / (
            step @ grad_delta
        )
    raise ArithmeticError(f"The fit has not converged in {_MAX_STEPS} steps")
