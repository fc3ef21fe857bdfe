"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

A labelling's score sums the emission score of each positive position and a ``coupling`` term for
each adjacent pair of equal labels. The parameter vector is the feature weights, then the coupling.
With two labels, each forward or backward message is a single log-odds value, avoiding overflow.
"""

from collections.abc import Callable

import numpy as np

from glyphmill.llm.arrays import plan_time_steps

MIN_FEATURE_SCALE = 0.05


def marginals(
    parameters: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each position's probability of a positive label, given its whole sequence."""
    emissions = features @ parameters[:-1]
    forward, backward = _forward_backward(emissions, parameters[-1], offsets)
    return _sigmoid(forward + backward - emissions)


def loss_and_gradient(
    parameters: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return per-position negative log-likelihood and its gradient, weighting sequences equally."""
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, coupling, offsets)
    lengths = np.diff(offsets)
    weights = 1 / np.repeat(lengths, lengths) / np.count_nonzero(lengths)
    has_next = np.ones(len(emissions), bool)
    has_next[offsets[1:] - 1] = False

    next_msg = np.roll(backward, -1)
    same_label = labels == np.roll(labels, -1)
    p_same = _sigmoid(
        coupling + np.logaddexp(forward + next_msg, 0) - np.logaddexp(forward, next_msg)
    )
    normalisers = np.logaddexp(forward, coupling * has_next)
    loss = weights @ (
        normalisers - emissions * labels - coupling * same_label * has_next
    )
    errors = weights * (_sigmoid(forward + backward - emissions) - labels)
    return loss, np.append(
        errors @ features, (weights * has_next) @ (p_same - same_label)
    )


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float = 1e-4
) -> np.ndarray:
    """Fit parameters by maximum likelihood with L2 regularisation; return zeros for empty input.

    The penalty is applied on the standardised scale so low-variance features are not suppressed.
    """
    initial_params = np.zeros(features.shape[1] + 1)
    if not len(labels):
        return initial_params
    scales = np.append(1 / np.maximum(features.std(axis=0), MIN_FEATURE_SCALE), 1)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(scales * x, features, offsets, labels)
        return loss + penalty / 2 * x @ x, scales * gradient + penalty * x

    return scales * _minimise(objective, initial_params)


def _forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each position's forward and backward log-odds; both include its own emission."""
    size = len(emissions)
    # The backward pass is a forward pass over the reversed sequences, so run both together.
    log_odds = np.concatenate([emissions, emissions[::-1]])
    offsets = np.concatenate([offsets[:-1], 2 * size - offsets[::-1]])
    longest_first, active_counts = plan_time_steps(offsets)
    positions = offsets[longest_first]
    for n_active in active_counts[1:]:
        prev = log_odds[positions[:n_active]]
        positions = positions[:n_active] + 1
        log_odds[positions] += np.logaddexp(prev + coupling, 0) - np.logaddexp(
            prev, coupling
        )
    return log_odds[:size], log_odds[size:][::-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimise(objective: Callable, x: np.ndarray, max_steps: int = 100) -> np.ndarray:
    """Minimise a strictly convex objective using BFGS with a backtracking line search."""
    identity = inv_hessian = np.eye(len(x))
    value, gradient = objective(x)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inv_hessian @ gradient
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_diff = trial[1] - gradient
        factor = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inv_hessian = factor @ inv_hessian @ factor.T + np.outer(step, step) / (
            step @ grad_diff
        )
        x, (value, gradient) = x + step, trial
    return x
