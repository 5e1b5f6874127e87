"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A label sequence's score is the sum of the emission scores at positions labeled 1, plus `transitions[a, b]` for each
transition from label a to label b.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footfall.llm.fitting import log_softmax, minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. A position's emission score is the dot product of its features and `weights`, plus `bias`."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position of the sequences delimited by `offsets`."""
        emissions = (
            sum(weight * column for weight, column in zip(self.weights, features.T))
            + self.bias
        )
        return _sigmoid(sum(forward_backward(emissions, offsets, self.transitions)))


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward and backward log-odds of label 1 at each position. Only forward includes its own emission."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    forward = emissions.astype(float)
    backward = np.zeros(len(emissions))
    for position in range(1, len(n_active)):
        indices = starts[: n_active[position]] + position
        forward[indices] += _propagate_log_odds(forward[indices - 1], transitions)
    for position in reversed(range(1, len(n_active))):
        indices = starts[: n_active[position]] + position
        backward[indices - 1] = _propagate_log_odds(
            emissions[indices] + backward[indices], transitions.T
        )
    return forward, backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF to non-empty sequences by maximum likelihood, with an L2 `penalty` on standardized features."""
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = design @ parameters[:-4]
        transitions = parameters[-4:]
        forward, backward = forward_backward(
            emissions, offsets, transitions.reshape(2, 2)
        )
        left = forward[non_initial - 1]
        right = emissions[non_initial] + backward[non_initial]
        log_partition = (
            np.logaddexp(transitions[0], left + transitions[2]).sum()
            + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )
        pair_marginals = np.exp(
            log_softmax(
                np.column_stack([np.zeros(len(non_initial)), right, left, left + right])
                + transitions
            )
        )
        gradient = np.concatenate(
            [
                (_sigmoid(forward + backward) - labels) @ design,
                pair_marginals.sum(axis=0) - transition_counts,
            ]
        )
        loss = log_partition - emissions @ labels - transitions @ transition_counts
        return (
            loss + penalty * (parameters @ parameters) / 2,
            gradient + penalty * parameters,
        )

    fitted = minimize(loss_and_gradient, np.zeros(design.shape[1] + 4), tolerance=2e-3)
    weights = fitted[:-5] / scale
    return LinearChainCRF(
        weights, float(fitted[-5] - weights @ mean), fitted[-4:].reshape(2, 2)
    )


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (score_00, score_01), (score_10, score_11) = transitions
    return np.logaddexp(score_01, log_odds + score_11) - np.logaddexp(
        score_00, log_odds + score_10
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
