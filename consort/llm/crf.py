"""Linear-chain conditional random fields with binary labels, vectorised across chains.

The score of a label sequence is the sum of ``scores`` over the items labelled 1, plus
``transitions[previous, current]`` for each adjacent pair. With two labels, each message is a single
log-odds value, and one NumPy step advances all chains by one position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from consort.llm.fitting import minimise_lbfgs, sigmoid

UNKNOWN = -1

# Log odds large enough to clamp an item to one label.
_CERTAIN_LOG_ODDS = 1e3


class Chains:
    """Indices that split a flat array of items into chains of the given lengths, possibly zero.

    Attributes:
        steps: The indices of the items at each chain position, starting from the second.
        followers: The indices of all items that have a predecessor.
        lasts: The index of the last item in each non-empty chain.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        ends = np.cumsum(lengths)
        positions = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)
        by_position = np.argsort(positions, kind="stable")
        self.steps = np.split(by_position, np.cumsum(np.bincount(positions))[:-1])[1:]
        self.followers = np.flatnonzero(positions)
        self.lasts = ends[lengths > 0] - 1


class Features(NamedTuple):
    """A feature matrix with one row per item: dense columns, then sparse columns in COO format."""

    dense: np.ndarray
    rows: np.ndarray = np.empty(0, np.intp)
    columns: np.ndarray = np.empty(0, np.intp)
    values: np.ndarray = np.empty(0)
    sparse_width: int = 0

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each item's features."""
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        sparse_terms = self.values * sparse_weights[self.columns]
        return self.dense @ dense_weights + np.bincount(
            self.rows, sparse_terms, len(self.dense)
        )

    def totals(self, item_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each feature over all items, weighted by ``item_weights``."""
        sparse = np.bincount(
            self.columns, self.values * item_weights[self.rows], self.sparse_width
        )
        return np.concatenate([item_weights @ self.dense, sparse])


def stack_features(parts: Sequence[Features]) -> Features:
    """Stack feature matrices vertically."""
    row_offsets = np.cumsum([0, *(len(part.dense) for part in parts)])
    return Features(
        dense=np.vstack([part.dense for part in parts]),
        rows=np.concatenate(
            [part.rows + offset for part, offset in zip(parts, row_offsets)]
        ),
        columns=np.concatenate([part.columns for part in parts]),
        values=np.concatenate([part.values for part in parts]),
        sparse_width=parts[0].sparse_width,
    )


class Crf(NamedTuple):
    """CRF parameters: feature weights and a 2 x 2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


class Posterior(NamedTuple):
    """The output of the forward-backward algorithm.

    Attributes:
        marginals: Each item's probability of label 1.
        transitions: The expected count of each transition, summed over all chains.
        log_partition: The log of the normalising constant, summed over all chains.
    """

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def _compute_message(
    log_odds: np.ndarray, transitions: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Compute the log-odds message passed from an item to the next."""
    label_one_score = combine(transitions[0, 1], log_odds + transitions[1, 1])
    return label_one_score - combine(transitions[0, 0], log_odds + transitions[1, 0])


def _forward_pass(
    scores: np.ndarray, transitions: np.ndarray, chains: Chains, combine: np.ufunc
) -> np.ndarray:
    forward = scores.astype(float)
    for indices in chains.steps:
        forward[indices] += _compute_message(forward[indices - 1], transitions, combine)
    return forward


def viterbi(scores: np.ndarray, transitions: np.ndarray, chains: Chains) -> np.ndarray:
    """Decode each chain's most likely label sequence, with True for label 1. Ties resolve to 1."""
    forward = _forward_pass(scores, transitions, chains, np.maximum)
    labels = (forward >= 0).astype(np.intp)
    transition_diff = transitions[1] - transitions[0]
    for indices in reversed(chains.steps):
        labels[indices - 1] = (
            forward[indices - 1] + transition_diff[labels[indices]] >= 0
        )
    return labels.astype(bool)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chains: Chains
) -> Posterior:
    """Compute the posterior by summing over all label sequences of each chain."""
    forward = _forward_pass(scores, transitions, chains, np.logaddexp)
    backward = scores.astype(float)
    for indices in reversed(chains.steps):
        backward[indices - 1] += _compute_message(
            backward[indices], transitions.T, np.logaddexp
        )
    marginals = sigmoid(forward + backward - scores)

    prev_forward = forward[chains.followers - 1]
    next_marginals = marginals[chains.followers]
    next_probs = np.stack([1 - next_marginals, next_marginals], axis=1)
    counts_from_one = (
        next_probs * sigmoid(prev_forward[:, None] + transitions[1] - transitions[0])
    ).sum(axis=0)
    log_partition = np.logaddexp(
        transitions[0, 0], prev_forward + transitions[1, 0]
    ).sum()
    log_partition += np.logaddexp(0, forward[chains.lasts]).sum()
    expected_counts = np.stack(
        [next_probs.sum(axis=0) - counts_from_one, counts_from_one]
    )
    return Posterior(marginals, expected_counts, log_partition)


def fit_crf(
    features: Features, labels: np.ndarray, chains: Chains, prior: Crf, penalty: float
) -> Crf:
    """Fit a CRF by maximum likelihood, marginalising over ``UNKNOWN`` labels.

    The parameters are regularised towards ``prior``, which is the result if no label is known.
    """
    is_positive = labels == 1
    clamps = _CERTAIN_LOG_ODDS * (is_positive.astype(float) - (labels == 0))

    def unpack_parameters(parameters: np.ndarray) -> Crf:
        return Crf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_parameters(parameters)
        scores = features.scores(weights)
        unclamped = forward_backward(scores, transitions, chains)
        clamped = forward_backward(scores + clamps, transitions, chains)
        nll = unclamped.log_partition - (
            clamped.log_partition - _CERTAIN_LOG_ODDS * is_positive.sum()
        )
        weight_gradient = features.totals(unclamped.marginals - clamped.marginals)
        return nll, np.append(
            weight_gradient, unclamped.transitions - clamped.transitions
        )

    return unpack_parameters(
        minimise_lbfgs(loss, np.append(prior.weights, prior.transitions), penalty)
    )
