"""Weak supervision from labeler votes, without ground truth (Dawid and Skene, 1979).

Expectation-maximisation estimates each labeler's accuracy when it does not abstain. The inferred
labels, weighted by confidence, then train a logistic classifier with additional features that no
labeler uses. Both steps operate on counts of distinct vote patterns, a table whose size does not
depend on the corpus. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np

from consort.llm.fitting import fit_logistic, sigmoid

# Prior strength is a fixed pseudo-count plus a fraction of the observed count. Labelers rarely
# overlap on a candidate, so the prior must stay influential at any corpus size.
_PRIOR_COUNT = 10
_PRIOR_SHARE = 0.25

# Approximate log odds for a candidate with no votes, which is assumed to be negative.
_NO_VOTE_LOG_ODDS = -3.0
_MAX_STEPS = 10_000


class LabelModel(NamedTuple):
    """The positive rate among candidates with at least one vote, and each labeler's accuracy."""

    true_share: float
    reliabilities: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the prior log odds, followed by the log-odds weight of each labeler's vote."""
        probabilities = np.append(self.true_share, self.reliabilities)
        return np.log(probabilities / (1 - probabilities))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    is_known_positive: np.ndarray,
    prior: LabelModel,
) -> LabelModel:
    """Run expectation-maximisation from ``prior``, and warn if it does not converge.

    Labeler accuracies are clipped to at least 0.5, so no labeler is worse than chance.

    Args:
        votes: Vote matrix with a row per pattern and a column per labeler.
        counts: The number of candidates with each pattern.
        is_known_positive: Mask of the patterns that are known to be positive.
    """

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior_mean: np.ndarray
    ) -> np.ndarray:
        prior_strength = _PRIOR_COUNT + _PRIOR_SHARE * trials
        return (successes + prior_strength * prior_mean) / (trials + prior_strength)

    model, counts = prior, counts * votes.any(axis=1)
    for _ in range(_MAX_STEPS):
        prev_weights = model.weights()
        posterior = np.where(
            is_known_positive, 1.0, sigmoid(prev_weights[0] + votes @ prev_weights[1:])
        )
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        model = LabelModel(
            estimate_rate(counts @ posterior, counts.sum(), prior.true_share),
            np.maximum(
                estimate_rate(
                    correct_votes, counts @ np.abs(votes), prior.reliabilities
                ),
                0.5,
            ),
        )
        if np.abs(model.weights() - prev_weights).max() < 1e-9:
            return model
    warnings.warn("the label model has not converged", RuntimeWarning, stacklevel=2)
    return model


def fit_span_classifier(
    model: LabelModel,
    votes: np.ndarray,
    shape_features: np.ndarray,
    counts: np.ndarray,
    is_known_positive: np.ndarray,
) -> np.ndarray:
    """Fit weights for the bias, each labeler's vote, a no-vote indicator and the shape features.

    Weights are regularised towards the label model's log odds, which therefore determine the
    prediction for unseen patterns. Classes are treated as equally likely, so a candidate is scored
    on its own evidence rather than on how frequent similar candidates are in the corpus.
    """
    features = np.column_stack(
        [np.ones(counts.size), votes, ~votes.any(axis=1), shape_features]
    )
    prior = np.concatenate(
        [
            [0],
            model.weights()[1:],
            [_NO_VOTE_LOG_ODDS],
            np.zeros(shape_features.shape[1]),
        ]
    )
    posterior = np.where(is_known_positive, 1.0, sigmoid(features @ prior))
    sample_weights = counts * np.abs(2 * posterior - 1)
    return fit_logistic(
        features,
        posterior > 0.5,
        sample_weights,
        prior,
        1 + _PRIOR_SHARE * counts.sum(),
    )
