"""Utilities for fitting small models: bounded sampling with Spark and loss minimisation."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from consort.llm.columns import uniform

# Maps a parameter vector to its loss and gradient.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SampleBound(NamedTuple):
    """Upper limits on the row count and total text bytes of a training sample."""

    rows: int = 4000
    text_bytes: int = 16 << 20


def bounded_sample(df: DataFrame, key: str, bound: SampleBound) -> pa.Table:
    """Sample distinct rows by the hash of ``key``, without truncating the ``text`` column.

    The sample is independent of partitioning. Rows whose text exceeds one eighth of the byte
    limit are skipped.
    """
    rank = uniform(key)
    text_bytes = octet_length("text")
    fraction = 1.25 * bound.rows / max(df.count(), 1)
    sampled_df = df.where(
        (rank < fraction) & (text_bytes <= bound.text_bytes // 8)
    ).distinct()
    ranked_df = (
        sampled_df.withColumn("rank", rank)
        .orderBy("rank", *df.columns)
        .limit(bound.rows)
    )
    cumulative_bytes = F.sum(text_bytes).over(Window.orderBy("rank", *df.columns))
    bounded_df = ranked_df.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= bound.text_bytes
    )
    return bounded_df.select(df.columns).toArrow()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_lbfgs(
    loss_fn: LossFunction,
    prior: np.ndarray,
    penalty: float | np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 1000,
) -> np.ndarray:
    """Minimise ``loss_fn(x) + penalty / 2 * ||x - prior||^2`` with L-BFGS and return ``x``.

    Stops when the relative improvement of a step is at most ``tolerance``. Warns if it does not
    converge within ``max_steps``.
    """

    def regularised_loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(x)
        penalty_gradient = penalty * (x - prior)
        return loss + penalty_gradient @ (x - prior) / 2, gradient + penalty_gradient

    params = np.array(prior, float)
    loss, gradient = regularised_loss(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := regularised_loss(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        params = params + step
        if loss - trial[0] <= tolerance * max(abs(loss), 1):
            return params
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        loss, gradient = trial
    warnings.warn(
        f"the fit has not converged in {max_steps} steps", RuntimeWarning, stacklevel=2
    )
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += step * (alphas.pop() - grad_delta @ result / (step @ grad_delta))
    return result


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit a logistic regression to targets in [0, 1], weighting rows by ``sample_weights``."""

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return loss, features.T @ (sample_weights * (sigmoid(logits) - targets))

    return minimise_lbfgs(log_loss, prior, penalty, tolerance)
