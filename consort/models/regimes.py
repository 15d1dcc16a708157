"""Model pair distances as a three-component Gaussian mixture on a log scale.

Spark aggregates the pairs into sufficient statistics over narrow bins. No two points on Earth are
more than 12,500 miles apart, so there are at most 7,100 bins regardless of the number of pairs.
The hundreds of expectation-maximisation (EM) iterations run on the bins instead of the pairs.
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    log10,
    struct,
    var_pop,
)

from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.scratch import checkpointed

NUM_REGIMES = 3
MIN_MILES = 0.001
MIN_SD = 0.05

_BINS_PER_DECADE = 1000
_MAX_STEPS = 2000
_CONVERGENCE_TOLERANCE = 1e-8
_SCHEMA = "regime long, weight double, log_mean double, log_sd double, pairs long, total_pairs long"


class _Bins(NamedTuple):
    """Column vectors with one entry per bin, in ascending order."""

    share: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class _Mixture(NamedTuple):
    likelihood: float
    has_converged: bool
    weight: np.ndarray
    mean: np.ndarray
    sd: np.ndarray


def distance_regimes(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return three pair-distance regimes, nearest first, fitted without labels or a threshold."""
    pairs = Edition(spark, sources, settings).located_pairs
    return fit_regimes(
        pairs.select(log10(col("distance_miles") + MIN_MILES).alias("x"))
    )


def fit_regimes(values: DataFrame) -> DataFrame:
    """Fit the mixture to column ``x`` and count the values by their most likely component.

    Returns an empty DataFrame if there are fewer distinct values than regimes.
    """
    spark = values.sparkSession
    values = checkpointed(values)
    bin_stats = (
        values.groupBy(floor(col("x") * _BINS_PER_DECADE))
        .agg(count("*"), avg("x"), var_pop("x"))
        .collect()
    )
    if (
        len(bin_stats) < NUM_REGIMES
        and len(values.distinct().take(NUM_REGIMES)) < NUM_REGIMES
    ):
        return spark.createDataFrame([], _SCHEMA)
    _, counts, means, variances = np.hsplit(np.array(sorted(bin_stats), dtype=float), 4)
    mixture = _fit_best_mixture(_Bins(counts / counts.sum(), means, variances))

    components = sorted(
        zip(mixture.mean.tolist(), mixture.sd.tolist(), mixture.weight.tolist())
    )
    regimes, regime_costs = [], []
    for regime_id, (mean, sd, weight) in enumerate(components, start=1):
        regime = lit(regime_id).cast("long").alias("regime")
        params = {"weight": weight, "log_mean": mean, "log_sd": sd}
        regimes.append(
            struct(regime, *[lit(value).alias(name) for name, value in params.items()])
        )
        neg_log_density = ((col("x") - mean) / sd) ** 2 / 2 + float(np.log(sd / weight))
        regime_costs.append(struct(neg_log_density.alias("surprise"), regime))
    by_regime = values.groupBy(least(*regime_costs)["regime"].alias("regime"))
    return (
        spark.tvf.inline(array(*regimes))
        .join(by_regime.agg(count("*").alias("pairs")), "regime", "left")
        .fillna(0, ["pairs"])
        .withColumn("total_pairs", lit(int(counts.sum())).cast("long"))
    )


def _fit_best_mixture(bins: _Bins) -> _Mixture:
    """Return the higher-likelihood fit of two EM runs, split at 1 and 100 miles or at tertiles."""
    cdf = np.cumsum(bins.share)
    tertiles = bins.mean[np.searchsorted(cdf, [1 / 3, 2 / 3]), 0]
    fits = (_run_em(bins, cut_points) for cut_points in ([0.0, 2.0], tertiles))
    best = max(fits, key=lambda fit: fit.likelihood)
    if not best.has_converged:
        warnings.warn(
            "the distance regimes have not converged", RuntimeWarning, stacklevel=2
        )
    return best


def _run_em(bins: _Bins, cut_points: list[float] | np.ndarray) -> _Mixture:
    responsibilities = np.eye(NUM_REGIMES)[np.searchsorted(cut_points, bins.mean[:, 0])]
    log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        # The epsilon keeps a component's weight nonzero even if its initial interval is empty.
        mass = (responsibilities + 1e-15) * bins.share
        weight = mass.sum(axis=0)
        mean = (mass * bins.mean).sum(axis=0) / weight
        sq_deviation = bins.variance + (bins.mean - mean) ** 2
        variance = np.maximum((mass * sq_deviation).sum(axis=0) / weight, MIN_SD**2)

        log_density = (
            np.log(weight)
            - (np.log(2 * np.pi * variance) + sq_deviation / variance) / 2
        )
        log_marginal = np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        responsibilities = np.exp(log_density - log_marginal)
        previous = log_likelihood
        log_likelihood = float((log_marginal * bins.share).sum())
        if has_converged := log_likelihood - previous < _CONVERGENCE_TOLERANCE:
            break
    return _Mixture(
        log_likelihood, has_converged, weight / weight.sum(), mean, np.sqrt(variance)
    )
