"""Forecast a SIM's position a few hours after its last fix.

The baseline is dead reckoning, which extrapolates the last leg's velocity. A linear model learns
a correction from the last three legs, with separate coefficients per duration bucket, since short
legs are noisy and long ones stale. Positions are Cartesian vectors and all three axes share the
coefficients, so the model is the same on every heading, across the antimeridian and at the poles.
"""

from __future__ import annotations

import warnings
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    degrees,
    expr,
    get,
    greatest,
    hypot,
    lit,
    sqrt,
    struct,
    when,
)

from consort.functions import geo
from consort.functions.geo import AXES, EARTH_RADIUS_MILES
from consort.functions.times import HOUR, midnight, in_date_range
from consort.operators.fixes import fixes_in_order
from consort.operators.pairing import PING_COLUMNS
from consort.operators.sequences import Sequences
from consort.operators.tracks import TOP_SPEED_MPH, Leg
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed, new_scratch_path

HORIZON_HOURS = (1, 6)

_LAG_FIX_COLUMNS = ["previous", "second_last", "third_last", "fourth_last"]
_LEG_COLUMNS = ["last_leg", "second_last_leg", "third_last_leg"]
_LEG_HOUR_CUTS = [0.05, 1, 8, 32]
_SLOTS_PER_LEG = len(_LEG_HOUR_CUTS) + 1
_SLOTS = len(_LEG_COLUMNS) * _SLOTS_PER_LEG
_MAX_REWEIGHTINGS = 20
_WEIGHT_TOLERANCE = 0.05
_TOLERANCE_MILES = 0.5


def next_position_forecast(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict last month's fixes that occurred one to six hours after the previous fix.

    The model is trained on earlier months and saved to ``model_path``, which must not exist yet.
    ``error_miles`` is the prediction error, and ``baseline_miles`` is the error from assuming that
    the SIM has not moved.
    """
    settings = settings or ReportSettings()
    model_path = model_path or new_scratch_path(spark, "position-forecast")
    samples = checkpointed(
        build_forecast_samples(fixes_in_order(read_loaded_positions(spark, sources)))
    )
    train(samples.where(col(TIME) < midnight(settings.snapshot_month))).save(model_path)

    last_month = samples.where(
        in_date_range(TIME, settings.snapshot_month, settings.run_month)
    )
    predicted = geo.Position(col("predicted_longitude"), col("predicted_latitude"))
    return predict(last_month, LinearRegressionModel.load(model_path)).select(
        SIM,
        TIME,
        *predicted,
        geo.haversine_miles(predicted, geo.position_from_columns()).alias(
            "error_miles"
        ),
        geo.haversine_miles(
            geo.position_from_struct("previous"), geo.position_from_columns()
        ).alias("baseline_miles"),
    )


def build_forecast_samples(tracks: Sequences) -> DataFrame:
    """Build lag features for each fix within the forecast horizon of the ``previous`` fix.

    Each earlier leg is a struct of its displacement in miles per axis, extrapolated over the
    horizon, and its coefficient index (``slot``). Missing or implausibly fast legs are null.
    """
    offsets = {name: -lag for lag, name in enumerate(_LAG_FIX_COLUMNS, start=1)}
    horizon = Leg("previous", "fix").micros / HOUR
    samples = tracks.neighbours(col("fix"), **offsets).rows.where(
        horizon.between(*HORIZON_HOURS)
    )
    samples = samples.withColumns(
        {f"{name}_at": _to_cartesian(name) for name in ["fix", *_LAG_FIX_COLUMNS]}
    )

    legs = {}
    for leg_index, (end, start) in enumerate(pairwise(_LAG_FIX_COLUMNS)):
        leg = Leg(start, end)
        hours = leg.micros / HOUR
        slot = leg_index * _SLOTS_PER_LEG + sum(
            (hours > threshold).cast("int") for threshold in _LEG_HOUR_CUTS
        )
        deltas = {
            axis: col(f"{end}_at.{axis}") - col(f"{start}_at.{axis}") for axis in AXES
        }
        extrapolated = [
            (delta * horizon / hours).alias(axis) for axis, delta in deltas.items()
        ]
        is_plausible = leg.mph <= TOP_SPEED_MPH
        legs[_LEG_COLUMNS[leg_index]] = when(
            is_plausible, struct(slot.alias("slot"), *extrapolated)
        )
    return samples.withColumns(legs).select(
        *PING_COLUMNS, "previous", "fix_at", "previous_at", *_LEG_COLUMNS
    )


def train(samples: DataFrame) -> LinearRegressionModel:
    """Fit the correction by iteratively reweighted least squares to minimize absolute error.

    Departures and turns cause large, unpredictable errors. Weighting each sample by the inverse
    of its current error keeps these outliers from dominating the fit. Iterates until the
    coefficients converge, and warns if they do not.
    """
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-3, solver="normal"
    )
    model = estimator.fit(_training_rows(samples, None))
    for _ in range(_MAX_REWEIGHTINGS):
        previous_model = model
        model = estimator.fit(_training_rows(samples, model))
        change = model.coefficients.toArray() - previous_model.coefficients.toArray()
        if np.abs(change).max() <= _WEIGHT_TOLERANCE:
            return model
    warnings.warn("the forecast has not converged", RuntimeWarning, stacklevel=2)
    return model


def predict(samples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_longitude`` and ``predicted_latitude``."""
    x, y, z = map(col, AXES)
    return (
        samples.withColumns({axis: _predict_coordinate(axis, model) for axis in AXES})
        .withColumn("predicted_longitude", geo.wrap_longitude(degrees(atan2(y, x))))
        .withColumn("predicted_latitude", degrees(atan2(z, hypot(x, y))))
        .drop(*AXES)
    )


def _to_cartesian(fix_col: str) -> Column:
    vector = geo.unit_vector(geo.position_from_struct(fix_col))
    return struct(
        *[(value * EARTH_RADIUS_MILES).alias(axis) for axis, value in vector.items()]
    )


def _predict_coordinate(axis: str, model: LinearRegressionModel | None) -> Column:
    """Predict one coordinate, using plain dead reckoning if ``model`` is None."""
    deltas = [col(f"{_LEG_COLUMNS[0]}.{axis}")]
    if model is not None:
        coefficients = lit(model.coefficients.toArray().tolist())
        deltas += [
            col(f"{leg}.{axis}") * get(coefficients, col(f"{leg}.slot"))
            for leg in _LEG_COLUMNS
        ]
    return col(f"previous_at.{axis}") + sum(
        coalesce(delta, lit(0.0)) for delta in deltas
    )


def _training_rows(
    samples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Build a few weighted rows with the same feature and label moments as ``samples``.

    Means and covariances are sufficient statistics for least squares, so these rows give the same
    fit as one row per sample and axis.
    """
    moments = _moments(samples, model)
    total_weight = moments[-1, -1]
    mean = moments[-1, :-1] / total_weight
    covariance = moments[:-1, :-1] / total_weight - np.outer(mean, mean)

    # Unused features must stay exactly zero, or standardization would amplify rounding errors.
    active = np.flatnonzero(covariance.diagonal() > 0)
    scale = np.sqrt(covariance.diagonal()[active])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(active, active)] / np.outer(scale, scale)
    )
    offsets = np.zeros_like(covariance)
    offsets[np.ix_(active, active)] = (
        eigenvectors * np.sqrt(eigenvalues.clip(0) * len(offsets))
    ).T * scale

    points = np.vstack([mean + offsets, mean - offsets])
    table = pa.table({"label": points[:, -1], "features": points[:, :-1].tolist()})
    return samples.sparkSession.createDataFrame(table).select(
        lit(float(total_weight) / len(points)).alias("weight"),
        "label",
        array_to_vector(col("features")).alias("features"),
    )


def _moments(samples: DataFrame, model: LinearRegressionModel | None) -> np.ndarray:
    """Compute the weighted Gram matrix of the regression terms over all samples and axes.

    The terms are the leg displacements by slot, the dead reckoning residual, and a constant 1.
    Each sample uses only one slot per leg, so products are aggregated by slot combination.
    """

    def compute_residual(axis: str, predictor: LinearRegressionModel | None) -> Column:
        return col(f"fix_at.{axis}") - _predict_coordinate(axis, predictor)

    terms = [
        *[
            [coalesce(f"{leg}.{axis}", lit(0.0)) for axis in AXES]
            for leg in _LEG_COLUMNS
        ],
        [compute_residual(axis, None) for axis in AXES],
        [lit(1.0)] * len(AXES),
    ]
    error_miles = sqrt(sum(compute_residual(axis, model) ** 2 for axis in AXES))
    terms_df = samples.select(
        (1 / greatest(error_miles, lit(_TOLERANCE_MILES))).alias("weight"),
        *[col(f"{leg}.slot").alias(leg) for leg in _LEG_COLUMNS],
        *[
            component.alias(f"{axis}{i}")
            for i, term in enumerate(terms)
            for axis, component in zip(AXES, term)
        ],
    )
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    dot_products = [
        " + ".join(f"{axis}{i} * {axis}{j}" for axis in AXES) for i, j in pairs
    ]
    totals = terms_df.groupBy(_LEG_COLUMNS).agg(
        *[expr(f"sum(weight * ({product}))") for product in dot_products]
    )

    gram = np.zeros((_SLOTS + 2, _SLOTS + 2))
    # A stationary dummy sample adds no information but keeps the fit defined on empty input.
    gram[-1, -1] = 1
    for row in totals.collect():
        indices = [*row[: len(_LEG_COLUMNS)], _SLOTS, _SLOTS + 1]
        for (i, j), total in zip(pairs, row[len(_LEG_COLUMNS) :]):
            if indices[i] is not None and indices[j] is not None:
                gram[indices[i], indices[j]] += total
    return gram + np.triu(gram, 1).T
