"""Training the forecast on sufficient statistics matches training on the full dataset."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from consort.models.forecast import train

POINT_TYPE = "struct<x: double, y: double, z: double>"
LEG_TYPE = "struct<slot: int, x: double, y: double, z: double>"
CASES_SCHEMA = (
    f"fix_at {POINT_TYPE}, previous_at {POINT_TYPE},"
    f" last_leg {LEG_TYPE}, second_last_leg {LEG_TYPE}, third_last_leg {LEG_TYPE}"
)


def test_aggregated_fit_uses_few_rows_and_matches_full_dataset_fit(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cases = []
    features = []
    labels = []
    for _ in range(200):
        displacements, legs = np.zeros((3, 15)), []
        for leg in range(3):
            # The last slot of each leg stays unused, and some legs are missing.
            slot = 5 * leg + int(rng.integers(4))
            displacement = rng.normal(1, 5, 3)
            legs.append((slot, *displacement.tolist()) if rng.random() < 0.8 else None)
            displacements[:, slot] = displacement if legs[-1] else 0
        fix = 0.3 * displacements.sum(axis=1) + rng.normal(0, 1, 3)
        cases.append((tuple(fix.tolist()), (0.0, 0.0, 0.0), *legs))
        features.append(displacements)
        labels.append(fix - displacements[:, :5].sum(axis=1))

    fit_calls, original_fit = [], LinearRegression.fit

    def spy_fit(estimator, df):
        fit_calls.append((estimator, df.count(), original_fit(estimator, df)))
        return fit_calls[-1][2]

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    model = train(spark.createDataFrame(cases, CASES_SCHEMA))
    assert max(row_count for _, row_count, _ in fit_calls) < 50

    estimator, _, previous_model = fit_calls[-2]
    rows = [(1.0, 0.0, Vectors.dense(np.zeros(15)))]
    for displacements, residuals in zip(features, labels):
        weight = 1 / max(
            float(
                np.linalg.norm(
                    residuals - displacements @ previous_model.coefficients.toArray()
                )
            ),
            0.5,
        )
        rows += [
            (weight, float(y), Vectors.dense(x))
            for x, y in zip(displacements, residuals)
        ]
    expected = original_fit(
        estimator, spark.createDataFrame(rows, ["weight", "label", "features"])
    )
    assert model.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-6
    )


def test_empty_training_set_yields_zero_coefficients(spark):
    assert (
        not train(spark.createDataFrame([], CASES_SCHEMA)).coefficients.toArray().any()
    )
