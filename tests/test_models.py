"""Test the models on held-out data and on synthetic fleets with known ground truth."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from consort.models.areas import operating_areas
from consort.models.forecast import next_position_forecast
from consort.models.outliers import unusual_group_scores
from consort.models.regimes import distance_regimes, fit_regimes
from consort.models.vessels import separate_vessel_classifier
from consort.plain_sql import plain_sql
from consort.sources.readers import table_path
from consort.sources.schemas import COLUMN_TYPES
from consort.sources.tables import VersionedTable
from tests.comparison import run_sql
from tests.fleets import Fleet, miles, collect_records, utc


def test_classifier_ranks_held_out_months_without_label_leakage(
    spark, tables, tmp_path
):
    rows = collect_records(
        separate_vessel_classifier(spark, tables, target=str(tmp_path)),
        "group_id",
        "month",
    )
    negative_scores, positive_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if (row["split_name"], row["label"]) == ("test", label)
            ]
        )
        for label in (0, 1)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert min(len(negative_scores), len(positive_scores)) >= 10 and auc >= 0.8
    metrics = (
        spark.read.parquet(str(tmp_path / "quality"))
        .where("split_name = 'test'")
        .first()
    )
    assert metrics.roc_area == pytest.approx(auc)

    sources = {table: table_path(tables, table) for table in COLUMN_TYPES}
    masked_verdict = when(col("review_month") < "2023-12-01", col("verdict")).otherwise(
        "same_vessel"
    )
    sources["group_reviews"] = spark.read.parquet(sources["group_reviews"]).withColumn(
        "verdict", masked_verdict
    )
    sources["positions"] = spark.read.parquet(sources["positions"]).where(
        "year(gpsrecord_timestamp) < 2024"
    )
    masked_rows = collect_records(
        separate_vessel_classifier(spark, sources), "group_id", "month"
    )
    before, after = (
        [row["score"] for row in run if row["month"].year < 2024]
        for run in (rows, masked_rows)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_classifier_scores_groups_without_pings_or_training_labels(spark):
    fleet = Fleet().subscribe(1).subscribe(2, installed_at=None)
    fleet.review(1, "2023-08-01", "same_vessel").review(
        1, "2023-08-15", "separate_vessels"
    )
    fleet.review(1, "2024-01-01", "separate_vessels").review(1, "2024-01-01", "unclear")
    rows = collect_records(
        separate_vessel_classifier(spark, fleet.sources(spark)), "month"
    )
    assert [(row["label"], row["split_name"]) for row in rows] == [
        (None, "unlabelled")
    ] * 5 + [(1, "test")]
    assert [row["score"] for row in rows] == pytest.approx([0.5] * 6)


def component_densities(x, components):
    return np.array(
        [w / sd * np.exp(-(((x - mean) / sd) ** 2) / 2) for w, mean, sd in components]
    )


def test_regimes_maximize_likelihood_and_outperform_fixed_thresholds(spark, tables):
    pairs = run_sql(plain_sql("distinct_pairs"), tables)
    x = np.log10(pairs["distance_miles"].drop_null().to_numpy() + 0.001)
    rows = collect_records(distance_regimes(spark, tables), "regime")
    fitted = component_densities(
        x, [(row["weight"], row["log_mean"], row["log_sd"]) for row in rows]
    )
    buckets = [x[x < 0], x[(x >= 0) & (x < 2)], x[x >= 2]]
    baseline = component_densities(
        x, [(bucket.size / x.size, bucket.mean(), bucket.std()) for bucket in buckets]
    )

    assert np.log(fitted.sum(axis=0)).sum() >= np.log(baseline.sum(axis=0)).sum()
    assert [row["weight"] for row in rows] == pytest.approx(
        (fitted / fitted.sum(axis=0)).mean(axis=1), abs=1e-3
    )
    assert [row["pairs"] for row in rows] == np.bincount(
        fitted.argmax(axis=0), minlength=3
    ).tolist()
    assert {row["total_pairs"] for row in rows} == {x.size}


def test_regimes_recover_a_known_mixture(spark):
    rng = np.random.default_rng(0)
    true_params = [(0.6, -1.5, 0.3), (0.1, 0.8, 0.4), (0.3, 3.0, 0.2)]
    x = np.concatenate(
        [rng.normal(mean, sd, int(weight * 20_000)) for weight, mean, sd in true_params]
    )
    rows = collect_records(
        fit_regimes(spark.createDataFrame(pa.table({"x": x}))), "regime"
    )
    np.testing.assert_allclose(
        [list(row.values())[1:4] for row in rows], true_params, atol=0.03
    )


@pytest.mark.parametrize(
    "x, regimes", [([-3.0, -3.0, 1.0], 0), ([1.0, 1.00001, 1.00002], 3)]
)
def test_regimes_require_three_distinct_values(spark, x, regimes):
    rows = collect_records(fit_regimes(spark.createDataFrame(pa.table({"x": x}))))
    assert len(rows) == sum(row["pairs"] for row in rows) == regimes
    assert all(row["log_sd"] >= 0.05 for row in rows)


def test_operating_areas_converge_to_compact_clusters(spark, tables, tmp_path):
    means = run_sql(
        "SELECT avg(cos(radians(latitude)) * cos(radians(longitude))),"
        " avg(cos(radians(latitude)) * sin(radians(longitude))), avg(sin(radians(latitude)))"
        f" FROM ({plain_sql('clean_fixes')})"
        " WHERE gpsrecord_timestamp >= '2023-08-01' AND gpsrecord_timestamp < '2024-02-01'"
        " GROUP BY accessid ORDER BY accessid",
        tables,
    )
    points = np.column_stack(means.columns)
    rows = collect_records(
        operating_areas(spark, tables, target=str(tmp_path)), "accessid"
    )
    centroid_rows = collect_records(
        VersionedTable(spark, str(tmp_path)).read(), "area_id"
    )
    centroids = np.array([list(row.values())[1:] for row in centroid_rows])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(centroids) == 12
    assert [row["area_id"] for row in rows] == squared_distances.argmin(axis=1).tolist()
    assert [row["squared_distance"] for row in rows] == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )
    for area_id, centroid in enumerate(centroids):
        assert (
            math.dist(
                centroid,
                points[squared_distances.argmin(axis=1) == area_id].mean(axis=0),
            )
            <= 0.02
        )


def test_area_count_does_not_exceed_distinct_point_count(spark):
    fleet = (
        Fleet().ping(1, "2024-01-05").ping(2, "2024-01-05").ping(3, "2024-01-05", -90.0)
    )
    rows = collect_records(operating_areas(spark, fleet.sources(spark)), "accessid")
    assert [(row["area_id"], row["squared_distance"]) for row in rows] == [
        (1, 0),
        (1, 0),
        (0, 0),
    ]


def test_forecast_halves_baseline_error_without_lookahead(spark, tables):
    key = "gpsrecord_timestamp", "accessid"
    rows = collect_records(next_position_forecast(spark, tables), *key)
    moving_rows = [row for row in rows if 1 <= row["baseline_miles"] <= 300]
    error, baseline = (
        np.median([row[name] for row in moving_rows])
        for name in ("error_miles", "baseline_miles")
    )
    assert len(moving_rows) >= 100 and error <= baseline / 2
    assert all(
        -180 <= row["predicted_longitude"] < 180
        and abs(row["predicted_latitude"]) <= 90
        for row in rows
    )

    targets = run_sql(
        f"SELECT ended_at, accessid FROM ({plain_sql('track_legs')})"
        " WHERE gap_seconds BETWEEN 3600 AND 21600"
        " AND strftime(ended_at, '%Y-%m') = '2024-01' ORDER BY ALL",
        tables,
    )
    assert [[row[name] for name in key] for row in rows] == [
        list(row.values()) for row in targets.to_pylist()
    ]

    cutoff = moving_rows[len(moving_rows) // 2]["gpsrecord_timestamp"]
    mirrored_latitude = when(col(key[0]) >= cutoff, -col("latitude")).otherwise(
        col("latitude")
    )
    positions_df = spark.read.parquet(table_path(tables, "positions")).withColumn(
        "latitude", mirrored_latitude
    )
    mirrored_rows = collect_records(
        next_position_forecast(spark, {"positions": positions_df}), *key
    )
    before, after = (
        [row["predicted_latitude"] for row in run if row[key[0]] <= cutoff]
        for run in (rows, mirrored_rows)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_injected_outliers_rank_first_with_expected_reasons(either):
    rng, fleet = random.Random(9), Fleet()
    for group in range(1, 41):
        fleet.subscribe(2 * group, group).subscribe(2 * group + 1, group)
        for day in range(rng.randint(10, 20)):
            time = utc("2024-01-01") + timedelta(days=day)
            fleet.ping(2 * group, time)
            partner_time = time + timedelta(minutes=rng.randint(5, 50))
            fleet.ping(
                2 * group + 1,
                partner_time,
                100.0 if group == 7 else 10 + rng.uniform(0, 0.05),
            )
    for minute in range(600):
        fleet.ping(26, utc("2024-01-25") + timedelta(minutes=minute))
    fleet.rows["positions"] = [
        row for row in fleet.rows["positions"] if row["accessid"] != 41
    ]
    rows = collect_records(
        unusual_group_scores(either, fleet.sources(either)), "list_rank"
    )
    assert [row["list_rank"] for row in rows] == list(range(1, 41))
    assert {row["group_id"]: row["main_reason"] for row in rows[:3]} == {
        7: "log_miles",
        13: "log_imbalance",
        20: "silent_share",
    }
    assert rows[2]["score"] > 5 > rows[3]["score"]


def test_regime_fit_warns_when_not_converged(spark, small_tables, monkeypatch):
    monkeypatch.setattr("consort.models.regimes._MAX_STEPS", 2)
    with pytest.warns(RuntimeWarning, match="not converged"):
        distance_regimes(spark, small_tables)
