"""Test approximate aggregations and sampling against exact results from reference SQL."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from consort.plain_sql import plain_sql
from consort.plans.dashboard import review_sample
from consort.plans.estimates import (
    approx_chatty_sims,
    approx_distance_quantiles,
    approx_reporting_sims,
)
from consort.sources.tables import VersionedTable
from tests.comparison import run_sql
from tests.fleets import Fleet, collect_records, utc


def test_approx_sim_counts_per_area_are_accurate_with_small_sketches(spark, tmp_path):
    def make_pings(start_sim, end_sim, day, longitude, latitude):
        values = [lit(utc(day)), lit(longitude), lit(latitude), lit(utc("2024-02-09"))]
        return spark.range(start_sim, end_sim).select("id", *values)

    pings_df = (
        Fleet()
        .ping(None, "2023-08-05")
        .ping(1, "2023-08-06", None)
        .sources(spark)["positions"]
    )
    pings_df = pings_df.union(make_pings(0, 60_000, "2023-08-05", 180.0, 90.0))
    pings_df = pings_df.union(make_pings(40_000, 90_000, "2023-10-05", -175.0, 85.0))
    rows = collect_records(
        approx_reporting_sims(spark, {"positions": pings_df}, target=str(tmp_path)),
        "month",
    )
    assert [list(row.values())[1:] for row in rows] == [
        [
            -180,
            80,
            60_000,
            pytest.approx(60_000, rel=0.05),
            pytest.approx(60_000, rel=0.05),
        ],
        [
            -180,
            80,
            50_000,
            pytest.approx(50_000, rel=0.05),
            pytest.approx(90_000, rel=0.05),
        ],
    ]
    assert all(
        len(row.sims) < 10_000
        for row in VersionedTable(spark, str(tmp_path)).read().collect()
    )


def test_approx_distance_quantiles_are_within_one_percent_rank_error(spark, tables):
    distances_by_month = defaultdict(list)
    for pair in run_sql(plain_sql("distinct_pairs"), tables).drop_null().to_pylist():
        distances_by_month[pair["month"]].append(pair["distance_miles"])
    rows = collect_records(approx_distance_quantiles(spark, tables))
    assert Counter(row["month"] for row in rows) == dict.fromkeys(distances_by_month, 6)
    for row in rows:
        exact = np.array(distances_by_month[row["month"]])
        estimate = row["distance_miles"]
        assert row["pairs"] == exact.size
        assert 100 * np.mean(exact < estimate - 1e-9) <= row["percentile_rank"] + 1
        assert 100 * np.mean(exact <= estimate + 1e-9) >= row["percentile_rank"] - 1


def test_approx_chatty_sims_has_no_false_negatives(spark, messy_tables):
    pings = run_sql(plain_sql("positions_by_period"), messy_tables).select(
        ["month", "accessid"]
    )
    counts = Counter(tuple(row.values()) for row in pings.drop_null().to_pylist())
    totals = Counter(month for month, _ in counts.elements())
    estimates = {
        (row.month, row.accessid): row
        for row in approx_chatty_sims(spark, messy_tables).collect()
    }
    assert set(estimates) >= {
        key for key, count in counts.items() if count >= totals[key[0]] / 100
    }
    for key, row in estimates.items():
        assert row.month_pings == totals[row.month] <= counts[key] * 200
        assert abs(row.estimated_pings - counts[key]) <= row.month_pings / 200


def test_review_sample_is_stratified_deterministic_and_uniform(spark):
    fleet = Fleet()
    for group in range(1, 211):
        longitude = 10.0 if group <= 200 else 20.0 if group <= 207 else None
        fleet.subscribe(2 * group, group).subscribe(2 * group + 1, group)
        fleet.ping(2 * group, "2024-01-05").ping(2 * group + 1, "2024-01-05", longitude)

    def draw_sample(seed):
        fleet.rows["positions"].reverse()
        return collect_records(
            review_sample(spark, fleet.sources(spark), seed=seed), "group_id"
        )

    sample = draw_sample(seed=1)
    assert Counter(
        (row["band"], row["stratum_rows"], row["weight"]) for row in sample
    ) == {
        ("together", 200, 10.0): 20,
        ("far", 7, 1.0): 7,
        ("unknown", 3, 1.0): 3,
    }
    assert 60 < np.mean([row["group_id"] for row in sample[:20]]) < 140
    assert draw_sample(seed=1) == sample != draw_sample(seed=2)
