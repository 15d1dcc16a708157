"""Test that physical plans stay scalable: pushdown, shuffles, broadcasts and skew handling."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from consort.functions.times import MINUTE, add_micros
from consort.operators import skew
from consort.operators.encounters import find_close_fixes
from consort.operators.lookups import BROADCAST_BYTES_SETTING, Lookup
from consort.operators.nearby import within_reach
from consort.operators.pairing import PING_COLUMNS, find_bursting_sims
from consort.operators.routes import nearest_squares
from consort.operators.skew import SLICE_ROWS_SETTING
from consort.plans import edition, report, tracks
from consort.plans.edition import Edition
from consort.plans.steps.dates import join_semi
from consort.plans.steps.members import filter_scalar_subquery
from consort.plans.steps.pairs import union_periods
from tests.fleets import Fleet, utc
from tests.sessions import get_physical_plan, create_session

NO_BROADCASTS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, flags=re.MULTILINE))


def make_skewed_pings(spark, num_pings):
    """Generate one ping for SIM 2, followed by one ping per microsecond for SIM 1."""
    sim = when(col("id") == 0, 2).otherwise(1).cast("long")
    time = add_micros(lit(utc("2024-01-05")), col("id"))
    ids_df = spark.range(0, num_pings, numPartitions=8)
    return ids_df.select(sim, time, lit(1.0), lit(1.0)).toDF(*PING_COLUMNS)


def make_skewed_sources(spark, num_pings):
    return Fleet().subscribe(1).subscribe(2).sources(spark) | {
        "positions": make_skewed_pings(spark, num_pings)
    }


def test_report_prunes_columns_and_shuffles_pings_once(spark, small_tables):
    plan = get_physical_plan(report.pair_report(spark, small_tables))
    assert (
        count_operators("Scan parquet", plan) == count_operators("Exchange", plan) == 1
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(gpsrecord_timestamp.*LessThan\(gpsrecord_timestamp",
        plan,
    )
    assert "loaded_at" not in plan


def test_snapshot_filters_are_pushed_down(spark, small_tables):
    plan = get_physical_plan(report.active_snapshot(spark, small_tables))
    assert (
        "EqualTo(status,Active)" in plan
        and "GreaterThanOrEqual(view_month,2024-01-01)" in plan
    )


@pytest.mark.parametrize(
    "query", [tracks.track_legs, tracks.suspect_fixes, tracks.track_stops]
)
def test_cleaning_and_all_track_windows_share_one_shuffle_and_sort(
    spark, small_tables, query
):
    plan = get_physical_plan(query(spark, small_tables))
    assert count_operators("Exchange", plan) == count_operators("Sort", plan) == 1


@pytest.mark.parametrize("rows, broadcast", [(100, True), (101, False)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, broadcast):
    session = create_session(spark, NO_BROADCASTS | {BROADCAST_BYTES_SETTING: "1600"})
    joined_df = Lookup(session.range(rows).toDF("accessid")).join_to(
        make_skewed_pings(session, 1000)
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is broadcast


def test_lookup_measures_strings_in_bytes(spark):
    session = create_session(spark, {BROADCAST_BYTES_SETTING: "100"})
    lookups = [
        Lookup(session.range(1).select(lit("é" * size).alias("text")))
        for size in (42, 43)
    ]
    assert [lookup.is_small for lookup in lookups] == [True, False]


def test_lookup_rejects_columns_of_unknown_width(spark):
    with pytest.raises(TypeError, match="fixed width"):
        Lookup(spark.range(1).select(array("id")))


def test_skewed_sim_is_salted_when_members_cannot_be_broadcast(spark):
    settings = {SLICE_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    session = create_session(spark, NO_BROADCASTS | settings)
    tagged_df = report.tag_positions(session, make_skewed_sources(session, 80_000))
    partition_sizes = [
        row["count"]
        for row in tagged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000


def test_ping_burst_is_paired_across_partitions_without_aqe(spark):
    settings = {SLICE_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    session = create_session(spark, NO_BROADCASTS | settings)
    pairs_df = report.pair_metrics(session, make_skewed_sources(session, 80_001))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000


def test_sim_salt_count_depends_on_largest_time_bin(spark):
    session = create_session(spark, {SLICE_ROWS_SETTING: "200"})
    every_minute = add_micros(lit(utc("2024-01-10")), col("id") * MINUTE)
    steady_df = session.range(20_000).select(lit(1), every_minute, lit(1.0), lit(1.0))
    assert find_bursting_sims(steady_df.toDF(*PING_COLUMNS), band_minutes=60) is None

    pings_df = make_skewed_pings(session, 701).union(steady_df)
    salt_counts_df = pings_df.select(
        "accessid", find_bursting_sims(pings_df, band_minutes=60).salts
    ).distinct()
    assert sorted(salt_counts_df.collect()) == [(1, 4), (2, 1)]


@pytest.mark.parametrize("query", [report.pair_report, union_periods])
def test_hot_key_detection_scans_pings_once(spark, small_tables, monkeypatch, query):
    original_draw, ping_scans = skew.draw, []

    def spy_draw(df, share):
        ping_scans.append(any("/positions.parquet" in path for path in df.inputFiles()))
        return original_draw(df, share)

    for module in (skew, edition):
        monkeypatch.setattr(module, "draw", spy_draw)
    query(create_session(spark, NO_BROADCASTS), small_tables)
    assert sum(ping_scans) == 1


def test_band_join_splits_skewed_time_bin(spark):
    small_partition_settings = {
        SLICE_ROWS_SETTING: "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    }
    session = create_session(spark, NO_BROADCASTS | small_partition_settings)
    pairs_df = report.pair_metrics(session, make_skewed_sources(session, 200_001))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000


def test_report_with_hot_keys_pushes_down_filters_and_avoids_shuffle_joins(
    spark, small_tables
):
    session = create_session(spark, {SLICE_ROWS_SETTING: "20"})
    plan = get_physical_plan(report.pair_report(session, small_tables))
    pushed_filters = re.findall(r"PushedFilters.*LessThan\(gpsrecord_timestamp", plan)
    assert count_operators("Scan parquet", plan) == len(pushed_filters) <= 4
    assert not re.search("SortMergeJoin|ShuffledHashJoin|SinglePartition", plan)


@pytest.mark.parametrize(
    "query, bounds",
    [
        (join_semi, ["gpsrecord_timestamp,2023-08-01"]),
        (filter_scalar_subquery, ["view_month,2024-01-01"]),
        (
            union_periods,
            [f"gpsrecord_timestamp,2023-08-{day}" for day in ("01", "11", "21")],
        ),
    ],
)
def test_steps_push_down_time_range_filters(spark, small_tables, query, bounds):
    pushed_filters = "".join(
        re.findall("PushedFilters.*", get_physical_plan(query(spark, small_tables)))
    )
    assert all(f"GreaterThanOrEqual({bound}" in pushed_filters for bound in bounds)


def test_history_scan_is_limited_to_time_band_around_new_pings(spark, tmp_path):
    fleet = Fleet().subscribe(1).subscribe(2).ping(2, "2024-01-05 12:00")
    for time in ("04 12:00", "05 09:00", "05 11:00", "05 13:00", "05 15:00"):
        fleet.ping(1, f"2024-01-{time}")
    tagged_df = Edition(spark, fleet.write(tmp_path)).tagged
    nearby_df = within_reach(
        tagged_df, tagged_df.where("accessid = 2"), band_minutes=60
    )
    assert nearby_df.count() == 3
    assert re.search(
        r"PushedFilters.*Equal\(gpsrecord_timestamp,2024-01-05",
        get_physical_plan(nearby_df),
    )


def test_skewed_cell_is_salted_without_aqe(spark):
    session = create_session(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    )
    time = add_micros(lit(utc("2024-01-05")), col("id"))
    skewed_df = session.range(1200).select(col("id") % 400, time, lit(1.0), lit(1.0))
    matches_df = find_close_fixes(skewed_df.toDF(*PING_COLUMNS), miles=0.5, minutes=60)
    partition_sizes = [
        row["count"]
        for row in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1200 * 1197 // 2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )
    assert re.search(
        r"hashpartitioning\(cell#\w+, salt#", get_physical_plan(matches_df)
    )


@pytest.mark.parametrize("shape", ["moored apart", "moored together", "under way"])
def test_nearest_point_search_scales_near_linearly(shape):
    def count_comparisons(size):
        points, targets = np.random.default_rng(size).normal(0, 1e-5, (2, size, 3)) * [
            1,
            1,
            0,
        ]
        course = (
            np.linspace(0, 0.1, size)[:, None] * [1, 0.7, 0.2] * (shape == "under way")
        )
        points = points + course
        targets = targets + course + 0.3 * (shape == "moored apart")
        squared_distances, count = nearest_squares(points, targets)
        assert squared_distances[:99] == pytest.approx(
            np.square(points[:99, None] - targets).sum(axis=2).min(axis=1),
            rel=1e-12,
            abs=0,
        )
        return count

    assert count_comparisons(16_000) < min(8 * count_comparisons(4_000), 100 * 16_000)
