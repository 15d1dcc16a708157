"""Encounter detection shuffles once on unskewed data and loses no matches next to skewed areas."""

from __future__ import annotations

import random
import re
from datetime import timedelta

from pyspark.sql.functions import col, floor, lit, spark_partition_id

from consort.functions.times import HOUR, add_micros
from consort.operators.encounters import find_close_fixes
from consort.operators.pairing import PING_COLUMNS
from consort.operators.skew import SLICE_ROWS_SETTING
from consort.plans import encounters
from tests.comparison import assert_matches_sql
from tests.fleets import Fleet, collect_records, utc
from tests.sessions import get_physical_plan, create_session


def make_single_vessel_fleet():
    """Build a fleet of two SIMs that report the same position around noon on three days."""
    fleet = Fleet().subscribe(1).subscribe(2)
    for day in (5, 6, 7):
        fleet.ping(1, f"2024-01-0{day} 12:00").ping(2, f"2024-01-0{day} 12:30")
    return fleet


def count_spatial_shuffles(plan):
    return len(re.findall(r"Arguments: hashpartitioning\((?:area|cell)#", plan))


def test_co_travel_clusters_shuffle_fixes_once_without_skew(spark, monkeypatch):
    plans = []
    original_checkpointed = encounters.checkpointed
    monkeypatch.setattr(
        encounters,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpointed(df),
    )
    clusters_df = encounters.co_travel_clusters(
        spark, make_single_vessel_fleet().sources(spark)
    )
    assert [row["cluster_id"] for row in collect_records(clusters_df, "accessid")] == [
        1,
        1,
    ]
    assert [count_spatial_shuffles(plan) for plan in plans] == [
        1
    ] and "Join" not in plans[0]


def test_close_encounters_avoid_joins_without_skew(spark):
    result_df = encounters.close_encounters(
        spark, make_single_vessel_fleet().sources(spark)
    )
    assert count_spatial_shuffles(
        get_physical_plan(result_df)
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert [row["match_count"] for row in result_df.collect()] == [1, 1, 1]


def test_matches_across_skewed_and_unskewed_areas_are_counted_once(either, tmp_path):
    rng, fleet = random.Random(2), Fleet()
    # The equator, prime meridian and midnight are area boundaries. Skew the pings to one side.
    for count, lower_bound in ((500, 0), (150, -1)):
        for _ in range(count):
            time = utc("2024-01-05") + timedelta(
                minutes=rng.randint(90 * lower_bound, 90)
            )
            position = [0.01 * rng.uniform(lower_bound, 1) for _ in range(2)]
            fleet.ping(rng.randint(1, 12), time, *position)
    source_dir = fleet.write(tmp_path)
    result_df = encounters.close_encounters(either, source_dir)
    assert "collect_list" in get_physical_plan(
        result_df
    ) and "cell#" in get_physical_plan(result_df)
    assert_matches_sql(result_df, "close_encounters", source_dir)


def test_usual_companion_shuffles_fixes_once_without_skew(spark):
    result_df = encounters.usual_companion(
        spark, make_single_vessel_fleet().sources(spark)
    )
    assert count_spatial_shuffles(
        get_physical_plan(result_df)
    ) == 1 and "cell#" not in get_physical_plan(result_df)
    rows = collect_records(result_df, "accessid")
    assert [(row["companion_accessid"], row["companion_days"]) for row in rows] == [
        (2, 3),
        (1, 3),
    ]


def test_dense_traffic_shuffles_fixes_once_without_skew(spark, tmp_path):
    rng, fleet = random.Random(3), Fleet()
    # Spread pings evenly across the area boundaries at the equator, prime meridian and midnight.
    for _ in range(3000):
        time = utc("2024-01-05") + timedelta(minutes=rng.randint(-240, 239))
        fleet.ping(
            rng.randint(1, 400), time, rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2)
        )
    source_dir = fleet.write(tmp_path)
    result_df = encounters.close_encounters(spark, source_dir)
    assert count_spatial_shuffles(
        get_physical_plan(result_df)
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert result_df.count() > 500
    assert_matches_sql(result_df, "close_encounters", source_dir)


def test_partition_count_scales_with_fix_count(spark):
    session = create_session(spark, {SLICE_ROWS_SETTING: "100"})

    def count_partitions(hours):
        time = add_micros(lit(utc("2023-08-01")), floor(col("id") / 2) * HOUR)
        stationary_df = session.range(2 * hours).select(
            col("id") % 2, time, lit(1.0), lit(1.0)
        )
        matches_df = find_close_fixes(
            stationary_df.toDF(*PING_COLUMNS), miles=0.5, minutes=60
        )
        partition_sizes = [
            row["count"]
            for row in matches_df.groupBy(spark_partition_id()).count().collect()
        ]
        # The two SIMs match every hour, and each fix also matches the other SIM's next fix.
        assert sum(partition_sizes) == hours + 2 * (hours - 1)
        return len(partition_sizes)

    assert (count_partitions(1500), count_partitions(6000)) == (3, 12)


def test_usual_companion_avoids_shuffle_join_for_member_lookup(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fleet = Fleet().subscribe(1).subscribe(2).ping(2, "2024-01-09 12:00")
    fleet.ping(1, "2024-01-05 12:00").ping(3, "2024-01-05 12:30")
    result_df = encounters.usual_companion(session, fleet.sources(session))
    assert not re.search("SortMergeJoin|ShuffledHashJoin", get_physical_plan(result_df))
    columns = [
        "accessid",
        "companion_accessid",
        "companion_days",
        "is_partner",
        "partner_days",
    ]
    rows = [
        tuple(row[name] for name in columns)
        for row in collect_records(result_df, "accessid")
    ]
    assert rows == [(1, 3, 1, False, 0), (2, None, 0, None, 0)]
