"""Tests that verify the analyses against hand-computed results, independently of the reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from consort.plans import dashboard, encounters, feed, pairs, partners, subscriptions
from consort.plans.report import pair_report, period_calendar
from consort.plans.validation import validate_sources
from tests.fleets import MILES_PER_DEGREE, Fleet, collect_records, utc


def make_two_sim_fleet() -> Fleet:
    return Fleet().subscribe(1).subscribe(2)


def run(query, spark, fleet, *columns):
    rows = collect_records(
        query(spark, fleet.sources(spark)).select(*columns), columns[0]
    )
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize(
    "query, rows",
    [
        (pair_report, 0),
        (dashboard.separation_cube, 0),
        (period_calendar, 6),
        (pairs.tolerance_sweep, 6),
        (validate_sources, 13),
        (dashboard.distance_band_trend, 72),
    ],
)
def test_empty_sources_return_only_fixed_rows(spark, query, rows):
    assert query(spark, Fleet().sources(spark)).count() == rows


def test_groups_are_linked_by_numeric_and_scap_ids_but_not_placeholders(spark):
    fleet = Fleet().subscribe(7, 1).subscribe(7, 2, scap_instance_id=8).subscribe(8, 4)
    fleet.subscribe(None, 3, scap_instance_id=8)
    for group_id, sim in ((5, "pending"), (6, "pending"), (7, "pending"), (8, "9")):
        fleet.subscribe(sim, group_id, instance_id=100 + (group_id + 1) // 2)
    actual = run(
        subscriptions.linked_group_components, spark, fleet, "group_id", "family_id"
    )
    assert [family_id for _, family_id in actual] == [1, 1, 1, 4, 5, 6, 7, 7]


def test_month_without_snapshot_counts_all_groups_as_lost(spark):
    months = ["2023-10-31", "2023-11-30", "2024-01-31"]
    fleet = Fleet().subscribe(1, snapshots=months).subscribe(2, snapshots=months)
    movement_columns = ["new_groups", "kept_groups", "lost_groups", "returned_groups"]
    actual = run(
        subscriptions.group_base_movement, spark, fleet, "month", *movement_columns
    )
    assert [row[1:] for row in actual] == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
    ]


def test_online_time_splits_at_month_boundaries_and_ignores_same_sim_overlap(spark):
    fleet = make_two_sim_fleet().ping(1, "2023-12-31 23:10").ping(1, "2023-12-31 23:30")
    fleet.ping(2, "2024-01-01 00:20").ping(1, "2024-01-01 01:20").ping(
        2, "2024-01-31 23:55"
    )
    columns = "month", "online_seconds", "shared_seconds", "peak_sims"
    assert run(feed.simultaneous_use, spark, fleet, *columns) == [
        (date(2023, 12, 1), 50 * 60, 0, 1),
        (date(2024, 1, 1), 145 * 60, 10 * 60, 2),
    ]


def test_streak_spans_months_and_ends_at_period_without_distance(spark):
    fleet = make_two_sim_fleet()
    days = [
        "2023-11-25",
        "2023-12-05",
        "2023-12-15",
        "2023-12-25",
        "2024-01-15",
        "2024-01-25",
    ]
    for day in days:
        fleet.ping(1, day).ping(2, day, None if day == "2023-12-15" else 20.0)
    assert run(
        dashboard.separation_streaks, spark, fleet, "start_date", "end_date", "ongoing"
    ) == [
        (date(2023, 11, 21), date(2023, 12, 10), False),
        (date(2024, 1, 11), date(2024, 1, 31), True),
    ]


def test_nearest_partner_breaks_ties_by_earlier_fix_then_higher_accessid(either):
    fleet = make_two_sim_fleet().subscribe(3, product_name="Terminal B")
    for sim, day in [(2, 1), (3, 1), *[(1, day) for day in range(2, 10)], (2, 9)]:
        fleet.ping(sim, f"2024-01-0{day}")
    columns = "gpsrecord_timestamp", "accessid", "partner_accessid", "gap_seconds"
    actual = run(partners.nearest_partner_fix, either, fleet, *columns)
    assert [
        (partner_sim, gap / 86400) for _, sim, partner_sim, gap in actual if sim == 1
    ] == [
        *[(3, -days) for days in (1, 2, 3, 4)],
        *[(2, days) for days in (3, 2, 1, 0)],
    ]


def test_partner_position_is_interpolated_between_fixes_at_most_six_hours_apart(spark):
    fleet = (
        make_two_sim_fleet()
        .ping(2, "2024-01-10 21:00", 179.0)
        .ping(2, "2024-01-11 03:00", -177.0)
    )
    fleet.ping(2, "2024-01-11 09:00:01", -170.0)
    for hour in ("00", "03", "04"):
        fleet.ping(1, f"2024-01-11 {hour}:00", -179.0)
    columns = "gpsrecord_timestamp", "accessid", "span_seconds", "distance_miles"
    actual = run(partners.interpolated_separation, spark, fleet, *columns)
    assert [row for row in actual if row[1] == 1] == [
        (utc("2024-01-11 00:00"), 1, 6 * 3600, 0),
        (utc("2024-01-11 03:00"), 1, 0, pytest.approx(2 * MILES_PER_DEGREE)),
    ]


def test_usual_companion_allows_non_partners_but_prefers_partners_on_ties(spark):
    fleet = make_two_sim_fleet().subscribe(3, 2).subscribe(4, 2).ping(3, "2024-01-20")
    for day, sims in enumerate([(1, 2, 9), (1, 9)], start=1):
        for sim in sims:
            fleet.ping(sim, f"2024-01-0{day}")
    columns = (
        "accessid",
        "companion_accessid",
        "companion_days",
        "is_partner",
        "partner_days",
    )
    assert run(encounters.usual_companion, spark, fleet, *columns) == [
        (1, 9, 2, False, 1),
        (2, 1, 1, True, 1),
        (3, None, 0, None, 0),
    ]
