"""Test the analysis queries against hand-calculated results for one small fleet.

All positions lie on the equator, so distance is the longitude difference multiplied by ``D``.
"""

from __future__ import annotations

from datetime import date

import pytest

from consort.plans import (
    dashboard,
    encounters,
    feed,
    pairs,
    partners,
    report,
    subscriptions,
)
from consort.plans.steps.members import sort_members
from consort.plans.tracks import receiver_quality
from tests.fleets import MILES_PER_DEGREE as D
from tests.fleets import Fleet, collect_records, utc

DEC, JAN = date(2023, 12, 1), date(2024, 1, 1)
BOTH_MONTHS = ["2023-12-31", "2024-01-31"]
PAIR_COLUMNS = (
    "month period objectid_t1 objectid_t2 between_two_accessid_minutes distance_miles"
)


def jan(day_and_time: str):
    return utc(f"2024-01-{day_and_time}")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    fleet = Fleet()
    # Group 1 is co-located, then 2 and 1 degrees apart, then co-located again.
    # One ping arrives two weeks late.
    fleet.subscribe(1, 1, BOTH_MONTHS).subscribe(2, 1, ["2023-10-31", *BOTH_MONTHS])
    for day, minute, lon in [
        (2, 30, 10.0),
        (4, 10, 12.0),
        (6, 20, 11.0),
        (8, 40, 10.0),
    ]:
        fleet.ping(1, f"2024-01-0{day} 12:00").ping(
            2, f"2024-01-0{day} 12:{minute}", lon
        )
    fleet.ping(1, "2024-01-20 23:45").ping(2, "2024-01-21 00:15:59")
    fleet.ping(2, "2024-01-20 23:00", loaded="2024-02-03 23:00")
    # Group 2 has three SIMs in December and two in January, one of which has no pings.
    fleet.subscribe(3, 2, BOTH_MONTHS).subscribe(4, 2, BOTH_MONTHS[:1]).subscribe(
        5, 2, BOTH_MONTHS
    )
    fleet.ping(3, "2023-12-08 12:00").ping(4, "2023-12-08 12:30", 13.0)
    # Group 3 ends in December, and SIMs 8 and 9 are grouped only by scap_instance_id.
    fleet.subscribe(6, 3, BOTH_MONTHS[:1]).subscribe(7, 3, BOTH_MONTHS[:1])
    fleet.ping(6, "2023-12-01", 50.0).ping(7, "2023-12-01", 51.0).ping(
        7, "2024-01-15", 51.0
    )
    fleet.subscribe(8, None, scap_instance_id=70).subscribe(
        9, None, scap_instance_id=70
    )
    fleet.ping(8, "2024-01-25", 60.0).ping(9, "2024-01-25 01:00", 64.0)
    # Group 4 has a duplicated, malformed SIM ID, group 5 is split across products,
    # and group 6 has a third SIM.
    fleet.subscribe("SIM-010", 4, product_rows=2).ping(10, "2024-01-26", 70.0)
    fleet.subscribe(11, 5).subscribe(12, 5, product_name="B")
    fleet.subscribe("pending", 6).subscribe(14, 6, account_rows=0)
    fleet.subscribe(15, 6, product_name="B", installed_at=None)
    fleet.subscribe(16, 7, status="Suspended").ping(16, "2024-01-27", 80.0)
    fleet.subscribe(17, 8, subscription_plan_name="Other")
    return fleet.write(tmp_path_factory.mktemp("worked"))


# Each test case is (query, filter condition, selected columns, expected rows).
EXAMPLES = [
    (
        report.custom_pair_report,
        "true",
        f"group_id {PAIR_COLUMNS}",
        [(2, DEC, 2, 4, 3, 30, 3 * D)],
    ),
    (
        report.scap_pair_report,
        "true",
        f"scap_instance_id {PAIR_COLUMNS}",
        [(70, JAN, 3, 9, 8, 60, 4 * D)],
    ),
    (
        report.point_in_time_report,
        "true",
        f"group_id {PAIR_COLUMNS}",
        [
            (1, JAN, 1, 2, 1, 10, 2 * D),
            (1, JAN, 2, 2, 1, 45, 0.0),
            (3, DEC, 1, 7, 6, 0, D),
        ],
    ),
    (
        pairs.any_size_group_distances,
        "true",
        "group_id month objectid_t1 objectid_t2 pairs located_pairs min_miles max_miles",
        [(1, JAN, 2, 1, 5, 5, 0.0, 2 * D)],
    ),
    (
        pairs.period_distance_profile,
        "true",
        "period pairs far_pairs median_miles mean_miles max_miles reported_miles",
        [(1, 4, 2, D / 2, 3 * D / 4, 2 * D, 2 * D), (2, 1, 0, 0.0, 0.0, 0.0, 0.0)],
    ),
    (
        pairs.edge_crossing_pairs,
        "true",
        "group_id earlier_accessid earlier_time later_accessid edge_date gap_minutes",
        [(1, 1, jan("20 23:45"), 2, date(2024, 1, 21), 30)],
    ),
    (
        pairs.separation_episodes,
        "true",
        "group_id started_at last_far_at rejoined_at moments max_miles",
        [(1, jan("04 12:10"), jan("06 12:20"), jan("08 12:40"), 2, 2 * D)],
    ),
    (
        pairs.separation_map_grid,
        "true",
        "cell_degrees cell_west cell_south sightings far_sightings group_count",
        [(1, 10, 0, 8, 2, 1), (1, 11, 0, 1, 1, 1), (1, 12, 0, 1, 1, 1)]
        + [(5, 10, 0, 10, 4, 1), (30, 0, 0, 10, 4, 1)],
    ),
    (
        partners.member_period_travel,
        "period != 2",
        "accessid period fixes travelled_miles skipped_legs partner_miles",
        [(1, 1, 4, 0.0, 0, 4 * D), (2, 1, 4, 4 * D, 0, 0.0)]
        + [(2, 3, 1, 0.0, 0, None), (3, 1, 1, 0.0, 0, None)],
    ),
    (
        dashboard.account_separation_summary,
        "provisioning_account_id IN (2, 3, 4, 14)",
        "customer_name group_count located_groups far_groups far_share max_miles",
        [("Customer 2", 1, 1, 1, 1.0, 2 * D), ("Customer 3", 1, 0, 0, None, None)],
    ),
    (
        dashboard.report_coverage,
        "pings > 0 OR month = '2023-08-01' AND period = 1 AND group_id != 2",
        "group_id period pings members reporting_sims outcome",
        [
            (1, 1, 0, 2, 0, "no_pings"),
            (1, 1, 8, 2, 2, "paired"),
            (1, 2, 2, 2, 2, "paired"),
        ]
        + [(1, 3, 1, 2, 1, "one_sim"), (2, 1, 1, 2, 1, "one_sim")]
        + [(4, 1, 0, 1, 0, "too_few_members"), (6, 1, 0, 1, 0, "too_few_members")],
    ),
    (
        subscriptions.membership_funnel,
        "true",
        "month snapshot_rows active_rows plan_rows group_rows account_rows installed_rows",
        [(date(2023, 10, 1), 1, 1, 1, 0, 0, 0), (DEC, 7, 7, 7, 4, 4, 4)]
        + [(JAN, 14, 13, 12, 8, 7, 6)],
    ),
    (
        subscriptions.group_size_audit,
        "true",
        "group_id sim_rows distinct_sims qualifying_sets finding",
        [
            (4, 2, 1, 1, "single_sim"),
            (5, 2, 2, 0, "missed"),
            (6, 3, 3, 1, "extra_sims"),
        ],
    ),
    (
        subscriptions.sim_membership_spells,
        "primary_network_name = '2'",
        "valid_from valid_to month_count is_current",
        [
            (date(2023, 10, 1), date(2023, 10, 31), 1, False),
            (DEC, date(2024, 1, 31), 2, True),
        ],
    ),
    (
        feed.refresh_late_changes,
        "true",
        "group_id month period change_type old_minutes old_miles new_minutes new_miles",
        [(1, JAN, 2, "added", None, None, 45, 0.0)],
    ),
    (
        feed.arrival_delay_profile,
        "period = 2",
        "month pings by_first by_ninth median_delay p99_delay max_delay",
        [(JAN, 3, 2, 3, 3600, 14 * 86_400, 14 * 86_400)],
    ),
    (
        feed.sim_id_reconciliation,
        "group_id > 1",
        "primary_network_name repaired_name pings outcome",
        [("3", "3", 1, "matched"), ("5", "5", 0, "silent")]
        + [("SIM-010", "10", 1, "repairable"), ("pending", None, 0, "unreadable")],
    ),
    (
        feed.unsubscribed_usage,
        "true",
        "accessid month reason pings last_active_month",
        [(7, JAN, "not_listed", 1, DEC), (10, JAN, "unknown", 1, None)]
        + [(16, JAN, "not_active", 1, None)],
    ),
    (
        feed.member_silences,
        "primary_network_name IN ('1', '5')",
        "primary_network_name silent_from silent_hours ongoing",
        [
            ("1", utc("2023-08-01"), 154 * 24 + 12, False),
            ("1", jan("08 12:00"), 299, False),
        ]
        + [("1", jan("20 23:45"), 264, True), ("5", utc("2023-08-01"), 184 * 24, True)],
    ),
]


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_query_returns_expected_rows(spark, folder, example):
    query, condition, columns, expected = example

    def round_floats(row):
        return tuple(
            round(value, 3) if isinstance(value, float) else value for value in row
        )

    rows = collect_records(
        query(spark, folder).where(condition).select(columns.split())
    )
    assert sorted(round_floats(row.values()) for row in rows) == list(
        map(round_floats, expected)
    )


def test_sort_members_orders_by_group_then_name_lexicographically(spark):
    fleet = Fleet().subscribe(9, 10).subscribe(10, 10).subscribe(5, 2).subscribe(40, 2)
    members_df = sort_members(spark, fleet.sources(spark)).select(
        "group_id", "primary_network_name"
    )
    assert members_df.collect() == [(2, "40"), (2, "5"), (10, "10"), (10, "9")]


def test_top_separated_groups_returns_top_100(spark):
    fleet = Fleet()
    for group in range(1, 106):
        fleet.subscribe(group, group).subscribe(1000 + group, group)
        fleet.ping(group, "2024-01-05").ping(
            1000 + group, "2024-01-05", 13.0 + (group == 104)
        )
    fleet.ping(105, "2024-01-15").ping(1105, "2024-01-15", 12.0)
    fleet.ping(1, "2024-01-15").ping(1001, "2024-01-15")
    rows = collect_records(
        dashboard.top_separated_groups(spark, fleet.sources(spark)), "list_rank"
    )
    assert [row["group_id"] for row in rows] == [105, 104, *range(2, 100)]
    assert [row["list_rank"] for row in rows] == list(range(1, 101))


def test_sims_colocated_for_three_days_are_clustered_transitively(spark):
    fleet = Fleet()
    for sims, days in [((3, 2), "123"), ((2, 1), "456"), ((1, 4), "78")]:
        for day in days:
            fleet.ping(sims[0], f"2024-01-0{day}").ping(sims[1], f"2024-01-0{day}")
    clusters_df = encounters.co_travel_clusters(spark, fleet.sources(spark))
    rows = clusters_df.select(
        "accessid", "cluster_id", "cluster_size", "links"
    ).collect()
    assert sorted(rows) == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]


def test_string_ids_match_exactly_and_sort_lexicographically(either):
    fleet = (
        Fleet()
        .subscribe("SIM-99")
        .subscribe("SIM-100")
        .subscribe(7, 2)
        .subscribe("SIM-8", 2)
    )
    for sim in (99, 100, 7, 8):
        fleet.ping(sim, "2024-01-05")
    sources = fleet.sources(either)
    prefixed_df = sources["positions"].selectExpr(
        "'SIM-' || accessid AS accessid", "* EXCEPT (accessid)"
    )
    report_df = report.pair_report(either, sources | {"positions": prefixed_df})
    assert report_df.select("objectid_t1", "objectid_t2").collect() == [
        ("SIM-99", "SIM-100")
    ]


def test_receiver_quality_classifies_all_pings_per_receiver(either):
    fleet = Fleet().ping(None, "2024-01-01").ping(3, "2024-01-01", 181.0, 91.0)
    # SIM 1 has a 20-degree position spike, a duplicate ping, an invalid timestamp (GPS epoch),
    # and a (0, 0) position from a lost GPS lock.
    for hour, lon in [(0, 10.0), (1, 30.0), (2, 10.1), (2, 10.1)]:
        fleet.ping(1, f"2024-01-01 0{hour}:00", lon)
    fleet.ping(1, "1980-01-06").ping(1, "2024-01-02", 0.0, 0.0)
    # SIM 2 reports the same position on five days; only the first ping is valid.
    for day in range(1, 6):
        fleet.ping(2, f"2024-01-0{day}")
    columns = "accessid pings bad_time bad_coordinates repeated spike frozen sound sound_share"
    quality_df = receiver_quality(either, fleet.sources(either)).select(columns.split())
    assert sorted(quality_df.collect()) == [
        (1, 6, 1, 1, 1, 1, 0, 2, 2 / 6),
        (2, 5, 0, 0, 0, 0, 4, 1, 1 / 5),
        (3, 1, 0, 1, 0, 0, 0, 0, 0.0),
    ]
