"""One hand-computed case per report rule. All cases share a single run, each in its own group."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

import pytest

from consort.plans.report import group_members, pair_report
from tests.fleets import MILES_PER_DEGREE, Fleet, collect_records, utc

NOON = "2024-01-05 12:00"
HALF_PAST = "2024-01-05 12:30"
DEFAULT_PINGS = [(1, NOON, 0.0, 0.0), (2, HALF_PAST, 1.0, 0.0)]
DEFAULT_PAIR = [(2, 1, 30)]


@dataclass
class Case:
    """SIMs 1 and 2 form a valid group unless ``sims`` overrides their columns or adds others.

    ``pairs`` are the expected rows as (first SIM, second SIM, minutes).
    """

    pairs: list[tuple[int, int, int]]
    sims: dict[int, dict] = field(default_factory=dict)
    pings: list[tuple] = field(default_factory=lambda: DEFAULT_PINGS)
    columns: dict = field(default_factory=dict)


def pings_for_both_sims(*times: str) -> list[tuple]:
    return [(sim, time) for time in times for sim in (1, 2)]


def overrides_for_both_sims(**overrides) -> dict[int, dict]:
    return {1: overrides, 2: overrides}


CASES = {
    "all columns of a plain pair": Case(
        DEFAULT_PAIR,
        columns={
            "time_window_in_hour": 2,
            "distance_miles": pytest.approx(MILES_PER_DEGREE),
            "geopoint1": "POINT(1.000000 0.000000)",
            "geopoint2": "POINT(0.000000 0.000000)",
            "minus": utc("2024-01-05 11:30"),
            "plus": utc("2024-01-05 13:30"),
            "group_id_rank": 1,
            "month": date(2024, 1, 1),
            "period": 1,
        },
    ),
    "the smallest gap wins": Case(
        [(2, 1, 10)], pings=[*DEFAULT_PINGS, (2, "2024-01-05 12:10")]
    ),
    "equal gaps go to the earlier ping": Case(
        DEFAULT_PAIR,
        pings=[*DEFAULT_PINGS, (2, "2024-01-05 11:30")],
        columns={"noted_datetime_t1": utc("2024-01-05 11:30")},
    ),
    "numbers beat NaN and null": Case(
        DEFAULT_PAIR,
        pings=[
            (2, HALF_PAST, None),
            (2, HALF_PAST, float("nan")),
            (2, HALF_PAST, 7.0),
            (1, NOON),
        ],
        columns={"longitude_t1": 7.0},
    ),
    "repeated pings add nothing": Case(DEFAULT_PAIR, pings=DEFAULT_PINGS * 20),
    "no pair across a period edge": Case(
        [], pings=[(1, "2024-01-10 23:50"), (2, "2024-01-11 00:10")]
    ),
    "no pair across a month edge": Case(
        [], pings=[(1, "2023-12-31 23:50"), (2, "2024-01-01 00:10")]
    ),
    "a pair across midnight": Case(
        [(2, 1, 20)], pings=[(1, "2024-01-05 23:50"), (2, "2024-01-06 00:10")]
    ),
    "exactly the band": Case([(2, 1, 60)], pings=[(1, NOON), (2, "2024-01-05 13:00")]),
    "a microsecond beyond the band": Case(
        [], pings=[(1, NOON), (2, "2024-01-05 13:00:00.000001")]
    ),
    "minutes are cut": Case(
        [(2, 1, 0)], pings=[(1, "2024-01-05 12:00:50"), (2, "2024-01-05 12:01:10")]
    ),
    "the first reported instant": Case(
        [(2, 1, 0)], pings=pings_for_both_sims("2023-08-01")
    ),
    "outside the six months": Case(
        [], pings=pings_for_both_sims("2023-07-31 23:59:59.999999", "2024-02-01")
    ),
    "one row per period": Case(
        [(2, 1, 0)] * 3,
        pings=pings_for_both_sims(
            "2024-01-05", "2024-01-15", "2024-01-21", "2024-01-31"
        ),
    ),
    "distance is not limited": Case(
        DEFAULT_PAIR,
        pings=[DEFAULT_PINGS[0], (2, HALF_PAST, 180.0, 0.0)],
        columns={"distance_miles": pytest.approx(12436.791661)},
    ),
    "an invalid position still pairs": Case(
        DEFAULT_PAIR,
        pings=[DEFAULT_PINGS[0], (2, HALF_PAST, 181.0, 91.0)],
        columns={"distance_miles": None, "geopoint1": None, "latitude_t1": 91.0},
    ),
    "a repeated product row spoils the count": Case([], {2: {"product_rows": 2}}),
    "a row without a SIM is not counted": Case(
        DEFAULT_PAIR, {3: {"primary_network_name": None}}
    ),
    "an empty SIM is counted": Case([], {3: {"primary_network_name": ""}}),
    "three SIMs do not qualify": Case([], {3: {}}),
    "a third SIM on another product joins in": Case(
        [(3, 2, 50)],
        {3: {"product_name": "Terminal B"}},
        [*DEFAULT_PINGS, (3, "2024-01-05 13:20")],
    ),
    "two qualifying plans pair with each other": Case(
        [(4, 2, 10)],
        {3: {"subscription_plan_id": 2}, 4: {"subscription_plan_id": 2}},
        [*DEFAULT_PINGS, (4, "2024-01-05 12:40")],
    ),
    "a scap id alone is not enough": Case(
        [], overrides_for_both_sims(group_id=None, scap_instance_id=7)
    ),
    "a plan needs an id": Case([], overrides_for_both_sims(subscription_plan_id=None)),
    "the token may stand inside a word": Case(
        DEFAULT_PAIR, overrides_for_both_sims(subscription_plan_name="Surfboard")
    ),
    "other plans do not count": Case(
        [], overrides_for_both_sims(subscription_plan_name="F B")
    ),
    "an unknown account": Case([], {2: {"account_rows": 0}}),
    "accounts are checked after counting": Case([], {3: {"account_rows": 0}}),
    "a repeated account": Case(DEFAULT_PAIR, {2: {"account_rows": 3}}),
    "not installed": Case([], {2: {"installed_at": None}}),
    "installed without a place": Case(DEFAULT_PAIR, {2: {"installed_at": ""}}),
    "status is compared exactly": Case([], {2: {"status": "active"}}),
    "outside the closing base": Case([], {2: {"is_closing_base": 2}}),
    "only last month's snapshot counts": Case(
        [], {2: {"snapshots": ["2023-12-31", "2024-02-01"]}}
    ),
}


@pytest.fixture(scope="module")
def fleet() -> Fleet:
    fleet = Fleet()
    for group, case in enumerate(CASES.values(), start=1):
        for sim, overrides in ({1: {}, 2: {}} | case.sims).items():
            fleet.subscribe(group * 10 + sim, **{"group_id": group, **overrides})
        for sim, *ping in case.pings:
            fleet.ping(group * 10 + sim, *ping)
    return fleet


@pytest.fixture(scope="module")
def report(either, fleet) -> list[dict]:
    return collect_records(
        pair_report(either, fleet.sources(either)), "noted_datetime_t1"
    )


@pytest.mark.parametrize(
    "group, case", list(enumerate(CASES.values(), start=1)), ids=list(CASES)
)
def test_report_rule(report, group, case):
    rows = [row for row in report if row["objectid_t1"] // 10 == group]
    actual_pairs = [
        (
            row["objectid_t1"] % 10,
            row["objectid_t2"] % 10,
            row["between_two_accessid_minutes"],
        )
        for row in rows
    ]
    assert actual_pairs == case.pairs
    assert {name: rows[0][name] for name in case.columns} == case.columns


def test_ids_join_as_strings_but_rank_numerically(spark):
    fleet = Fleet().subscribe(99).subscribe(100).subscribe("0201", 2).subscribe(202, 2)
    for sim in (99, 100, 201, 202):
        fleet.ping(sim, NOON)
    (row,) = collect_records(pair_report(spark, fleet.sources(spark)))
    assert (row["objectid_t1"], row["objectid_t2"]) == (100, 99)


def test_members_are_sorted_by_group(spark, fleet):
    group_ids = [
        row.group_id for row in group_members(spark, fleet.sources(spark)).collect()
    ]
    assert len(set(group_ids)) > 10 and group_ids == sorted(group_ids)
