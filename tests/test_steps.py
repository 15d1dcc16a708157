"""Test individual report steps on one synthetic fleet against hand-computed rows."""

from __future__ import annotations

import pytest

from consort.plans.steps.dates import month_array
from consort.plans.steps.measures import elapsed_units
from consort.plans.steps.members import join_self_theta
from consort.plans.steps.pairs import join_interval, rank_pairs, reuse_relation
from tests.fleets import Fleet, collect_records

PING_PAIR_COLUMNS = "objectid_t1 noted_datetime_t1 objectid_t2 noted_datetime_t2"
WORKED_EXAMPLES = {
    # Group 2 has two plans with two SIMs each. SIM 7's only partner is not installed.
    join_self_theta: (
        "accessid partner_accessid",
        [(1, 2), (2, 1), (3, 6), (4, 6), (5, 6), (6, 5)],
    ),
    # A duplicate ping counts twice, and a partner with no pings in a period gets a count of 0.
    reuse_relation: (
        "accessid period pings partner_pings",
        [
            (1, 1, 4, 1),
            (2, 1, 1, 4),
            (2, 2, 1, 0),
            (3, 3, 1, 2),
            (4, 3, 1, 2),
            (6, 3, 1, 2),
        ],
    ),
    # A gap of exactly one hour matches, one second more does not. Pairs can span periods.
    join_interval: (
        PING_PAIR_COLUMNS,
        [
            (2, "05 12:00:00", 1, "05 11:29:30"),
            (2, "05 12:00:00", 1, "05 13:00:00"),
            (2, "11 00:10:00", 1, "10 23:50:00"),
            (4, "25 09:00:01", 3, "25 09:00:00"),
            (6, "25 08:00:00", 3, "25 09:00:00"),
        ],
    ),
    # Pairs are ranked by highest SIM ID first, then by smallest time gap.
    rank_pairs: (
        f"{PING_PAIR_COLUMNS} group_id_rank",
        [
            (2, "05 12:00:00", 1, "05 11:29:30", 1),
            (2, "05 12:00:00", 1, "05 13:00:00", 2),
            (4, "25 09:00:01", 3, "25 09:00:00", 2),
            (6, "25 08:00:00", 3, "25 09:00:00", 1),
        ],
    ),
    elapsed_units: (
        "group_id elapsed_hours elapsed_minutes",
        [(1, 0, 30), (2, -1, -60)],
    ),
    month_array: (
        "instance_id months missing_months",
        [
            (1, "2023-10-01,2023-11-01,2023-12-01,2024-01-01", "2023-11-01,2023-12-01"),
            *[(instance_id, "2024-01-01", "") for instance_id in range(2, 9)],
        ],
    ),
}


@pytest.fixture(scope="module")
def sources(spark):
    fleet = (
        Fleet()
        .subscribe(1, 1, ["2023-10-15", "2023-10-31", "2024-01-31"])
        .subscribe(2, 1)
    )
    for sim in (3, 4, 5, 6):
        fleet.subscribe(sim, 2, subscription_plan_id=sim % 2)
    fleet.subscribe(7, 3).subscribe(8, 3, installed_at=None)
    for time in ("05 11:29:30", "05 11:29:30", "05 13:00", "10 23:50"):
        fleet.ping(1, f"2024-01-{time}")
    fleet.ping(2, "2024-01-05 12:00").ping(2, "2024-01-11 00:10").ping(8, "2024-01-05")
    fleet.ping(3, "2024-01-25 09:00").ping(4, "2024-01-25 09:00:01").ping(
        6, "2024-01-25 08:00"
    )
    return fleet.sources(spark)


@pytest.mark.parametrize("step", WORKED_EXAMPLES, ids=lambda step: step.__name__)
def test_step_returns_expected_rows(spark, sources, step):
    columns, expected = WORKED_EXAMPLES[step]
    actual = [
        tuple(
            f"{row[name]:%d %T}" if "time" in name else row[name]
            for name in columns.split()
        )
        for row in collect_records(step(spark, sources))
    ]
    assert sorted(actual) == expected
