"""Tests for auditing a stored report. Its rows are synthetic, and most are deliberately invalid."""

from __future__ import annotations

import math

import pytest

from consort.jobs.audit import audit_report, findings
from consort.plans.edition import Edition
from consort.plans.report import pair_report
from consort.sources.schemas import SchemaError
from consort.sources.tables import VersionedTable
from tests.fleets import MILES_PER_DEGREE, Fleet, utc

STORED_REPORT_SCHEMA = """group_id_t1 int, objectid_t1 string, noted_datetime_t1 timestamp, longitude_t1 double,
    latitude_t1 double, objectid_t2 string, noted_datetime_t2 timestamp, longitude_t2 double,
    latitude_t2 double, between_two_accessid_minutes long, distance_miles double"""

# Pings generated for every group, as (SIM index within the group, time, longitude).
HIGH = (2, "12:00", 10.0)
LOW = (1, "12:10", 11.0)
LATER = (1, "13:00", 10.0)
UNPLACED = (1, "12:20", math.nan)
UNKNOWN = (2, "12:30", None)
TOO_LATE = (1, "13:00:01", 10.0)
CASES = [
    ("valid", [(HIGH, LOW, 10, MILES_PER_DEGREE + 0.0009)]),
    ("valid", [(HIGH, LATER, 60, 0.0)]),
    ("valid", [(UNKNOWN, UNPLACED, 10, None)]),
    ("missing", []),
    ("repeated", [(HIGH, LATER, 60, 0.0)] * 2),
    ("no_such_pair", [(HIGH, TOO_LATE, 60, 0.0)]),
    ("no_such_pair", [(HIGH, UNKNOWN, 30, None)]),
    ("no_such_pair", [(HIGH, (1, "12:10", 10.0), 10, 0.0)]),
    ("not_highest", [(LATER, HIGH, 60, 0.0)]),
    ("wrong_measure", [(HIGH, LOW, 10, MILES_PER_DEGREE + 0.002)]),
    ("wrong_measure", [(HIGH, LATER, None, 0.0)]),
    ("wrong_measure", [(HIGH, LATER, 60, math.nan)]),
    ("wrong_measure", [(HIGH, UNPLACED, 20, 0.0)]),
]


def test_audit_classifies_each_group_and_publishes_only_failures(either, tmp_path):
    def make_ping(group_id, sim_index, time, longitude):
        return 10 * group_id + sim_index, utc(f"2024-01-10 {time}"), longitude, 0.0

    fleet, rows = Fleet(), []
    for group_id, (_, reported_pairs) in enumerate(
        [*CASES, ("extra", CASES[1][1] * 2)]
    ):
        rows += [
            (group_id, *make_ping(group_id, *a), *make_ping(group_id, *b), *measures)
            for a, b, *measures in reported_pairs
        ]
    for group_id in range(len(CASES)):
        fleet.subscribe(10 * group_id + 1, group_id).subscribe(
            10 * group_id + 2, group_id
        )
        for ping_spec in (HIGH, HIGH, LOW, LATER, UNPLACED, UNKNOWN, TOO_LATE):
            fleet.ping(*make_ping(group_id, *ping_spec))
    stored_df = either.createDataFrame([*rows, (None,) * 11], STORED_REPORT_SCHEMA)

    actual = audit_report(
        either, fleet.sources(either), stored_df, str(tmp_path)
    ).collect()
    expected = {group_id: case[0] for group_id, case in enumerate(CASES)}
    expected |= {len(CASES): "extra", None: "extra"}
    assert {row.group_id: row.finding for row in actual} == expected and len(
        actual
    ) == len(expected)
    assert {row[3:5] for row in actual if row.group_id in (3, 8)} == {
        (None, 32),
        (81, 82),
    }
    published_failures = VersionedTable(either, str(tmp_path)).read().collect()
    assert set(published_failures) == {row for row in actual if row.finding != "valid"}


def test_published_report_passes_audit(spark, messy_tables):
    report_df = pair_report(spark, messy_tables).drop("month", "period")
    counts_df = (
        findings(Edition(spark, messy_tables), report_df).groupBy("finding").count()
    )
    assert counts_df.collect() == [("valid", report_df.count())]


def test_audit_rejects_invalid_schema_and_overwriting_its_input(spark):
    sources = Fleet().sources(spark)
    with pytest.raises(SchemaError, match="objectid_t1"):
        audit_report(spark, sources, spark.range(1), "faults")
    with pytest.raises(ValueError, match="replace"):
        audit_report(spark, sources, "reports/old", "reports/old/")
