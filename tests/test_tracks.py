from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from consort.operators import thinning
from consort.operators.thinning import fixes_to_keep
from consort.plain_sql import plain_sql
from consort.plans.tracks import (
    anchorage_clusters,
    simplify_tracks,
    suspect_fixes,
    track_stops,
)
from tests.comparison import run_sql
from tests.fleets import Fleet, miles, collect_records, utc
from tests.sessions import create_session

START = utc("2023-12-31")


def add_track(fleet, sim, *fixes):
    for hours, *coords in fixes:
        fleet.ping(sim, START + timedelta(hours=hours), *coords)
    return fleet


def hours_since_start(time):
    return (time - START) / timedelta(hours=1)


def test_flags_frozen_positions_and_spikes(either):
    fleet = Fleet()
    add_track(
        fleet, 1, (0, 9.0), *[(hour, 10.0) for hour in (6, 12, 18, 24, 30)], (36, 11.0)
    )
    add_track(fleet, 2, *[(hour, 10.0) for hour in (0, 6, 12, 18, 23.9)])
    add_track(
        fleet, 3, *[(hour, 10.0) for hour in (0, 10, 20, 30)], (35, 10.1), (40, 10.0)
    )
    add_track(
        fleet,
        4,
        (0, -10.0),
        (1, 10.0),
        (2, 10.1),
        (3, -10.2),
        (4, 10.3),
        (5, 10.4),
        (6, -10.5),
    )
    actual = collect_records(
        suspect_fixes(either, fleet.sources(either)), "accessid", "gpsrecord_timestamp"
    )
    assert [
        (row["accessid"], hours_since_start(row["gpsrecord_timestamp"]), row["reason"])
        for row in actual
    ] == [
        *[(1, hour, "frozen") for hour in (12, 18, 24, 30)],
        (4, 3, "spike"),
    ]


def test_long_gap_or_movement_ends_stop(either):
    hours = [0, 1, 2, 3, 4, 5, 6, 55, 103, 152, 157]
    fleet = add_track(
        Fleet(),
        1,
        *[(hour, 10 + hour / 1e5) for hour in hours],
        (158, 11.0),
        (170, 11.0),
    )
    stops = collect_records(track_stops(either, fleet.sources(either)), "started_at")
    actual = [
        (
            hours_since_start(row["started_at"]),
            hours_since_start(row["ended_at"]),
            row["fixes"],
        )
        for row in stops
    ]
    assert actual == [(0, 6, 7), (55, 103, 2), (158, 170, 2)]
    assert stops[1]["longitude"] == 10.00055


def test_anchorage_cluster_spans_antimeridian(spark):
    fleet = Fleet()
    positions = [(179.9, 0.1), (-179.9, 0.2), (-179.8, 0.3)] * 2 + [(-179.7, 0.3)]
    for sim, coords in enumerate(positions):
        add_track(fleet, sim, (0, *coords), (6, *coords))
    assert collect_records(anchorage_clusters(spark, fleet.sources(spark))) == [
        {"cell_x": -1440, "cell_y": 1, "cells": 3, "stops": 6, "sims": 6}
    ]


def error(track, first, index, last):
    (start, lon1, lat1), (time, *coords), (end, lon2, lat2) = (
        track[first],
        track[index],
        track[last],
    )
    fraction = (time - start) / (end - start)
    return miles(
        coords,
        (
            lon1 + fraction * ((lon2 - lon1 + 180) % 360 - 180),
            lat1 + fraction * (lat2 - lat1),
        ),
    )


def reference_kept_indices(track):
    kept_indices = {0, len(track) - 1}
    segments = [(0, len(track) - 1)]
    while segments:
        first, last = segments.pop()
        errors = {i: error(track, first, i, last) for i in range(first + 1, last)}
        if errors and errors[split_index := max(errors, key=errors.get)] > 1:
            kept_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return sorted(kept_indices)


def assert_within_a_mile(track, kept_indices):
    assert (kept_indices[0], kept_indices[-1]) == (0, len(track) - 1)
    for first, last in pairwise(kept_indices):
        assert all(
            error(track, first, i, last) <= 1 + 1e-6 for i in range(first + 1, last)
        )


def get_kept_indices(track):
    is_last = np.arange(len(track)) == len(track) - 1
    return np.flatnonzero(
        fixes_to_keep(*map(np.array, zip(*track)), is_last, 1.0)
    ).tolist()


STEPS = st.tuples(
    st.integers(1, 10**10), st.floats(-0.05, 0.05), st.floats(-0.05, 0.05)
)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(STEPS, min_size=1, max_size=40))
def test_simplified_track_stays_within_tolerance(steps):
    cumulative_steps = np.cumsum(steps, axis=0)
    track = [
        (int(time), lon % 360 - 180, 70 + lat) for time, lon, lat in cumulative_steps
    ]
    assert_within_a_mile(track, get_kept_indices(track))


def test_periodic_spikes_retain_same_fix_count_as_reference():
    rng = random.Random(6)
    track = [
        (time, 10.0 + (time % 9 == 4) + rng.gauss(0, 1e-4), 0.0) for time in range(900)
    ]
    kept_indices = get_kept_indices(track)
    assert_within_a_mile(track, kept_indices)
    assert len(kept_indices) == len(reference_kept_indices(track))


@pytest.mark.parametrize("slice_rows", ["100000", "6"])
def test_simplified_monthly_tracks_match_reference_fix_count(
    spark, small_tables, slice_rows
):
    session = create_session(
        spark,
        {
            "spark.consort.sliceRows": slice_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        },
    )
    actual = [
        tuple(row.values())
        for row in collect_records(simplify_tracks(session, small_tables))
    ]
    fixes = (
        run_sql(plain_sql("clean_fixes"), small_tables).drop("loaded_at").to_pylist()
    )
    fixes, kept_fixes = sorted(tuple(row.values()) for row in fixes), set(actual)
    assert len(kept_fixes) == len(actual) and kept_fixes <= set(fixes)

    expected_count = 0
    for _, rows in groupby(fixes, key=lambda fix: (fix[0], fix[1].strftime("%Y-%m"))):
        rows = list(rows)
        track = [row[1:] for row in rows]
        assert_within_a_mile(
            track, [i for i, row in enumerate(rows) if row in kept_fixes]
        )
        expected_count += len(reference_kept_indices(track))
    assert len(actual) == expected_count


def make_track(spark, num_fixes, latitude_expr, num_partitions):
    """Build a positions source with one fix per second, moving east at a constant rate."""
    columns = [
        "1L AS accessid",
        "timestamp_seconds(1704067200 + id) AS gpsrecord_timestamp",
        "10 + id / 1e5 AS longitude",
        f"double({latitude_expr}) AS latitude",
        "timestamp_seconds(1707000000) AS loaded_at",
    ]
    return {
        "positions": spark.range(0, num_fixes, numPartitions=num_partitions).selectExpr(
            *columns
        )
    }


def test_long_straight_track_simplifies_to_endpoints(spark):
    session = create_session(spark, {"spark.consort.sliceRows": "10000"})
    assert simplify_tracks(session, make_track(session, 600_000, "5", 4)).count() == 2


def test_simplification_is_independent_of_slice_size_and_partitioning(spark):
    zigzag_expr = "5 + sin(id / 100) + if(id BETWEEN 300 AND 400, id % 2 / 10, 0)"
    results = []
    for slice_rows, num_partitions in (("100000", 1), ("30", 4), ("15", 7)):
        session = create_session(spark, {"spark.consort.sliceRows": slice_rows})
        simplified_df = simplify_tracks(
            session, make_track(session, 1000, zigzag_expr, num_partitions)
        )
        results.append(collect_records(simplified_df, "gpsrecord_timestamp"))
    assert results[0] == results[1] == results[2] and 100 < len(results[0]) < 200


@pytest.mark.parametrize("growth", [0, 1e-5])
def test_long_zigzag_converges_in_logarithmic_iterations(monkeypatch, growth):
    calls = []
    original_errors = thinning._errors
    indices = np.arange(100_000)
    monkeypatch.setattr(
        thinning, "_errors", lambda *args: calls.append(1) or original_errors(*args)
    )
    latitude = indices % 2 * (0.1 + growth * indices)
    assert fixes_to_keep(
        indices, indices / 1e5, latitude, indices == indices[-1], 1.0
    ).all()
    # Every 21st split shrinks a segment by at least a third, until fewer than 64 legs remain.
    assert len(calls) < 21 * math.log(indices.size / 64, 1.5) + 64


@pytest.mark.parametrize("fixes_per_leg", [2, 7, 30])
def test_oscillating_track_retains_few_extra_fixes_over_reference(fixes_per_leg):
    turns = np.arange(60)
    latitudes = np.interp(
        np.arange(2000) / fixes_per_leg, turns, turns % 2 * 0.95**turns
    )
    track = [(time, 10.0, lat) for time, lat in enumerate(latitudes)]
    kept_indices = get_kept_indices(track)
    assert_within_a_mile(track, kept_indices)
    assert len(kept_indices) <= 1.15 * len(reference_kept_indices(track))


def test_distributed_simplification_matches_single_task_in_few_iterations(
    spark, monkeypatch
):
    labels, original_staged = [], thinning.staged
    monkeypatch.setattr(
        thinning,
        "staged",
        lambda *args: labels.append(args[1]) or original_staged(*args),
    )
    session = create_session(spark, {"spark.consort.sliceRows": "300"})
    zigzag_expr = "5 + least(abs(id % 10 - 5), 3) / 50"
    distributed_df, single_task_df = (
        simplify_tracks(s, make_track(s, 6000, zigzag_expr, 3))
        for s in (session, spark)
    )
    assert collect_records(distributed_df, "longitude") == collect_records(
        single_task_df, "longitude"
    )
    assert 8 < labels.count("stretches") <= 16
