"""Test the operators against brute-force implementations on edge-case data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, when

from consort.operators.band_counts import count_pairs
from consort.operators.components import connected_components
from consort.operators.encounters import find_close_fixes
from consort.operators.heavy_hitters import heavy_hitters
from consort.operators.pairing import PAIR_COLUMNS, PING_COLUMNS, band_join, bracket
from consort.operators.representative import representative_pairs
from consort.operators.routes import route_offsets
from tests.fleets import miles, collect_records, utc

START = utc("2024-01-05")
TAGGED_PING_COLUMNS = ["group_id", *PING_COLUMNS]


def make_df(spark, rows, columns):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )


def collect_tuples(df, columns):
    return [tuple(row.values()) for row in collect_records(df.select(columns))]


def make_dense_pings():
    """Generate pings for groups of 1-6 SIMs, with timestamp ties and gaps just outside a band."""
    rng = random.Random(3)
    return [
        (
            group,
            rng.randrange(group % 6 + 1) - 2,
            START
            + timedelta(
                minutes=15 * rng.randrange(group + 2),
                microseconds=rng.choice([0, 0, 1]),
            ),
            rng.choice([1.0, 2.0]),
            rng.choice([1.0, 2.0]),
        )
        for group in range(120)
        for _ in range(rng.choice([2, 4, 8, 25]))
    ]


def brute_force_pairs(pings, band_minutes):
    return [
        (*a, *b[1:])
        for a, b in permutations(pings, 2)
        if a[0] == b[0]
        and a[1] > b[1]
        and abs(a[2] - b[2]) <= timedelta(minutes=band_minutes)
    ]


def join_bracket(pings_df):
    return pings_df.join(
        bracket(pings_df.select("group_id", "accessid").distinct()),
        ["group_id", "accessid"],
    )


def test_bracket_covers_each_sim_pair_once_with_logarithmic_fanout(either):
    members = [(size, sim * 3) for size in range(1, 19) for sim in range(size)]
    entries = collect_records(
        bracket(make_df(either, members, ["group_id", "accessid"]))
    )
    sim_pairs = [
        (a["group_id"], b["accessid"], a["accessid"])
        for a, b in permutations(entries, 2)
        if (a["group_id"], a["match"]) == (b["group_id"], b["match"])
        and a["upper"] > b["upper"]
    ]
    assert sorted(sim_pairs) == [
        (*a, b[1]) for a, b in combinations(members, 2) if a[0] == b[0]
    ]
    fanout = Counter((entry["group_id"], entry["accessid"]) for entry in entries)
    assert all(count <= (size - 1).bit_length() for (size, _), count in fanout.items())


@pytest.mark.parametrize("band", [0, 45, 60])
def test_band_join_returns_all_pairs_including_duplicates(spark, band):
    pings = make_dense_pings()
    pairs_df = band_join(
        join_bracket(make_df(spark, pings, TAGGED_PING_COLUMNS)), ["group_id"], band
    )
    assert Counter(collect_tuples(pairs_df, ["group_id", *PAIR_COLUMNS])) == Counter(
        brute_force_pairs(pings, band)
    )


def test_count_pairs_matches_brute_force(either):
    pings, bands = make_dense_pings(), [0, 15, 240]
    counts_df = count_pairs(
        join_bracket(make_df(either, pings, TAGGED_PING_COLUMNS)), ["group_id"], bands
    )
    expected = Counter(
        (pair[0], band) for band in bands for pair in brute_force_pairs(pings, band)
    )
    assert {
        (row.group_id, row.band_minutes): row.pairs for row in counts_df.collect()
    } == expected


@pytest.mark.parametrize("band", [0, 60])
def test_representative_pairs_selects_top_ranked_pair_per_group(either, band):
    def sort_key(pair):
        (
            _,
            sim,
            time,
            longitude,
            latitude,
            partner_sim,
            partner_time,
            *partner_position,
        ) = pair
        return (
            -sim,
            abs(time - partner_time),
            time,
            partner_time,
            -partner_sim,
            longitude,
            latitude,
            partner_position,
        )

    pings = make_dense_pings()
    expected = {
        pair[0]: pair
        for pair in sorted(brute_force_pairs(pings, band), key=sort_key, reverse=True)
    }
    result_df = representative_pairs(
        make_df(either, pings, TAGGED_PING_COLUMNS), ["group_id"], band
    )
    assert sorted(collect_tuples(result_df, ["group_id", *PAIR_COLUMNS])) == sorted(
        expected.values()
    )


def test_find_close_fixes_handles_grid_boundaries_and_poles(spark):
    rng = random.Random(4)
    position_samplers = [
        lambda: (rng.uniform(-180, 180), 90 - rng.uniform(0, 0.01)),
        lambda: (rng.uniform(-180, 180), rng.uniform(0, 0.01) - 90),
        lambda: (
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.01)),
            rng.uniform(-0.01, 0.01),
        ),
        lambda: (rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)),
    ]
    fixes = [
        (sim, START + timedelta(minutes=30 * step), *rng.choice(position_samplers)())
        for step in range(30)
        for sim in range(12)
    ]
    expected = [
        (a[0], a[1], b[0])
        for a, b in combinations(fixes, 2)
        if a[0] != b[0]
        and b[1] - a[1] <= timedelta(hours=1)
        and miles(a[2:], b[2:]) <= 0.5
    ]
    result_df = find_close_fixes(
        make_df(spark, fixes, PING_COLUMNS), miles=0.5, minutes=60
    )
    assert len(expected) > 500
    assert Counter(
        collect_tuples(result_df, [*PING_COLUMNS[:2], "partner_accessid"])
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("lengths", "tile_points"),
    [((90, 90, 90), 4), ((700, 400, 1), 1)],
    ids=["even", "deep"],
)
def test_tile_pruning_preserves_nearest_point(either, lengths, tile_points):
    rng = random.Random(5)
    fixes = []
    for sim, (longitude, latitude) in enumerate(
        [(179.0, 60.0), (179.5, 60.2), (-1.0, -60.0)]
    ):
        for _ in range(lengths[sim]):
            if rng.random() < 0.8:
                longitude = (longitude + rng.uniform(-0.1, 0.2) + 180) % 360 - 180
                latitude += rng.uniform(-0.1, 0.1)
            fixes.append((1, sim, START, longitude, latitude))
    offsets = collect_records(
        route_offsets(
            make_df(either, fixes, TAGGED_PING_COLUMNS), ["group_id"], tile_points
        )
    )
    for sim_id, partner_id in permutations(range(3), 2):
        expected = [
            min(miles(a[3:], b[3:]) for b in fixes if b[1] == partner_id)
            for a in fixes
            if a[1] == sim_id
        ]
        actual = [
            row["offset_miles"]
            for row in offsets
            if (row["accessid"], row["partner_accessid"]) == (sim_id, partner_id)
            for _ in range(row["fixes"])
        ]
        assert sorted(actual) == pytest.approx(sorted(expected))


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain, leaves = range(100, 400), range(1000, 1500)
    edges = [
        *pairwise(chain),
        *[(2000, leaf) for leaf in leaves],
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (9, 9),
    ]
    components = [chain, [*leaves, 2000], [1, 2, 3]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    result_df = connected_components(make_df(spark, edges, ["a", "b"]))
    assert sorted(collect_tuples(result_df, ["node", "component", "size"])) == sorted(
        expected
    )


@pytest.mark.parametrize("order", ["id", "hash(id)", "pmod(id, 300)"])
def test_heavy_hitters_are_exact_in_any_row_order(spark, order):
    row_id = col("id")
    item = (
        when(row_id < 1000, -1)
        .when(row_id < 1499, -2)
        .when(row_id < 35_000, -3)
        .otherwise(row_id)
    )
    df = (
        spark.range(100_000)
        .orderBy(expr(order))
        .select(lit("k").alias("key"), item.alias("item"))
    )
    actual = {
        row.item: row for row in heavy_hitters(df, "key", "item", share=0.01).collect()
    }
    assert set(actual) == {-1, -3}
    assert (actual[-1]["count"], actual[-3]["count"]) == (1000, 33_501)
    assert actual[-1].total == 100_000
