"""Sliced window operations match a plain Python loop over each key's sorted rows."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from consort.operators import quantiles
from consort.operators.sequences import Sequences
from consort.operators.skew import SLICE_ROWS_SETTING
from tests.fleets import collect_records
from tests.sessions import create_session

_rng = random.Random(1)
VALUES = {
    "dense": [_rng.randrange(9) for _ in range(200)],
    "mostly null": [
        _rng.randrange(9) if _rng.random() < 0.06 else None for _ in range(200)
    ],
    "all null": [None] * 30,
    "short": [4, None, 2],
    "single": [5],
}


@pytest.fixture(scope="module")
def rows(either):
    records = [
        {"key": key, "place": index, "value": value}
        for key, values in VALUES.items()
        for index, value in enumerate(values)
    ]
    return either.createDataFrame(
        pa.Table.from_pylist(random.Random(2).sample(records, len(records)))
    )


def collect_by_key(sequences: Sequences) -> dict[str, dict[str, list]]:
    records = collect_records(sequences.rows, "place")
    return {
        key: {
            name: [row[name] for row in records if row["key"] == key]
            for name in records[0]
        }
        for key in VALUES
    }


def nth_non_null(values, n):
    non_null = [value for value in values if value is not None]
    return non_null[n - 1] if n <= len(non_null) else None


def test_lag_and_lead_ignore_nulls_across_multiple_slices(rows):
    offsets = {"back7": -7, "back2": -2, "back1": -1, "on1": 1, "on3": 3}
    actual = collect_by_key(
        Sequences.of(rows, ["key"], "place").neighbours(col("value"), **offsets)
    )
    for key, values in VALUES.items():
        for name, offset in offsets.items():
            frames = [
                values[i + 1 :] if offset > 0 else values[:i][::-1]
                for i in range(len(values))
            ]
            assert actual[key][name] == [
                nth_non_null(frame, abs(offset)) for frame in frames
            ], (key, name)


def test_forward_and_backward_fill_replace_nulls(rows):
    sequences = Sequences.of(rows, ["key"], "place").spread("forth", col("value"))
    actual = collect_by_key(sequences.spread("back", col("value"), backwards=True))
    for key, values in VALUES.items():
        assert actual[key]["forth"] == [
            nth_non_null(values[i::-1], 1) for i in range(len(values))
        ]
        assert actual[key]["back"] == [
            nth_non_null(values[i:], 1) for i in range(len(values))
        ]


def test_bidirectional_fill_matches_chained_fills(rows):
    sequences = Sequences.of(rows, ["key"], "place")
    value = col("value")
    even_value = when(value % 2 == 0, value)
    chained = sequences.spread("forth", value).spread(
        "back", even_value, backwards=True
    )
    assert collect_by_key(
        sequences.spread_both_ways(("forth", value), ("back", even_value))
    ) == collect_by_key(chained)


def test_running_totals(rows):
    sequences = Sequences.of(rows, ["key"], "place")
    actual = collect_by_key(
        sequences.running_total(zeroifnull("value"), "so_far", "overall")
    )
    for key, values in VALUES.items():
        expected = list(accumulate(value or 0 for value in values))
        assert actual[key]["so_far"] == expected
        assert set(actual[key]["overall"]) == {expected[-1]}


def test_deduplication_keeps_first_row_by_tiebreaker(rows):
    duplicated_df = rows.union(rows).union(rows.withColumn("value", col("value") - 1))
    actual = collect_by_key(
        Sequences.of(duplicated_df, ["key"], "place").without_ties([desc("value")])
    )
    assert {key: columns["value"] for key, columns in actual.items()} == VALUES


def test_quantiles_are_exact_and_ignore_nulls(rows):
    grouped_counts = quantiles.cumulative_counts(rows, ["key"], "value").groupBy("key")
    for key, median, p90 in grouped_counts.agg(
        quantiles.median("value"), quantiles.percentile("value", 90)
    ).collect():
        non_null = sorted(value for value in VALUES[key] if value is not None)
        assert median == (statistics.median(non_null) if non_null else None)
        assert p90 == (
            non_null[-(-len(non_null) * 90 // 100) - 1] if non_null else None
        )


def test_bursty_hot_key_is_sliced_evenly(spark):
    session = create_session(spark, {SLICE_ROWS_SETTING: "5000"})
    row_id = col("id")
    df = session.range(180_000).select(
        when(row_id < 60_000, -1).otherwise(row_id / 10).cast("long").alias("key"),
        when(row_id < 50_000, row_id).otherwise(row_id * 10**9).alias("place"),
    )
    sequences = Sequences.of(df, ["key"], "place")
    slice_counts_df = sequences.per_piece(
        lambda part_df, slice_keys: part_df.groupBy(slice_keys).count()
    ).rows
    assert slice_counts_df.agg(F.max("count")).first()[0] < 7000
    assert Sequences.of(df.where("key >= 0"), ["key"], "place").busy is None
