"""Tests for ping table compaction, using synthetic pings."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from consort.jobs.compaction import PingTable, compact_ping_table
from consort.sources.readers import read_loaded_positions
from consort.sources.schemas import TIME
from tests.comparison import assert_same_rows
from tests.failures import stopped_at_publication
from tests.fleets import Fleet


def pings(spark, *timestamps):
    fleet = Fleet()
    for ts in timestamps:
        fleet.ping(1, ts)
    return fleet.sources(spark)["positions"]


def assert_compact(files, max_rows):
    timestamps_by_month = defaultdict(list)
    for file in files:
        timestamps = pq.read_table(urlparse(file).path, partitioning=None)[
            TIME
        ].to_pylist()
        [month] = {ts and f"{ts:%Y-%m}" for ts in timestamps}
        assert len(timestamps) <= max_rows and (
            month is None or timestamps == sorted(timestamps)
        )
        timestamps_by_month[month].append(timestamps)
    for month, timestamps_per_file in timestamps_by_month.items():
        assert len(timestamps_per_file) <= 2 * math.ceil(
            sum(map(len, timestamps_per_file)) / max_rows
        )
        time_ranges = sorted(
            (timestamps[0], timestamps[-1])
            for timestamps in timestamps_per_file
            if month
        )
        assert all(end <= start for (_, end), (start, _) in pairwise(time_ranges))


def test_compacting_twice_preserves_all_messy_rows(stressed, messy_tables):
    result_df = compact_ping_table(stressed, messy_tables)
    source_df = read_loaded_positions(stressed, messy_tables)
    assert_same_rows(result_df.drop("month", "file_name"), source_df)
    file_months = result_df.select("file_name", "month").distinct().collect()
    assert (
        len(dict(file_months)) == len(file_months)
        and None in dict(file_months).values()
    )
    assert_compact(dict(file_months), 500_000)


def test_compaction_limits_file_count_and_sorts_rows_despite_timestamp_skew(
    spark, tmp_path
):
    offset_expr = "CASE WHEN id % 3 = 0 THEN 5000 WHEN id % 50 > 1 THEN id * 7919 % 6000 * 1000 END"
    positions_df = spark.range(0, 6000, numPartitions=3).selectExpr(
        f"timestamp_seconds(1704067200 + {offset_expr}) AS {TIME}",
        "timestamp_seconds(1712000000 + id % 3 * 86400) AS loaded_at",
    )
    table = PingTable(spark, str(tmp_path))
    table.append(positions_df)
    assert len(table.compact(max_file_rows=100)) == 4
    assert_same_rows(table.pings.read(), positions_df)
    assert_compact(table.pings.read().inputFiles(), 100)


def test_only_partitions_with_new_rows_are_read_or_rewritten(spark, tmp_path):
    table = PingTable(spark, str(tmp_path))
    assert table.compact() == []
    table.append(pings(spark, "2023-12-01", "2023-12-02", "2024-01-05", None))
    assert len(table.pings.read().inputFiles()) == 4 and len(table.compact()) == 3
    [december_file] = table.pings.read(["2023-12-01"]).inputFiles()

    table.append(pings(spark))
    assert PingTable(spark, str(tmp_path)).compact() == []
    table.append(pings(spark, "2024-01-04"))
    assert table.compact() == ["2024-01-01"]
    assert (
        december_file in table.pings.read().inputFiles()
        and table.pings.read().count() == 5
    )


def test_interrupted_or_failed_compaction_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = PingTable(spark, str(tmp_path))
    table.append(pings(spark, "2024-01-05", "2024-01-06"))
    original_folders = table.pings.folders()
    with stopped_at_publication(tmp_path, 1):
        table.compact()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="rows"):
        original_write = table.pings.write
        patch.setattr(
            table.pings, "write", lambda df, writer: original_write(df.limit(1), writer)
        )
        table.compact()
    assert table.pings.folders() == original_folders
    assert table.compact() == ["2024-01-01"] and table.pings.read().count() == 2
