"""Test streaming jobs across micro-batches: late data, restarts and batch replays."""

from __future__ import annotations

import struct
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from consort.operators.skew import SLICE_ROWS_SETTING
from consort.plans.edition import Edition
from consort.session import apply_session_defaults
from consort.sources.batch_log import BatchLog
from consort.streaming.activity import FeedHealth, SimSessions
from consort.streaming.alerts import SeparationAlerts
from consort.streaming.job import read_ping_stream
from consort.streaming.pairs import PairAppendJob
from consort.streaming.pings import LatestPositions, MemberPings
from consort.streaming.report import LiveReport
from tests.failures import stopped_at_publication
from tests.fleets import Fleet, collect_records, utc
from tests.sessions import create_session

START = utc("2024-01-01")


class Feed:
    """A streaming source backed by a landing directory that receives one file per load."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder, self._numbers = folder, count()
        self.stream = read_ping_stream(spark, str(folder))

    def load(self, at, *pings):
        """Write (SIM, hour, longitude) pings ingested at hour ``at`` and return the stream."""
        fleet = Fleet()
        for sim, hour, *coords in pings:
            fleet.ping(
                sim,
                START + timedelta(hours=hour),
                *coords,
                loaded=timedelta(hours=at - hour),
            )
        pq.write_table(
            fleet.table("positions"), self._folder / f"{next(self._numbers)}.parquet"
        )
        return self.stream


@pytest.fixture(scope="module")
def session(spark):
    return apply_session_defaults(
        create_session(spark, {"spark.sql.shuffle.partitions": "2"})
    )


@pytest.fixture(scope="module")
def edition(session):
    return Edition(session, Fleet().subscribe(1).subscribe(2).sources(session))


@pytest.fixture
def feed(session, tmp_path):
    return Feed(session, tmp_path / "landing")


def hours(df, *columns):
    return [
        tuple((row[name] - START) / timedelta(hours=1) for name in columns)
        for row in collect_records(df, *columns)
    ]


def test_deduplicates_late_pings_including_nan_and_negative_zero(
    edition, feed, tmp_path
):
    noncanonical_nan = struct.unpack("d", struct.pack("Q", 0xFFF8000000000001))[0]
    job = MemberPings(edition, str(tmp_path))
    job.catch_up(feed.load(1, (1, 0, 0.0), (2, 0, float("nan")), (2, 1, None), (3, 0)))
    job.catch_up(
        feed.load(
            5000, (1, 0, -0.0), (2, 0, noncanonical_nan), (2, 1, None), (2, 1, 5.0)
        )
    )
    assert job.result().count() == 4


def test_older_ping_does_not_overwrite_latest_position(session, feed, tmp_path):
    job = LatestPositions(session, str(tmp_path))
    job.catch_up(feed.load(10, (1, 9, 1.0), (2, 9, 350.0), (3, 9, 350.0)))
    job.catch_up(feed.load(10, (1, 8, 2.0), (2, 9, 20.0), (3, 10, None), (3, 11, 7.0)))
    assert [row["longitude"] for row in collect_records(job.result(), "accessid")] == [
        1.0,
        20.0,
        -10.0,
    ]


def test_live_report_recovers_from_uncommitted_batch_and_applies_late_ping(
    edition, feed, tmp_path
):
    time_columns = "noted_datetime_t1", "noted_datetime_t2"
    job = LiveReport(edition, str(tmp_path))
    job.catch_up(feed.load(3, (1, 1), (2, 2)))
    with stopped_at_publication(tmp_path, 2):
        job.catch_up(feed.load(900, (2, 1.5)))
    assert hours(job.result(), *time_columns) == [(2, 1)]

    LiveReport(edition, str(tmp_path)).catch_up(feed.stream)
    assert hours(job.result(), *time_columns) == [(1.5, 1)]


def test_pings_pair_across_batches_within_allowed_lateness(edition, feed, tmp_path):
    job = PairAppendJob(edition, str(tmp_path))
    job.catch_up(feed.load(49, (1, 1), (1, 49), (2, 47)))
    job.catch_up(feed.load(50, (1, 50), (1, 49)))
    job.catch_up(feed.load(50, (2, 2), (2, 1.5), (2, 51)))
    assert hours(job.result(), "noted_datetime_t1", "noted_datetime_t2") == [(2, 1)]
    assert hours(job.set_aside(), "gpsrecord_timestamp") == [(1.5,), (51,)]


@pytest.mark.parametrize("kind", [PairAppendJob, MemberPings])
def test_jobs_with_ping_history_use_no_stateful_operators(
    edition, feed, tmp_path, kind
):
    queries = kind(edition, str(tmp_path)).start(
        feed.load(1, (1, 0), (2, 0)), availableNow=True
    )
    for query in queries:
        query.awaitTermination()
        assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators


def test_new_hot_key_is_split_across_tasks_and_members_survive_restart(spark, tmp_path):
    conf = {SLICE_ROWS_SETTING: "10", "spark.sql.adaptive.enabled": "false"}
    session = create_session(
        spark, conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    feed = Feed(session, tmp_path / "landing")
    fleet = Fleet().subscribe(1).subscribe(2)
    PairAppendJob(Edition(session, fleet.sources(session)), str(tmp_path)).catch_up(
        feed.load(1, (2, 0.5))
    )

    job = PairAppendJob(Edition(session, Fleet().sources(session)), str(tmp_path))
    job.catch_up(feed.load(2, *[(1, i / 1000) for i in range(400)]))
    rows_per_task = [
        row["count"]
        for row in job.result().groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 200


@pytest.mark.parametrize(
    "kind", [MemberPings, PairAppendJob, LiveReport, SeparationAlerts]
)
def test_batch_reads_only_days_within_time_band(
    session, edition, tmp_path, monkeypatch, kind
):
    def make_pings_df(*pings):
        fleet = Fleet()
        for sim, time in pings:
            fleet.ping(sim, f"2024-01-{time}")
        return session.createDataFrame(fleet.table("positions"))

    log = BatchLog(session, f"{tmp_path}/pings")
    paths_by_day = {}
    for batch_id, day in enumerate([1, 9, 12, 13, 14, 21, 31]):
        log.append(
            edition.tag(make_pings_df((1, f"{day:02d} 23:45"))),
            batch_id,
            [date(2024, 1, day)],
        )
        [paths_by_day[day]] = set(map(str, tmp_path.glob("pings/data/*/in_*"))) - set(
            paths_by_day.values()
        )

    read_paths = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        read_paths.update(paths)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    kind(edition, str(tmp_path)).apply_batch(
        make_pings_df((2, "13 00:15")), len(paths_by_day)
    )
    expected = [13] if kind is MemberPings else [12, 13]
    assert [day for day, path in paths_by_day.items() if path in read_paths] == expected


def test_uncommitted_append_is_not_visible(session, tmp_path):
    log = BatchLog(session, str(tmp_path))
    day = date(2024, 1, 5)
    df = session.range(3).selectExpr("id", "DATE '2024-01-01' AS month")
    with stopped_at_publication(tmp_path, 1):
        log.append(df, 0, [day])
    assert not log.holds(0) and log.read_days([day], df.schema).isEmpty()
    log.append(df.limit(2), 0, [day])
    assert log.read().count() == log.read_days([day], df.schema).count() == 2


def test_live_mode_emits_alerts_in_run_month(edition, feed, tmp_path):
    feb_8_hour = 38 * 24
    job = SeparationAlerts(edition, str(tmp_path), live=True)
    separated_pings = (1, feb_8_hour, 10.0), (2, feb_8_hour, 20.0)
    job.catch_up(feed.load(feb_8_hour + 1, *separated_pings))
    assert hours(job.finish(), "alert_time") == [(feb_8_hour,)]


def test_alerts_follow_event_time_order_and_are_written_exactly_once(
    edition, feed, tmp_path
):
    def make_ping_pair(hour, longitude):
        return (1, hour, 10.0), (2, hour, longitude)

    job = SeparationAlerts(edition, str(tmp_path))
    job.catch_up(feed.load(40, *make_ping_pair(30, 20.0), *make_ping_pair(40, 20.0)))
    assert job.result().isEmpty()

    with stopped_at_publication(tmp_path, 2):
        feed.load(60, *make_ping_pair(20, 20.0), *make_ping_pair(25, 10.1))
        job.catch_up(
            feed.load(100, *make_ping_pair(90, 20.0), *make_ping_pair(100, 20.0))
        )
    job.catch_up(feed.load(110, (2, 100, 10.0)))
    assert hours(job.result(), "alert_time") == [(20,)]

    for _ in range(2):
        alerts = collect_records(job.finish(), "alert_time")
        assert [row["alert_type"] for row in alerts] == ["separated", "rejoined"]
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up(feed.stream)


def test_late_ping_merges_two_sessions(session, feed, tmp_path):
    job = SimSessions(session, str(tmp_path))
    job.catch_up(feed.load(2, (1, 0), (1, 2), (None, 1)))
    assert hours(job.result(), "started_at", "ended_at") == [(0, 0), (2, 2)]

    job.catch_up(feed.load(49, (1, 1), (1, 2), (1, 49)))
    job.catch_up(feed.load(60, (1, 60)))
    assert hours(job.closed_sessions(), "started_at", "ended_at") == [(0, 2)]
    assert [
        row["ping_times"] for row in collect_records(job.result(), "started_at")
    ] == [3, 1, 1]


def test_health_windows_close_as_watermark_advances(session, feed, tmp_path):
    job = FeedHealth(session, str(tmp_path))
    job.catch_up(feed.load(1, (1, 0), (1, 0), (None, 0.5, None)))
    job.catch_up(feed.load(48, (2, 0), (3, -0.5)))
    job.catch_up(feed.load(100, (1, 100)))
    closed_windows = collect_records(job.closed_windows(), "window_start")
    assert [
        (row["pings"], row["sims"], row["bad_positions"]) for row in closed_windows
    ] == [(4, 2, 1)] * 2
    assert hours(job.result(), "window_start") == [(-1,), (0,), (99,), (100,)]
