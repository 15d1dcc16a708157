"""Event-time windows are written exactly once, by the micro-batch that closes them."""

from __future__ import annotations

import pytest

from consort.streaming.activity import FeedHealth, SimSessions
from tests.failures import stopped_at_publication
from tests.fleets import collect_records
from tests.sessions import create_session
from tests.test_streaming import Feed, hours


@pytest.fixture
def session(spark):
    return create_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )


@pytest.fixture
def feed(session, tmp_path):
    return Feed(session, tmp_path / "landing")


def test_health_window_backlog_is_written_without_delay(session, feed, tmp_path):
    job = FeedHealth(session, str(tmp_path))
    job.catch_up(feed.load(0, (1, -100)))
    assert job.result().isEmpty()

    feed.load(1, (1, 0.5), (2, 0.5))
    feed.load(52, (1, 51.5))
    job.catch_up(feed.load(100, (1, 100)))
    assert hours(job.closed_windows(), "window_start") == [(-1,), (0,), (50,)]

    rows_before_failure = collect_records(job.result(), "window_start")
    feed.load(100, (1, 52), (2, 52))
    with stopped_at_publication(tmp_path, 3):
        job.catch_up(feed.load(200, (1, 200)))
    assert collect_records(job.result(), "window_start") == rows_before_failure

    FeedHealth(session, str(tmp_path)).catch_up(feed.stream)
    counts = [
        (row["pings"], row["sims"])
        for row in collect_records(job.result(), "window_start")
    ]
    assert counts == [(2, 2), (2, 2), (1, 1), (3, 2), (2, 2), *[(1, 1)] * 4]


def test_session_backlog_is_written_without_delay_and_open_sessions_extend(
    session, feed, tmp_path
):
    job = SimSessions(session, str(tmp_path))
    feed.load(1, (1, 0), (1, 1), (1, 1))
    feed.load(53, (1, 50), (1, 51), (2, 51.5), (2, 52), (2, 53))
    job.catch_up(feed.load(100, (3, 100)))
    assert hours(job.closed_sessions(), "started_at", "ended_at") == [(0, 1)]

    feed.load(100, (1, 52), (2, 52))
    with stopped_at_publication(tmp_path, 3):
        job.catch_up(feed.load(200, (3, 200)))
    SimSessions(session, str(tmp_path)).catch_up(feed.stream)
    closed_sessions = hours(job.closed_sessions(), "started_at", "ended_at")
    assert closed_sessions == [(0, 1), (50, 52), (51.5, 53), (100, 100)]
    assert [
        row["ping_times"] for row in collect_records(job.result(), "started_at")
    ] == [2, 3, 3, 1, 1]
