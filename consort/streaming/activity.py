"""Event-time window aggregations over on-time pings: feed health and per-SIM sessions.

A window is appended once the watermark has passed it. Open windows are computed from the job's
stored state, so a complete result is available at any time without stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lag, lead, when, window

from consort.functions.geo import is_valid, position_from_columns
from consort.functions.times import HOUR, MINUTE, micros_between, time_bin
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import new_scratch_path
from consort.streaming.replay import replay
from consort.streaming.windows import WindowJob, watermark_to_timestamp

HEALTH_WINDOW_HOURS = 2
HEALTH_WINDOW = f"{HEALTH_WINDOW_HOURS} hours"
HEALTH_SLIDE = "1 hour"
SESSION_GAP = 60 * MINUTE


class FeedHealth(WindowJob):
    """Counts pings, reporting SIMs and invalid positions in sliding windows.

    Pre-aggregating by SIM gives an exact SIM count and spreads each window across all partitions.
    """

    lookback = HEALTH_WINDOW_HOURS * HOUR

    _SCHEMA = "window_start timestamp, window_end timestamp, pings long, sims long, bad_positions long"

    def closed_windows(self) -> DataFrame:
        """Return the windows that on-time pings can no longer change."""
        return self._written(self._SCHEMA)

    def result(self) -> DataFrame:
        return self.closed_windows().unionByName(self._unwritten(self._SCHEMA))

    def _needed(self, pings: DataFrame) -> DataFrame:
        return pings.select(
            SIM, TIME, (~is_valid(position_from_columns())).cast("long").alias("bad")
        )

    def _windows(
        self, pings: DataFrame, batch_id: int, prev_watermark: int, watermark: int
    ) -> DataFrame:
        sim_counts = pings.groupBy(window(TIME, HEALTH_WINDOW, HEALTH_SLIDE), SIM).agg(
            count("*").alias("pings"), F.sum("bad").alias("bad")
        )
        end = col("window_end")
        return self._per_window(sim_counts).where(
            (end > watermark_to_timestamp(prev_watermark))
            & (end <= watermark_to_timestamp(watermark))
        )

    @staticmethod
    def _per_window(sim_counts: DataFrame) -> DataFrame:
        totals = sim_counts.groupBy("window").agg(
            F.sum("pings").alias("pings"),
            count(SIM).alias("sims"),
            F.sum("bad").alias("bad_positions"),
        )
        bounds = [
            col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return totals.select(*bounds, "pings", "sims", "bad_positions")


class SimSessions(WindowJob):
    """Sessionizes each SIM's distinct ping times, splitting on gaps of more than an hour.

    A session that may extend past the watermark is carried over to the next batch as a single row.
    """

    _SCHEMA = f"{SIM} long, started_at timestamp, ended_at timestamp, ping_times long, closed boolean"

    def closed_sessions(self) -> DataFrame:
        """Return the sessions that on-time pings can no longer extend."""
        return self._written(self._SCHEMA).where("closed").drop("closed")

    def result(self) -> DataFrame:
        return self.closed_sessions().unionByName(
            self._unwritten(self._SCHEMA).drop("closed")
        )

    def _needed(self, pings: DataFrame) -> DataFrame:
        return pings.where(isnotnull(SIM)).select(SIM, TIME)

    def _windows(
        self, pings: DataFrame, batch_id: int, prev_watermark: int, watermark: int
    ) -> DataFrame:
        # A bin is too short to contain a session break, so a hot SIM is sorted as one row per bin.
        bins = pings.distinct().groupBy(SIM, time_bin(TIME, SESSION_GAP).alias("bin"))
        intervals = bins.agg(
            F.min(TIME).alias("started_at"),
            F.max(TIME).alias("ended_at"),
            count("*").alias("ping_times"),
        ).drop("bin")
        if batch_id > 0:
            open_sessions = self._passed.read(batch_id - 1).where(~col("closed"))
            intervals = intervals.unionByName(open_sessions.drop("closed"))
        is_closed = col("ended_at") < watermark_to_timestamp(watermark - SESSION_GAP)
        return self._united(intervals).withColumn("closed", is_closed)

    @staticmethod
    def _united(intervals: DataFrame) -> DataFrame:
        """Merge non-overlapping ping intervals into sessions using a single sort."""
        sim_window = Window.partitionBy(SIM).orderBy("started_at")
        cumulative_window = sim_window.rowsBetween(Window.unboundedPreceding, 0)
        with_gaps = intervals.withColumns(
            {
                "gap_before": micros_between(
                    lag("ended_at").over(sim_window), "started_at"
                ),
                "gap_after": micros_between(
                    "ended_at", lead("started_at").over(sim_window)
                ),
                "total": F.sum("ping_times").over(cumulative_window),
            }
        )

        def is_boundary(gap_col: str) -> Column:
            return isnull(gap_col) | (col(gap_col) > SESSION_GAP)

        def at_session_start(value: Column) -> Column:
            return F.max(when(is_boundary("gap_before"), value)).over(cumulative_window)

        running_total = col("total")
        sessions = with_gaps.withColumns(
            {
                "first": at_session_start(col("started_at")),
                "times": running_total
                - at_session_start(running_total - col("ping_times")),
            }
        )
        return sessions.where(is_boundary("gap_after")).select(
            SIM,
            col("first").alias("started_at"),
            "ended_at",
            col("times").alias("ping_times"),
        )


def stream_feed_health(spark: SparkSession, sources: Sources) -> DataFrame:
    """Replay the full feed and return its health metrics in two-hour windows sliding hourly."""
    job = FeedHealth(spark, new_scratch_path(spark, "feed-health"))
    return replay(read_loaded_positions(spark, sources), job)


def stream_sim_sessions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Replay the full feed and return each SIM's activity sessions."""
    job = SimSessions(spark, new_scratch_path(spark, "sim-sessions"))
    return replay(read_loaded_positions(spark, sources), job)
