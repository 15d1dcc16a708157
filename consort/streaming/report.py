"""Incremental updates to the pair report from the ping stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from consort.jobs.stored_report import upsert_best_pairs, get_distinct_months
from consort.operators.pairing import PING_COLUMNS
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.scratch import checkpointed, new_scratch_path
from consort.sources.tables import VersionedTable
from consort.streaming.job import StreamJob
from consort.streaming.replay import replay
from consort.streaming.store import PingStore


class LiveReport(StreamJob):
    """Upserts a period's pair whenever a better one arrives, with no limit on lateness.

    A ping may pair with one that arrived months ago, which is too much history for streaming state.
    Member pings are stored in a table instead, and each batch reads only those in its time band.
    """

    def __init__(self, edition: Edition, folder: str) -> None:
        super().__init__(edition.spark, folder)
        self._edition = edition
        self._pings = PingStore(self.spark, f"{folder}/pings")
        self._report = VersionedTable(self.spark, f"{folder}/report", month="month")

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "report": pings.select(PING_COLUMNS).writeStream.foreachBatch(
                self.apply_batch
            )
        }

    def result(self) -> DataFrame:
        return self._report.read()

    def apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Store a batch of pings and update the report. Idempotent."""
        edition = self._edition
        new_pings = self._pings.add(edition.tag(pings), batch_id)
        nearby_pings = self._pings.near(
            new_pings, batch_id, edition.settings.band_minutes
        )
        candidates = checkpointed(edition.choose_pairs(nearby_pings))
        upsert_best_pairs(
            self._report, candidates, get_distinct_months(candidates), batch=batch_id
        )


def stream_pair_report(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Replay the full feed and return the live report, which matches the batch report."""
    edition = Edition(spark, sources, settings)
    return replay(
        edition.loaded_positions,
        LiveReport(edition, new_scratch_path(spark, "live-report")),
    )
