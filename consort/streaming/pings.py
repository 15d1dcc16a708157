"""Streaming jobs that store member pings and the latest position of each SIM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from consort.operators.fixes import accepted_pings, dedup_order, with_wrapped_longitude
from consort.operators.pairing import PING_COLUMNS
from consort.operators.ranking import top_n_per_key
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable
from consort.streaming.job import StreamJob
from consort.streaming.replay import replay
from consort.streaming.store import PingStore


class MemberPings(StreamJob):
    """Appends distinct member pings, tagged with group and period, to a table partitioned by month.

    Duplicates can arrive at any time, so the job deduplicates against the table and the stream
    stays stateless.
    """

    def __init__(self, edition: Edition, folder: str) -> None:
        super().__init__(edition.spark, folder)
        self._edition = edition
        self._store = PingStore(self.spark, f"{folder}/pings")

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pings": pings.select(PING_COLUMNS).writeStream.foreachBatch(
                self.apply_batch
            )
        }

    def result(self) -> DataFrame:
        return self._store.read()

    def apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Append the batch's member pings that are not already stored. Idempotent."""
        self._store.add(self._edition.tag(pings), batch_id)


class LatestPositions(StreamJob):
    """Maintains one row per SIM with its latest position fix.

    Stored and incoming pings are ranked together, so arrival order and batch retries do not affect
    the result. Longitudes are stored as reported because they are used as a tie-breaker.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = VersionedTable(spark, f"{folder}/latest")

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "latest": accepted_pings(pings).writeStream.foreachBatch(self.apply_batch)
        }

    def result(self) -> DataFrame:
        return with_wrapped_longitude(self._table.read())

    def apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Upsert the latest position fix for each SIM."""
        if self._table.exists():
            pings = pings.unionByName(self._table.read())
        latest = top_n_per_key(pings, [SIM], [desc(TIME), *dedup_order()])
        self._table.replace(latest, batch=batch_id)


def stream_member_pings(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Replay the full feed and return the deduplicated member pings."""
    edition = Edition(spark, sources, settings)
    return replay(
        edition.loaded_positions,
        MemberPings(edition, new_scratch_path(spark, "member-pings")),
    )


def stream_latest_position(spark: SparkSession, sources: Sources) -> DataFrame:
    """Replay the full feed and return the last known position of each SIM."""
    job = LatestPositions(spark, new_scratch_path(spark, "latest-positions"))
    return replay(read_loaded_positions(spark, sources), job)
