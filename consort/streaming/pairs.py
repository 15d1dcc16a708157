"""Incremental pairing that joins each batch to the stored pings within its time band."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from consort.functions.times import midnight
from consort.operators import pairing
from consort.operators.loads import is_on_time
from consort.operators.lookups import Lookup
from consort.operators.periods import filter_report_months, period_labels
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.batch_log import BatchLog
from consort.sources.readers import Sources
from consort.sources.schemas import SIM, TIME, declared_schema
from consort.sources.scratch import checkpointed, new_scratch_path
from consort.sources.tables import VersionedTable
from consort.streaming.job import StreamJob
from consort.streaming.replay import replay
from consort.streaming.store import PingStore


class PairingJob(StreamJob):
    """Base class for jobs that process pairs of on-time pings.

    Args:
        live: Keep processing past the edition's months with the same members, for a live feed.
    """

    def __init__(self, edition: Edition, folder: str, live: bool = False) -> None:
        super().__init__(edition.spark, folder)
        self.edition = edition
        self._live = live
        self._pings = PingStore(self.spark, f"{folder}/pings")

    def new_pairs(self, pings: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return its new distinct pairs with gap and distance. Idempotent."""
        settings = self.edition.settings
        pings = pings.where(is_on_time())
        if self._live:
            pings = pings.where(col(TIME) >= midnight(settings.first_month))
        else:
            pings = filter_report_months(pings, settings)
        tagged_pings = self._members.join_to(
            pings.withColumns(period_labels(TIME, settings))
        )
        new_pings = self._pings.add(tagged_pings, batch_id)

        nearby_pings = self._pings.near(new_pings, batch_id, settings.band_minutes)
        nearby_pings = checkpointed(
            nearby_pings.withColumn("is_new", col("batch") == batch_id)
        )
        matches = self._matches
        if hot_sims := pairing.find_bursting_sims(nearby_pings, settings.band_minutes):
            matches = Lookup(pairing.with_salt_buckets(matches.rows, hot_sims))
        join_input = matches.join_to(nearby_pings, ["group_id", SIM])
        band_minutes = settings.band_minutes
        pairs = pairing.band_join(
            join_input, pairing.GROUP_PERIOD_KEYS, band_minutes, either="is_new"
        )
        return pairing.with_gap_and_miles(pairs)

    @cached_property
    def _matches(self) -> Lookup:
        return Lookup(pairing.bracket(self._members.rows))

    @cached_property
    def _members(self) -> Lookup:
        # Snapshot the members: products have no history, so a restart could not recompute them.
        snapshot = VersionedTable(self.spark, f"{self.folder}/members")
        run_month = str(self.edition.settings.run_month)
        if snapshot.progress().get("run_month") != run_month:
            snapshot.replace(self.edition.members.rows, run_month=run_month)
        return Lookup(snapshot.read())


class PairAppendJob(PairingJob):
    """Appends each pair exactly once and quarantines pings that are not on time."""

    def __init__(self, edition: Edition, folder: str, live: bool = False) -> None:
        super().__init__(edition, folder, live)
        self._pairs = BatchLog(self.spark, f"{folder}/pairs")

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pairs": pings.writeStream.foreachBatch(self.apply_batch),
            "set_aside": self._append_to("set_aside", pings.where(~is_on_time())),
        }

    def result(self) -> DataFrame:
        return self._pairs.read()

    def apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Append the batch's new pairs, unless the batch is already committed."""
        if not self._pairs.holds(batch_id):
            self._pairs.append(self.new_pairs(pings, batch_id), batch_id)

    def set_aside(self) -> DataFrame:
        """Return the pings excluded from pairing because they were not on time."""
        return self._appended(
            "set_aside", declared_schema("positions", ["loaded_at"]).toDDL()
        )


def stream_pairs(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Replay the full feed and return all pairs of on-time pings."""
    edition = Edition(spark, sources, settings)
    return replay(
        edition.loaded_positions,
        PairAppendJob(edition, new_scratch_path(spark, "pairs")),
    )
