"""Streaming alerts for when a group's SIMs separate or rejoin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from consort.functions.bands import is_far, is_together
from consort.functions.times import HOUR, add_micros
from consort.operators.loads import MAX_LOAD_DELAY_HOURS
from consort.operators.pairing import closest_per_moment
from consort.operators.ranking import top_n_per_key
from consort.operators.sequences import Sequences
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.batch_log import BatchLog
from consort.sources.readers import Sources
from consort.sources.scratch import checkpointed, new_scratch_path
from consort.sources.tables import VersionedTable
from consort.streaming.pairs import PairingJob
from consort.streaming.replay import replay

_FINAL_BATCH = "final"


def detect_state_changes(moments: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the moments at which a group separates or rejoins. Groups start as together.

    Distances between the two thresholds leave the state unchanged (hysteresis), so the state after
    a *decisive* moment, one beyond either threshold, depends only on that moment.
    """
    decisive = moments.where(_is_far_or_together(settings)).withColumn(
        "apart", is_far(settings)
    )
    history = Sequences.of(decisive, ["group_id"], "moment").neighbours(
        col("apart"), was=-1
    )
    return history.rows.where(col("apart") != coalesce("was", lit(False)))


class SeparationAlerts(PairingJob):
    """Writes an alert for each state change, in event-time order regardless of arrival order.

    A moment is *finalized* once no on-time ping can add a pair at or before it. Between batches the
    job persists the pending moments and, as each group's state, its latest finalized decisive
    moment. It uses a table rather than per-key state so that a skewed group can be split up.
    """

    def __init__(self, edition: Edition, folder: str, live: bool = False) -> None:
        super().__init__(edition, folder, live)
        self._alerts = BatchLog(self.spark, f"{folder}/alerts")
        self._moments = VersionedTable(self.spark, f"{folder}/moments")

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        if self._alerts.holds(_FINAL_BATCH):
            raise RuntimeError(f"the alerts at {self.folder} have been finished")
        return {"alerts": pings.writeStream.foreachBatch(self.apply_batch)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    def finish(self) -> DataFrame:
        """Finalize all pending moments and write their alerts."""
        if not self._alerts.holds(_FINAL_BATCH):
            self._alerts.append(self._new_alerts(self._moments.read()), _FINAL_BATCH)
        return self.result()

    def apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Write alerts for the moments that this batch finalizes, then update the state table.

        Each table records its last batch ID, so a retried batch skips completed writes.
        """
        pairs = self.new_pairs(pings, batch_id)
        moments = closest_per_moment(pairs).withColumn("judged", lit(False))
        if self._moments.exists():
            moments = (
                moments.unionByName(self._moments.read())
                .groupBy("group_id", "moment", "judged")
                .agg(F.min("distance_miles").alias("distance_miles"))
            )
        moments = checkpointed(moments)
        # Future pings are on time and are loaded no earlier than the latest moment.
        watermark = moments.agg(
            add_micros(F.max("moment"), -MAX_LOAD_DELAY_HOURS * HOUR)
        ).scalar()
        finalized = moments.where(col("moment") < watermark)

        if not self._alerts.holds(batch_id):
            self._alerts.append(self._new_alerts(finalized), batch_id)
        if batch_id > self._moments.progress().get("batch", -1):
            decisive = finalized.where(_is_far_or_together(self.edition.settings))
            latest_states = top_n_per_key(decisive, ["group_id"], [desc("moment")])
            next_state = moments.where(col("moment") >= watermark).unionByName(
                latest_states.withColumn("judged", lit(True))
            )
            self._moments.replace(next_state, batch=batch_id)

    def _new_alerts(self, moments: DataFrame) -> DataFrame:
        changes = detect_state_changes(moments, self.edition.settings).where(
            ~col("judged")
        )
        return changes.select(
            "group_id",
            col("moment").alias("alert_time"),
            when(col("apart"), "separated").otherwise("rejoined").alias("alert_type"),
            "distance_miles",
        )


def stream_separation_alerts(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Replay the full feed and return all alerts."""
    edition = Edition(spark, sources, settings)
    return replay(
        edition.loaded_positions,
        SeparationAlerts(edition, new_scratch_path(spark, "alerts")),
    )


def _is_far_or_together(settings: ReportSettings) -> Column:
    return is_far(settings) | is_together(settings)
