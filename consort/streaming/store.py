"""Table-backed storage for the member pings a stream has seen, used instead of streaming state.

A duplicate or matching ping may arrive months late, so streaming state could never expire, and its
partitioning could never change. A table needs no compute between batches, and each batch reads only
the directories for the days it touches and can redistribute whichever SIMs are currently hot keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from consort.functions.times import is_on_dates
from consort.operators.nearby import days_near, within_reach
from consort.operators.pairing import PING_COLUMNS
from consort.operators.periods import PERIOD_KEYS
from consort.sources.batch_log import BatchLog
from consort.sources.schemas import TIME
from consort.sources.scratch import checkpointed

_TAGGED_PING_COLUMNS = ["group_id", *PING_COLUMNS, *PERIOD_KEYS]


class PingStore:
    """Stores deduplicated tagged pings by month. Null matches null, and NaN matches NaN."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = BatchLog(spark, path)

    def read(self) -> DataFrame:
        """Return all stored pings."""
        return self._log.read().select(_TAGGED_PING_COLUMNS)

    def add(self, tagged_pings: DataFrame, batch: int) -> DataFrame:
        """Store and return the batch's new pings. A retried batch returns the same rows."""
        if not self._log.holds(batch):
            incoming = tagged_pings.select(_TAGGED_PING_COLUMNS)
            days = days_near(incoming)
            existing = self._on(days, incoming).select(
                *_TAGGED_PING_COLUMNS, lit(True).alias("known")
            )
            # Deduplicate within the batch and against stored pings in a single shuffle.
            grouped = existing.union(incoming.withColumn("known", lit(False))).groupBy(
                _TAGGED_PING_COLUMNS
            )
            new_pings = (
                grouped.agg(F.max("known").alias("known"))
                .where(~col("known"))
                .drop("known")
            )
            # Sort by time so that later batches can use file statistics for data skipping.
            sorted_pings = new_pings.sortWithinPartitions("month", TIME).withColumn(
                "batch", lit(batch)
            )
            self._log.append(sorted_pings, batch, days)
        return self._log.read(batch).select(_TAGGED_PING_COLUMNS)

    def near(self, new_pings: DataFrame, batch: int, band_minutes: int) -> DataFrame:
        """Return the new pings and the stored pings they could pair with, with a ``batch`` column.

        Only new pings near a day covered by another batch need a lookup.
        """
        batch_pings = new_pings.withColumn("batch", lit(batch))
        days = days_near(new_pings, band_minutes)
        existing = self._on(days, new_pings).where(col("batch") != batch)
        overlap_days = days_near(existing, band_minutes)
        if not overlap_days:
            return batch_pings
        probe_pings = new_pings.where(is_on_dates(TIME, overlap_days))
        return batch_pings.unionByName(
            checkpointed(within_reach(existing, probe_pings, band_minutes, days=days))
        )

    def _on(self, days: list[date], template_df: DataFrame) -> DataFrame:
        schema = template_df.withColumn("batch", lit(0)).schema
        return self._log.read_days(days, schema).where(is_on_dates(TIME, days))
