"""Base class for jobs that emit an event-time window once no on-time ping can change it.

Spark advances its own watermark only after a batch, so every window in the batch goes through the
state store, and months of backlog create months of state. These jobs instead apply the watermark
derived from the current batch. Only its last two days of pings are buffered in a table, and each
is written once.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from consort.functions.times import DAY, HOUR, midnight_micros, utc_month
from consort.operators.loads import MAX_LOAD_DELAY_HOURS, is_on_time
from consort.sources.batch_log import BatchLog
from consort.sources.files import Folder
from consort.sources.schemas import TIME
from consort.streaming.job import StreamJob

# Loads arrive in order, so an on-time ping never lags the latest ping seen by more than this.
_WATERMARK_DELAY = MAX_LOAD_DELAY_HOURS * HOUR

# Sentinel watermarks before and after every ping. All watermarks are in epoch microseconds.
_DAWN, _DUSK = -(2**62), 2**62


def watermark_to_timestamp(micros: int) -> Column:
    """Convert a watermark to a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(micros))


class WindowJob(StreamJob):
    """Appends the windows that the watermark advances past in each batch.

    Pings older than the watermark are dropped. They can only come from an out-of-order load.

    Attributes:
        lookback: How far behind the watermark pings are still needed, in microseconds.
    """

    lookback: ClassVar[int] = 0

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._watermarks = Folder(spark, f"{folder}/watermarks")
        self._waiting = BatchLog(spark, f"{folder}/waiting")
        self._passed = BatchLog(spark, f"{folder}/passed")

    @abstractmethod
    def _needed(self, pings: DataFrame) -> DataFrame:
        """Select the rows and columns needed to compute the windows."""

    @abstractmethod
    def _windows(
        self, pings: DataFrame, batch_id: int, prev_watermark: int, watermark: int
    ) -> DataFrame:
        """Return the rows to append when advancing from ``prev_watermark`` to ``watermark``."""

    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        window_input = self._needed(pings.where(is_on_time()))
        return {"passed": window_input.writeStream.foreachBatch(self._apply_batch)}

    def _apply_batch(self, pings: DataFrame, batch_id: int) -> None:
        """Process a batch idempotently. It is committed once its windows are appended."""
        if self._passed.holds(batch_id):
            return
        prev_watermark = self._watermark(batch_id - 1)
        pings = pings.where(col(TIME) >= watermark_to_timestamp(prev_watermark))
        if not self._watermarks.holds(str(batch_id)):
            max_time = pings.agg(F.max(unix_micros(TIME))).first()[0]
            new_watermark = (
                prev_watermark
                if max_time is None
                else max(prev_watermark, max_time - _WATERMARK_DELAY)
            )
            self._watermarks.create(str(batch_id), str(new_watermark))
        watermark = self._watermark(batch_id)

        if not self._waiting.holds(batch_id):
            recent_pings = pings.where(
                col(TIME) >= watermark_to_timestamp(watermark - self.lookback)
            )
            metadata_cols = {"month": utc_month(TIME), "batch": lit(batch_id)}
            self._waiting.append(
                recent_pings.withColumns(metadata_cols),
                batch_id,
                self._open_days(watermark),
            )
        if batch_id > 0:
            pings = pings.unionByName(self._waiting_after(batch_id - 1))
        ready_pings = pings.where(col(TIME) < watermark_to_timestamp(watermark))
        self._passed.append(
            self._windows(ready_pings, batch_id, prev_watermark, watermark), batch_id
        )

    def _written(self, schema: str) -> DataFrame:
        """Return the rows appended by all committed batches."""
        return self._passed.read() if self._passed.holds(0) else self._no_rows(schema)

    def _unwritten(self, schema: str) -> DataFrame:
        """Return the remaining rows that would be emitted if no more pings arrived."""
        started_batches = (
            [int(name) for name in self._watermarks.names()]
            if self._passed.holds(0)
            else []
        )
        last_committed = next(
            filter(self._passed.holds, sorted(started_batches, reverse=True)), None
        )
        if last_committed is None:
            return self._no_rows(schema)
        return self._windows(
            self._waiting_after(last_committed),
            last_committed + 1,
            self._watermark(last_committed),
            _DUSK,
        )

    def _no_rows(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _watermark(self, batch_id: int) -> int:
        return int(self._watermarks.read(str(batch_id))) if batch_id >= 0 else _DAWN

    def _waiting_after(self, batch_id: int) -> DataFrame:
        watermark = self._watermark(batch_id)
        buffered = self._waiting.read_days(
            self._open_days(watermark), self._waiting.read(batch_id).schema
        )
        is_needed = col(TIME) >= watermark_to_timestamp(watermark - self.lookback)
        return buffered.where(is_needed & (col("batch") <= batch_id)).drop(
            "month", "batch"
        )

    def _open_days(self, watermark: int) -> list[date]:
        """Return the UTC dates that may have buffered pings at the given watermark."""
        if watermark == _DAWN:
            return []
        elapsed = watermark - midnight_micros(date.min)
        first_day = (elapsed - self.lookback) // DAY
        last_day = (elapsed + _WATERMARK_DELAY) // DAY
        return [
            date.min + timedelta(days=day)
            for day in range(max(first_day, 0), last_day + 1)
        ]
