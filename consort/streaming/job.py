"""The ping source, directory layout and lifecycle shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from consort.sources.schemas import declared_schema


def read_ping_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream pings from a landing directory that receives each load as new Parquet files."""
    schema = declared_schema("positions", extra=["loaded_at"])
    return spark.readStream.schema(schema).parquet(landing_path)


class StreamJob(ABC):
    """Base class for jobs that consume the ping stream and store all their data in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, pings: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def finish(self) -> DataFrame:
        """Return the final result. Call this once no more pings will arrive."""
        return self.result()

    def start(self, pings: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            writer.trigger(**trigger).start(checkpointLocation=self._checkpoint(name))
            for name, writer in self.writers(pings).items()
        ]

    def catch_up(self, pings: DataFrame) -> None:
        """Process all pings that have arrived since the last run, then stop."""
        queries = self.start(pings, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Build a writer for Spark's file sink, whose metadata log ensures exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"
