"""Compact the small files from incremental loads into a few time-sorted files per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from consort.functions.times import midnight, utc_date, utc_month
from consort.operators.loads import loaded_before
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import TIME
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import MONTH_PARTITION_COLUMN, VersionedTable

MAX_FILE_ROWS = 500_000

# Target output files per sort task. Only a task's first and last file of a month can be undersized.
_FILES_PER_TASK = 4


class PingTable:
    """Raw pings partitioned by UTC event month. Null timestamps go to a separate partition.

    Attributes:
        pings: The underlying table. Readers see every row exactly once, even if a job fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pings = VersionedTable(spark, path, month=utc_month(TIME))

    def append(self, positions: DataFrame) -> None:
        """Append pings unchanged, partitioned by month and UTC load date."""

        def partition_by_load_day(df: DataFrame) -> DataFrameWriter:
            with_load_day = df.withColumn("load_day", utc_date("loaded_at"))
            return with_load_day.write.partitionBy(MONTH_PARTITION_COLUMN, "load_day")

        self.pings.commit(self.pings.write(positions, partition_by_load_day))

    def compact(self, max_file_rows: int = MAX_FILE_ROWS) -> list[str]:
        """Rewrite the month partitions that have new rows since their last compaction.

        Each month ends up with at most twice the minimum number of files. Rows are sorted by time
        within and across files. Old files are not deleted; see ``VersionedTable.superseded``.

        Returns:
            The months that were rewritten.

        Raises:
            RuntimeError: If a month's row count differs after the rewrite. Nothing is committed.
        """
        if max_file_rows < 1:
            raise ValueError("a file must hold at least one row")
        table = self.pings
        compacted = self.pings.progress().get("compacted", {})
        pending = sorted(
            m for m, dirs in table.layout().items() if dirs != [compacted.get(m)]
        )
        if not pending:
            return []
        existing = table.read(pending)
        row_counts = _count_rows_per_month(existing)
        num_tasks = max(
            sum(row_counts.values()) // (_FILES_PER_TASK * max_file_rows), 1
        )

        def build_sorted_writer(df: DataFrame) -> DataFrameWriter:
            # A unique row ID breaks ties, so duplicates of one ping can be spread across tasks.
            with_row_id = df.withColumn("_number", monotonically_increasing_id())
            partitioned = with_row_id.repartitionByRange(
                num_tasks, TIME, "_number"
            ).drop("_number")
            writer = partitioned.sortWithinPartitions(
                MONTH_PARTITION_COLUMN, TIME
            ).write.partitionBy(MONTH_PARTITION_COLUMN)
            return writer.option("maxRecordsPerFile", max_file_rows)

        staged_write = table.write(existing, build_sorted_writer)
        if _count_rows_per_month(table.preview(staged_write)) != row_counts:
            raise RuntimeError(
                "the compacted files do not hold the rows of the old ones"
            )
        table.commit(
            staged_write,
            drop_months=pending,
            compacted=compacted | staged_write.folders,
        )
        return pending


def compact_ping_table(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each ping with its file path after compacting past months' loads, then the rest."""
    positions = read_loaded_positions(spark, sources)
    table = PingTable(spark, new_scratch_path(spark, "ping-table"))
    is_prior_load = loaded_before(midnight((settings or ReportSettings()).run_month))
    for load_filter in (is_prior_load, ~is_prior_load):
        table.append(positions.where(load_filter))
        table.compact()
    file_name = col("_metadata.file_path").alias("file_name")
    return table.pings.read().select("*", utc_month(TIME).alias("month"), file_name)


def _count_rows_per_month(pings: DataFrame) -> dict[str | None, int]:
    return dict(pings.groupBy(utc_month(TIME).cast("string")).count().collect())
