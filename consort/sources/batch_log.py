"""An append-only streaming table whose append cost is independent of the number of batches."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from consort.sources.files import Folder
from consort.sources.tables import MONTH_PARTITION_COLUMN


class BatchLog:
    """A log of batches, each stored under ``data`` and committed by a manifest in ``batches``.

    A partitioned batch also writes an empty marker file in ``days/<month>`` for each month, with
    its days encoded in the filename. Looking up a day only requires listing that month's markers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path.rstrip("/"))
        self._batches = self._root.child("batches")

    def exists(self) -> bool:
        """Return whether a batch log exists at the path."""
        return self._batches.exists()

    def holds(self, batch: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.holds(f"{batch}.json")

    def append(
        self, df: DataFrame, batch: int | str, days: list[date] | None = None
    ) -> None:
        """Append a batch atomically.

        Args:
            days: The dates the batch may cover. If given, rows are partitioned by ``month``.

        Raises:
            FileExistsError: if the batch has already been committed.
        """
        folder = f"data/{uuid.uuid4().hex}"
        output_dir = self._root.child(folder)
        folders = [folder]
        if days is None:
            df.write.parquet(output_dir.path)
        else:
            output_df = df.withColumn(MONTH_PARTITION_COLUMN, col("month"))
            output_df.write.partitionBy(MONTH_PARTITION_COLUMN).parquet(output_dir.path)
            folders = [f"{folder}/{name}" for name in output_dir.names()]
        for month, day_numbers in _group_by_month(days or []).items():
            self._root.child(f"days/{month}").touch(
                "-".join([str(batch), *day_numbers])
            )
        manifest = {"folders": folders, "schema": df.schema.toNullable().jsonValue()}
        self._batches.create(f"{batch}.json", json.dumps(manifest))

    def read(self, batch: int | str | None = None) -> DataFrame:
        """Read the given batch, or all committed batches by default."""
        names = self._batches.names() if batch is None else [f"{batch}.json"]
        manifests = [json.loads(self._batches.read(name)) for name in names]
        if not manifests:
            raise FileNotFoundError(f"no batch has been appended at {self._root.path}")
        folders = [folder for manifest in manifests for folder in manifest["folders"]]
        return self._rows(folders, StructType.fromJson(manifests[0]["schema"]))

    def read_days(self, days: Iterable[date], schema: StructType) -> DataFrame:
        """Read each batch's month partitions that cover any of ``days``, pruning the rest."""
        folders = []
        for month, day_numbers in _group_by_month(days).items():
            markers = self._root.child(f"days/{month}").names(
                f"[^.]*-{{{','.join(day_numbers)}}}*"
            )
            # Skip markers left by writes that never committed.
            for batch in filter(
                self.holds, {marker.partition("-")[0] for marker in markers}
            ):
                batch_folders = json.loads(self._batches.read(f"{batch}.json"))[
                    "folders"
                ]
                folders += [
                    folder for folder in batch_folders if folder.endswith(f"={month}")
                ]
        return self._rows(folders, schema)

    def _rows(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [f"{self._root.path}/{folder}" for folder in sorted(folders)]
        return self._spark.read.schema(schema).parquet(*paths)


def _group_by_month(days: Iterable[date]) -> dict[date, list[str]]:
    days_by_month = defaultdict(list)
    for day in sorted(days):
        days_by_month[day.replace(day=1)].append(f"{day:%d}")
    return days_by_month
