"""Publish table snapshots at a fixed path that any tool can read without a manifest or catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from consort.sources.files import Folder

# Readers skip names with a leading underscore.
_VERSION_FILE = "_version.json"
_MONTH_PARTITION_COLUMN = "in_month"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read and write options."""

    name: str = "parquet"
    write_options: Mapping[str, Any] = field(default_factory=dict)
    read_options: Mapping[str, Any] = field(default_factory=dict)


class SnapshotFolder:
    """A folder that contains exactly one complete version of a table.

    Each version is staged in ``<path>.versions`` and then swapped with the current one, atomically
    if the file system supports it and with two renames otherwise. A write-ahead log entry in
    ``<path>.switches`` lists the published versions before and after the swap. The version at the
    target path determines which list applies, so a version that was never visible is never
    treated as published.

    Requires atomic directory renames, as on HDFS, and supports only one writer at a time.

    Args:
        keep: The number of published versions to retain, including the current one.
        month: An optional column used to partition the table by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep: int = 2,
        month: str | None = None,
        file_format: FileFormat = FileFormat(),
    ) -> None:
        if keep < 1:
            raise ValueError("at least the published version must be kept")
        self._spark = spark
        self._keep = keep
        self._month = month
        self._format = file_format
        self._target = Folder(spark, path.rstrip("/"))
        self._store = Folder(spark, f"{self._target.path}.versions")
        self._journal = Folder(spark, f"{self._target.path}.switches")
        self._written: list[str] = []

    def read(self) -> DataFrame:
        """Read the published version, which consists of all data files under the target path."""
        return self._rows(self._target)

    def retained(self) -> list[DataFrame]:
        """Return the previously published versions available for rollback, newest first."""
        stored = self._stored()
        return [
            self._rows(stored[name]) for name in self._published() if name in stored
        ]

    def replace(self, rows: DataFrame) -> None:
        """Recover from any interrupted swap, then publish ``rows`` as the current version.

        Raises:
            FileExistsError: if the target contains files that were not published by this class.
        """
        self.recover()
        version_name = uuid.uuid4().hex
        self._written.append(version_name)
        self._write(rows, version_name)
        self._switch([version_name, *self._published()][: self._keep])

    def recover(self) -> bool:
        """Restore the last published version if a swap left none. Return True if restored."""
        if self._name_of(self._target):
            return False
        if self._target.exists() and not self._target.is_empty():
            raise FileExistsError(
                f"{self._target.path} holds files that are not a version"
            )
        last_published = self._stored().get(next(iter(self._published()), None))
        if last_published:
            self._change_places(last_published)
        return bool(last_published)

    def roll_back(self) -> None:
        """Roll back to the previous version and expire the current one.

        Raises:
            LookupError: if no earlier version is retained.
        """
        self.recover()
        stored = self._stored()
        previous_versions = [name for name in self._published() if name in stored]
        if not previous_versions:
            raise LookupError(f"no earlier version of {self._target.path} is retained")
        self._switch(previous_versions)

    def reclaim(self) -> list[str]:
        """Delete the expired, unpublished and incomplete versions written by this instance.

        Returns:
            The paths of such versions left by earlier runs. The library only deletes data written
            in the current run, so the scheduler is responsible for removing these.
        """
        retained = self._published()[: self._keep]
        expired = {
            name: folder
            for name, folder in self._stored().items()
            if name not in retained
        }
        for name in expired.keys() & self._written:
            expired.pop(name).remove()
        return [folder.path for folder in expired.values()]

    def _switch(self, version_names: list[str]) -> None:
        sequence_number = (
            int(next(self._journal.names(), "0").removesuffix(".json")) + 1
        )
        entry = {"before": self._published(), "after": version_names}
        self._journal.create(f"{sequence_number:010d}.json", json.dumps(entry))
        try:
            self._change_places(self._stored()[version_names[0]])
        except Exception:
            self.recover()
            raise

    def _change_places(self, version: Folder) -> None:
        if self._name_of(self._target) and version.exchange_with(self._target):
            return
        if self._target.exists():
            self._target.move_to(self._store.child(uuid.uuid4().hex).path)
        version.move_to(self._target.path)

    def _published(self) -> list[str]:
        """Return the names of the current and retained versions, newest first."""
        current = self._name_of(self._target)
        latest_file = next(self._journal.names(), None)
        if latest_file is None:
            return [current] if current else []
        entry = json.loads(self._journal.read(latest_file))
        return entry["after"] if entry["after"][0] == current else entry["before"]

    def _stored(self) -> dict[str, Folder]:
        """Return the folders in the version store, keyed by version name.

        Swaps rename folders, so the name in the version file takes precedence over the folder name.
        """
        folders = {name: self._store.child(name) for name in self._store.names()}
        return {
            self._name_of(folder) or name: folder for name, folder in folders.items()
        }

    def _write(self, rows: DataFrame, version_name: str) -> None:
        folder = self._store.child(version_name)
        writer = rows.write
        if self._month:
            output_df = rows.withColumn(_MONTH_PARTITION_COLUMN, col(self._month))
            writer = output_df.write.partitionBy(_MONTH_PARTITION_COLUMN)
        writer.save(folder.path, self._format.name, **self._format.write_options)
        schema = rows.schema.toNullable().jsonValue()
        folder.create(
            _VERSION_FILE, json.dumps({"name": version_name, "schema": schema})
        )

    def _rows(self, folder: Folder) -> DataFrame:
        schema = StructType.fromJson(json.loads(folder.read(_VERSION_FILE))["schema"])
        options = {**self._format.read_options, "recursiveFileLookup": True}
        return self._spark.read.load(folder.path, self._format.name, schema, **options)

    @staticmethod
    def _name_of(folder: Folder) -> str | None:
        return (
            json.loads(folder.read(_VERSION_FILE))["name"]
            if folder.holds(_VERSION_FILE)
            else None
        )
