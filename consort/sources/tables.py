"""Versioned tables with atomic commits, so readers never see a partial write.

Spark's ``overwrite`` mode deletes the old files before writing the new ones, so a failed run
would lose the data. Here each write goes to a new directory and is published by a small metadata
commit. Nothing is ever deleted: a failed run only leaves orphan files that readers ignore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from consort.sources.catalog_table import CatalogTable
from consort.sources.files import Folder

MONTH_PARTITION_COLUMN = "in_month"
_UNPARTITIONED = "all"

# Builds a writer for a DataFrame with MONTH_PARTITION_COLUMN, partitioning by that column first.
MonthWriter = Callable[[DataFrame], DataFrameWriter]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class StagedWrite(NamedTuple):
    """An uncommitted write, with the folder of each month partition."""

    base: _Version
    schema: StructType
    folders: dict[str, str]


class VersionedTable:
    """A path-based table whose latest manifest in ``versions/`` lists its current data folders.

    Job progress is stored in the same manifest, so data and progress are committed atomically and
    an interrupted job can tell what it completed. Only one writer at a time is supported.

    Args:
        month: An optional column or expression used to partition the table by month.
    """

    def __init__(
        self, spark: SparkSession, path: str, month: Column | str | None = None
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._month = col(month) if isinstance(month, str) else month
        self._versions = Folder(spark, f"{self._path}/versions")
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_number() > 0

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata recorded by committed writes."""
        return self._current().progress

    def months(self) -> list[str]:
        """Return the months that contain data, as ISO dates."""
        return sorted(self._current().folders)

    def layout(self) -> dict[str, list[str]]:
        """Return each month's data folders, relative to the table root."""
        return self._current().folders

    def folders(self) -> list[str]:
        """Return the current version's data folders, for external readers."""
        return self._paths(self._current(), None)

    def read(self, months: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``months``. Later writes do not affect it."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been published at {self._path}")
        return self._rows(
            self._paths(version, months), StructType.fromJson(version.schema)
        )

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Create the table, or replace its schema, data and progress metadata."""
        base = _Version(self._current().number, progress=progress)
        self._publish(self.write(rows), base)

    def update(
        self, rows: DataFrame, drop_months: Iterable[object] = (), **progress: Any
    ) -> None:
        """Atomically drop the given month partitions, append ``rows`` and update progress."""
        self.commit(self.write(rows), drop_months, **progress)

    def write(self, rows: DataFrame, writer: MonthWriter | None = None) -> StagedWrite:
        """Stage ``rows`` without exposing them to readers (the first phase of :meth:`update`)."""
        folder = f"data/{uuid.uuid4().hex}"
        base = self._current()
        path = f"{self._path}/{folder}"
        schema = rows.schema.toNullable()
        if self._month is None:
            rows.write.parquet(path)
            return StagedWrite(base, schema, {_UNPARTITIONED: folder})
        output_df = rows.withColumn(MONTH_PARTITION_COLUMN, self._month)
        (
            writer(output_df)
            if writer
            else output_df.write.partitionBy(MONTH_PARTITION_COLUMN)
        ).parquet(path)
        names = Folder(self._spark, path).names()
        return StagedWrite(
            base, schema, {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        )

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read back the rows of a staged write."""
        return self._rows(
            [f"{self._path}/{path}" for path in staged.folders.values()], staged.schema
        )

    def commit(
        self, staged: StagedWrite, drop_months: Iterable[object] = (), **progress: Any
    ) -> None:
        """Commit a staged write (the second phase of :meth:`update`).

        Fails if the table has changed since the write was staged.
        """
        base = staged.base
        dropped = set(map(str, drop_months))
        if base.schema and StructType.fromJson(base.schema) != staged.schema:
            raise ValueError(
                f"the new rows do not have the columns of the table at {self._path}"
            )
        retained = {
            month: paths
            for month, paths in base.folders.items()
            if month not in dropped
        }
        self._publish(
            staged, _Version(base.number, None, retained, {**base.progress, **progress})
        )

    def record(self, **progress: Any) -> None:
        """Commit a progress update without changing any data."""
        base = self._current()
        self._commit(
            replace(base, number=base.number + 1, progress=base.progress | progress)
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """Return the data folders not referenced by any of the last ``keep`` versions.

        They are safe to delete when no job is writing to the table.
        """
        versions = [
            self._version(name) for name in islice(self._versions.names(), max(keep, 1))
        ]
        paths = [
            path for v in versions for folders in v.folders.values() for path in folders
        ]
        data_folders = set(Folder(self._spark, f"{self._path}/data").names())
        unreferenced = data_folders - {path.split("/")[1] for path in paths}
        return [f"{self._path}/data/{name}" for name in sorted(unreferenced)]

    def _version(self, filename: str) -> _Version:
        return _Version(**json.loads(self._versions.read(filename)))

    def _commit(self, version: _Version) -> None:
        self._versions.create(
            _version_filename(version.number), json.dumps(asdict(version), indent=1)
        )

    def _current(self) -> _Version:
        number = self._newest_number()
        return self._version(_version_filename(number)) if number else _Version()

    def _newest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Streams add a version per batch, so list the manifests once and then probe for newer ones.
        """
        number = self._last_seen
        if not self._versions.holds(_version_filename(number)):
            number = int(next(self._versions.names(), "0").removesuffix(".json"))
        while self._versions.holds(_version_filename(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _paths(self, version: _Version, months: Iterable[object] | None) -> list[str]:
        partitions = sorted(
            version.folders if months is None else set(map(str, months))
        )
        return [
            f"{self._path}/{path}"
            for key in partitions
            for path in version.folders.get(key, [])
        ]

    def _publish(self, staged: StagedWrite, base: _Version) -> None:
        folders = dict(base.folders)
        for month, path in staged.folders.items():
            folders[month] = [*folders.get(month, []), path]
        self._commit(
            _Version(base.number + 1, staged.schema.jsonValue(), folders, base.progress)
        )

    def _rows(self, paths: list[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path or URI. Anything without a slash is a catalog name."""
    return "/" in location


def open_table(spark: SparkSession, location: str) -> VersionedTable | CatalogTable:
    """Open a table by path or catalog name."""
    return (
        VersionedTable(spark, location)
        if is_path(location)
        else CatalogTable(spark, location)
    )


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
