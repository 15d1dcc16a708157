"""Locate and read the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from consort.sources.batch_log import BatchLog
from consort.sources.files import Folder
from consort.sources.schemas import conform_to_schema
from consort.sources.tables import VersionedTable, is_path

# Either a folder containing ``<table>.parquet`` for every table, or a mapping from table name to
# path, catalog name or DataFrame. A path may point to Parquet data or a published table.
Sources = str | PathLike | Mapping[str, str | DataFrame]


def table_path(source_dir: str | PathLike, table: str) -> str:
    """Return the path of a table within the source directory."""
    return f"{source_dir}/{table}.parquet"


def read_source(
    spark: SparkSession,
    sources: Sources,
    table: str,
    *extra: str,
    text_ids: bool = False,
) -> DataFrame:
    """Read a source table and validate it against its declared schema.

    ``extra`` lists the optional columns to include. Set ``text_ids`` if the caller supports
    SIM ids stored as strings.
    """
    if not isinstance(sources, Mapping):
        location = table_path(sources, table)
    elif table in sources:
        location = sources[table]
    else:
        raise ValueError(f"no location is given for source {table!r}")

    df = (
        location
        if isinstance(location, DataFrame)
        else read_location(spark, str(location))
    )
    return conform_to_schema(df, table, extra, text_ids)


def read_loaded_positions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the pings, including their ``loaded_at`` ingestion timestamp."""
    return read_source(spark, sources, "positions", "loaded_at")


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table by name, or Parquet data or a published table by path."""
    if not is_path(location):
        return spark.table(location)
    if Folder(spark, location).exists():
        for table in (VersionedTable(spark, location), BatchLog(spark, location)):
            if table.exists():
                return table.read()
    return spark.read.parquet(location)
