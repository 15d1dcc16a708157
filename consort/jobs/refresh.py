"""Full refresh of the published report table, run on the 1st and 9th of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnan, lit, raise_error, when

from consort.operators.periods import PERIOD_KEYS
from consort.plans.report import pair_report, representative_pair
from consort.settings import ReportSettings
from consort.sources.catalog_table import CatalogTable
from consort.sources.fixed_folder import SnapshotFolder
from consort.sources.readers import Sources
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable, open_table


def refresh(
    spark: SparkSession,
    sources: Sources,
    target: str | VersionedTable | CatalogTable,
    settings: ReportSettings | None = None,
    strict: bool = False,
) -> None:
    """Rebuild and publish the report. If the run fails, readers still see the previous version.

    Args:
        target: A path, catalog name or table object. The table is created on the first run.
        settings: Defaults to the standard settings with today as the run date.
        strict: Fail if a ping in the report has a latitude outside [-90, 90], instead of
            publishing its pair with a null distance.
    """
    settings = settings or ReportSettings()
    report = pair_report(spark, sources, settings).drop(*PERIOD_KEYS)
    if strict:
        report = report.withColumns(
            {name: _validate_latitude(name) for name in ("latitude_t1", "latitude_t2")}
        )
    table = open_table(spark, target) if isinstance(target, str) else target
    table.replace(report, run_date=str(settings.run_date))


def publish_edition(
    spark: SparkSession,
    sources: Sources,
    folder: SnapshotFolder,
    settings: ReportSettings,
) -> list[str]:
    """Publish an edition's pairs and ``run_month`` to a snapshot folder for external consumers.

    Storage is reclaimed afterwards, even if the write fails.

    Returns:
        The expired versions from earlier runs. See :meth:`SnapshotFolder.reclaim`.
    """
    pairs = representative_pair(spark, sources, settings)
    try:
        folder.replace(pairs.select(lit(settings.run_month).alias("run_month"), "*"))
    finally:
        expired = folder.reclaim()
    return expired


def replace_table(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the target table with the report and read it back."""
    settings = settings or ReportSettings()
    table = open_table(spark, target or new_scratch_path(spark, "report"))
    refresh(spark, sources, table, settings)
    return table.read()


def _validate_latitude(col_name: str) -> Column:
    latitude = col(col_name)
    range_error = raise_error(
        format_string("latitude %s is beyond 90 degrees", latitude)
    )
    return when(~isnan(latitude) & (F.abs(latitude) > 90), range_error).otherwise(
        latitude
    )
