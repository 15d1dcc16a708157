"""Backfill past editions of the report using point-in-time group membership."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from consort.plans.edition import Edition
from consort.settings import ReportSettings, month_range, month_start
from consort.sources.readers import Sources
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the history table of all editions, partitioned by run month."""
    return VersionedTable(spark, path, month="run_month")


def backfill(
    spark: SparkSession,
    sources: Sources,
    target: str,
    first_run: date,
    last_run: date,
    settings: ReportSettings | None = None,
    overwrite: bool = False,
) -> list[date]:
    """Write one edition per month from ``first_run`` through ``last_run`` to a history table.

    Each edition is committed atomically.

    Args:
        settings: The report settings to apply; their run date is ignored.
        overwrite: Replace existing editions instead of skipping them.

    Returns:
        The run months that were written.
    """
    run_months = month_range(first_run, last_run)
    if not run_months:
        raise ValueError(
            f"the first run month, {first_run}, lies after the last, {last_run}"
        )
    history = history_table(spark, target)
    completed = set(history.progress().get("editions", []))
    pending = [
        month for month in run_months if overwrite or str(month) not in completed
    ]
    for month in pending:
        edition = Edition(
            spark, sources, replace(settings or ReportSettings(), run_date=month)
        )
        report = edition.report.select(lit(month).alias("run_month"), "*")
        completed.add(str(month))
        history.update(report, drop_months=[month], editions=sorted(completed))
    return pending


def report_backfill(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Backfill and return the last three editions, stopping after the first and then resuming."""
    settings = settings or ReportSettings()
    target = new_scratch_path(spark, "report-history")
    first_run = month_start(settings.run_month, -2)
    for last_run in (first_run, settings.run_month):
        backfill(spark, sources, target, first_run, last_run, settings)
    return history_table(spark, target).read()
