"""Jobs that maintain the ping tables: clean position fixes and the rolling window of raw pings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_distinct, count_if, lit

from consort.functions.times import midnight, is_on_dates, utc_date, utc_month
from consort.operators.fixes import rejected_pings, to_fixes
from consort.operators.loads import changed_days, daily_checksums, loaded_before
from consort.operators.periods import filter_report_months
from consort.settings import ReportSettings, month_range
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable


class CleanPositions:
    """One valid fix per SIM and timestamp, partitioned by month. Rejected pings are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.fixes = VersionedTable(spark, f"{path}/fixes", month=utc_month(TIME))
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")

    def load(self, positions: DataFrame) -> None:
        """Rebuild the fixes and quarantine tables from the raw pings."""
        self.quarantine.replace(rejected_pings(positions))
        self.fixes.replace(to_fixes(positions))


class PositionWindow:
    """Raw pings in the reporting window, partitioned by month.

    ``added_on`` is the date of the run that wrote each row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pings = VersionedTable(spark, path, month=utc_month(TIME))

    def roll(
        self,
        positions: DataFrame,
        settings: ReportSettings,
        as_loaded_on: date | None = None,
    ) -> None:
        """Drop expired months, add new months and ingest late-arriving pings in one commit.

        Afterwards the table matches the source for the months in the window, regardless of load
        time. Only days whose row count or checksum changed are compared row by row. New rows are
        appended; a month is rewritten in full if any of its rows were deleted from the source.

        Args:
            as_loaded_on: Defer pings loaded on or after this date to a later run.
        """
        source = filter_report_months(positions, settings)
        if as_loaded_on:
            source = source.where(loaded_before(midnight(as_loaded_on)))
        checksums = daily_checksums(source, utc_date(TIME))
        changed_dates = changed_days(checksums, self.pings.progress().get("marks", {}))
        is_changed_date = is_on_dates(TIME, map(date.fromisoformat, changed_dates))
        retained_months = set(
            map(str, month_range(settings.first_month, settings.snapshot_month))
        )

        inserts = source.where(is_changed_date)
        if self.pings.exists():
            existing = (
                self.pings.read(retained_months).where(is_changed_date).drop("added_on")
            )
            month = utc_month(TIME).cast("string")
            months_to_rewrite = (
                existing.exceptAll(inserts).agg(collect_set(month)).first()[0]
            )
            inserts = inserts.exceptAll(existing).where(~month.isin(months_to_rewrite))
            inserts = inserts.union(source.where(month.isin(months_to_rewrite)))
            retained_months.difference_update(months_to_rewrite)
        self.pings.update(
            inserts.withColumn("added_on", lit(settings.run_date)),
            drop_months=set(self.pings.months()) - retained_months,
            marks=checksums,
        )


def clean_positions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Build the table of clean fixes from the raw pings and read it back."""
    tables = CleanPositions(spark, new_scratch_path(spark, "clean-positions"))
    tables.load(read_loaded_positions(spark, sources))
    return tables.fixes.read()


def roll_position_window(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the window as of a month ago, advance it to the run date and return daily counts."""
    settings = settings or ReportSettings()
    positions = read_loaded_positions(spark, sources)
    window = PositionWindow(spark, new_scratch_path(spark, "position-window"))
    previous_settings = settings.months_later(-1)
    window.roll(positions, previous_settings, as_loaded_on=previous_settings.run_date)
    window.roll(positions, settings)
    return (
        window.pings.read()
        .groupBy(utc_date(TIME).alias("ping_date"))
        .agg(
            count("*").alias("pings"),
            count_distinct(SIM).alias("sims"),
            count_if(col("added_on") == settings.run_date).alias("added_pings"),
        )
    )
