"""The reporting calendar: complete months, each split into periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    get,
    last_day,
    least,
    lit,
    sequence,
)

from consort.functions.times import period_of_month, utc_date, utc_month, in_date_range
from consort.settings import ReportSettings
from consort.sources.schemas import TIME

PERIOD_KEYS = ["month", "period"]


def month_series(start: date | Column, end: date | Column) -> Column:
    """Return an array of months from ``start`` through ``end``, both given as month start dates."""
    return sequence(lit(start), lit(end), expr("INTERVAL 1 MONTH"))


def report_months(settings: ReportSettings) -> Column:
    """Return an array with the first day of each reporting month."""
    return month_series(settings.first_month, settings.snapshot_month)


def period_bounds(settings: ReportSettings) -> dict[str, Column]:
    """Derive ``first_day`` and ``last_day`` from a row's ``month`` and ``period`` columns."""
    boundaries = lit([0, *settings.period_cuts, 31])
    period = col("period").cast("int")
    return {
        "first_day": date_add("month", get(boundaries, period - 1)),
        "last_day": least(
            date_add("month", get(boundaries, period) - 1), last_day("month")
        ),
    }


def expand_by_period(df: DataFrame, settings: ReportSettings) -> DataFrame:
    """Repeat every row once per reporting period, with that period's month, number and bounds."""
    period_numbers = sequence(lit(1).cast("long"), lit(len(settings.period_cuts) + 1))
    return (
        df.withColumn("month", explode(report_months(settings)))
        .withColumn("period", explode(period_numbers))
        .withColumns(period_bounds(settings))
        # With a cutoff on day 28 or later, the last period of a short month can be empty.
        .where(col("first_day") <= col("last_day"))
    )


def calendar(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Return one row per reporting period: ``month``, ``period``, ``first_day``, ``last_day``."""
    return expand_by_period(spark.range(0, 1, numPartitions=1), settings).drop("id")


def filter_report_months(pings: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter pings to the reporting months with a predicate that is pushed down to the scan."""
    return pings.where(in_date_range(TIME, settings.first_month, settings.run_month))


def period_labels(time_column: str, settings: ReportSettings) -> dict[str, Column]:
    """Derive the UTC ``month`` and ``period`` from a timestamp column."""
    return {
        "month": utc_month(time_column),
        "period": period_of_month(utc_date(time_column), settings.period_cuts),
    }


def label_periods(pings: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter pings to the reporting months and add their month and period."""
    return filter_report_months(pings, settings).withColumns(
        period_labels(TIME, settings)
    )
