"""Steps that derive months, days and periods from the run date and source date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    array_join,
    col,
    collect_set,
    count,
    date_diff,
    dayofmonth,
    explode,
    lit,
)

from consort.functions.times import midnight, period_of_month, utc_date, utc_month
from consort.operators.membership import with_month
from consort.operators.periods import (
    PERIOD_KEYS,
    calendar,
    filter_report_months,
    month_series,
    period_bounds,
    report_months,
)
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import SIM, TIME

SNAPSHOT_KEYS = ["instance_id", "view_month"]


def run_date(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return the run date and the number of days since each SIM's latest ping."""
    settings = settings or ReportSettings()
    run_date_col = lit(settings.run_date)
    return (
        read_source(spark, sources, "positions")
        .groupBy(SIM)
        .agg(
            date_diff(run_date_col, utc_date(F.max(TIME)))
            .cast("long")
            .alias("days_since_ping")
        )
        .withColumn("run_date", run_date_col)
    )


def snapshot_month(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return the membership snapshot month and its row count (0 until the snapshot is loaded)."""
    settings = settings or ReportSettings()
    subscriptions = Edition(spark, sources, settings).last_month_subscriptions
    month = lit(settings.snapshot_month).alias("snapshot_month")
    return subscriptions.agg(month, count("*").alias("snapshot_rows"))


def trunc_date_month(spark: SparkSession, sources: Sources) -> DataFrame:
    """Truncate each non-null subscription date to its month."""
    return with_month(read_source(spark, sources, "subscriptions")).select(
        *SNAPSHOT_KEYS, "month"
    )


def month_end(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each subscription row's month-end date and flag rows dated on that day."""
    subscriptions = read_source(spark, sources, "subscriptions").select(SNAPSHOT_KEYS)
    end_date = F.last_day("view_month")
    return subscriptions.withColumns(
        {"month_end_date": end_date, "is_month_end": end_date == col("view_month")}
    )


def subtract_months(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """For each dated subscription row, add the first month of the report using its snapshot."""
    settings = settings or ReportSettings()
    first_month = add_months("month", 1 - settings.months)
    return trunc_date_month(spark, sources).withColumn(
        "first_reported_month", first_month
    )


def month_array(spark: SparkSession, sources: Sources) -> DataFrame:
    """List the months from each instance's first snapshot to its last, and any missing months."""
    months = month_series(F.min("month"), F.max("month"))
    arrays = {
        "months": months,
        "missing_months": array_except(months, collect_set("month")),
    }
    string_exprs = [
        array_join(dates.cast("array<string>"), ",").alias(name)
        for name, dates in arrays.items()
    ]
    return trunc_date_month(spark, sources).groupBy("instance_id").agg(*string_exprs)


def unnest_months(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return one row per qualifying group and report month."""
    settings = settings or ReportSettings()
    groups = (
        Edition(spark, sources, settings)
        .combinations.select("group_id")
        .dropna()
        .distinct()
    )
    return groups.withColumn("month", explode(report_months(settings)))


def ts_to_date(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert each ping's timestamp to a UTC date."""
    pings = read_source(spark, sources, "positions")
    return pings.select(SIM, TIME, utc_date(TIME).alias("ping_date"))


def trunc_ts_month(spark: SparkSession, sources: Sources) -> DataFrame:
    """Truncate each ping's timestamp to the start of its UTC month."""
    pings = read_source(spark, sources, "positions")
    return pings.select(SIM, TIME, midnight(utc_month(TIME)).alias("month_started_at"))


def day_of_month(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each ping's day of the month and the corresponding period."""
    settings = settings or ReportSettings()
    return ts_to_date(spark, sources).select(
        SIM,
        TIME,
        dayofmonth("ping_date").cast("long").alias("day_number"),
        period_of_month("ping_date", settings.period_cuts).alias("period"),
    )


def filter_day_range(
    spark: SparkSession, sources: Sources, first_day: int = 11, last_day: int = 20
) -> DataFrame:
    """Filter pings from all months to a day-of-month range, by default the middle period."""
    day = dayofmonth(utc_date(TIME))
    return read_source(spark, sources, "positions").where(
        day.between(first_day, last_day)
    )


def join_semi(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Semi-join pings to the calendar on month, matching the report's time filter."""
    settings = settings or ReportSettings()
    pings = filter_report_months(read_source(spark, sources, "positions"), settings)
    return pings.join(
        calendar(spark, settings), utc_month(TIME) == col("month"), "left_semi"
    )


def add_days(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each ping in the report months with the first and last day of its period."""
    settings = settings or ReportSettings()
    pings = Edition(spark, sources, settings).pings
    return pings.select(SIM, TIME, *PERIOD_KEYS).withColumns(period_bounds(settings))
