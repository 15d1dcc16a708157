"""The pair report, its intermediate stages and its variants."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from consort.operators import membership, pairing
from consort.operators.lookups import Lookup
from consort.operators.membership import COMBINATION_COLUMNS
from consort.operators.pairing import (
    FIRST_PING_COLUMNS,
    GAP_AND_MILES_COLUMNS,
    GROUP_PERIOD_KEYS,
    PAIR_COLUMNS,
    SECOND_PING_COLUMNS,
)
from consort.operators.periods import PERIOD_KEYS, calendar
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import ACCOUNT, SIM, SIM_NAME

METRIC_COLUMNS = [
    "time_window_in_hour",
    *GAP_AND_MILES_COLUMNS,
    "geopoint1",
    "geopoint2",
]

WEEKLY_TRIPLES = {
    "months": 3,
    "period_cuts": (7, 14, 21),
    "group_size": 3,
    "band_minutes": 30,
}


def pair_report(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Report the distance between SIMs in each two-SIM group per period of the last six months.

    Returns one row per group, month and period in which two of the group's SIMs pinged within the
    time band of each other. Rows are never filtered by distance. The pings' ``accessid`` may be
    numeric or a string.
    """
    settings = settings or ReportSettings()
    pairs = Edition(spark, sources, settings, text_ids=True).report
    pairs = pairing.with_band_bounds(pairs, settings.band_minutes)
    return pairing.with_map_columns(pairs, settings.band_minutes).select(
        *METRIC_COLUMNS,
        col("group_id").alias("group_id_t1"),
        *FIRST_PING_COLUMNS,
        col("group_id").alias("group_id_t2"),
        *SECOND_PING_COLUMNS,
        "minus",
        "plus",
        lit(1).cast("long").alias("group_id_rank"),
        *PERIOD_KEYS,
    )


def period_calendar(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return one row per report month with each period's date bounds and ping count."""
    settings = settings or ReportSettings()
    ping_counts = Edition(spark, sources, settings).pings.groupBy(PERIOD_KEYS).count()
    num_periods = len(settings.period_cuts) + 1
    bound_exprs, count_exprs = [], []
    for period in range(1, num_periods + 1):
        in_period = col("period") == period
        start_prefix = "month" if period == 1 else f"p{period}"
        end_prefix = "month" if period == num_periods else f"p{period}"
        bound_exprs.append(
            F.max(when(in_period, col("first_day"))).alias(f"{start_prefix}_start_date")
        )
        bound_exprs.append(
            F.max(when(in_period, col("last_day"))).alias(f"{end_prefix}_end_date")
        )
        count_exprs.append(
            F.sum(when(in_period, col("count")).otherwise(0)).alias(f"p{period}_pings")
        )
    periods = (
        calendar(spark, settings)
        .join(ping_counts, PERIOD_KEYS, "left")
        .fillna(0, ["count"])
    )
    return periods.groupBy("month").agg(*bound_exprs, *count_exprs).drop("month")


def active_snapshot(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Join last month's active, closing-base subscriptions on covered plans to their products.

    Neither source is deduplicated, so duplicates fan out in the join.
    """
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    snapshot = membership.active_rows(
        edition.last_month_subscriptions, edition.products, settings
    )
    return snapshot.select(
        "instance_id", ACCOUNT, SIM_NAME, "installed_at", *COMBINATION_COLUMNS
    )


def exact_size_groups(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return last month's attribute combinations with exactly ``group_size`` SIM rows."""
    return Edition(spark, sources, settings).combinations.drop("month")


def group_members(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return the SIMs of qualifying groups with their plan attributes, sorted by group.

    A member appears once per matching account row and qualifying combination.
    """
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    join_keys = membership.plan_key()
    return (
        membership.active_rows(
            edition.last_month_subscriptions, edition.products, settings
        )
        .join(edition.combinations.select(join_keys), join_keys)
        .join(edition.accounts, ACCOUNT)
        .select(*COMBINATION_COLUMNS, SIM_NAME, "installed_at")
        # The secondary sort key lets the range partitioner split a very large group.
        .orderBy("group_id", SIM_NAME)
    )


def positions_by_period(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return pings in the report months, labelled with their UTC month and period."""
    return Edition(spark, sources, settings).pings


def tag_positions(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Tag installed members' pings with their group, using last month's membership throughout."""
    return Edition(spark, sources, settings).tagged


def pairs_within(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return all ordered ping pairs of different SIMs within the band, per group and period."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    matched_pings = edition.matches.join_to(edition.pings)
    pairs = pairing.band_join(matched_pings, GROUP_PERIOD_KEYS, settings.band_minutes)
    pairs = pairing.in_both_directions(pairs, GROUP_PERIOD_KEYS)
    return pairing.with_band_bounds(pairs, settings.band_minutes)


def pair_metrics(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each distinct pair's time gap, distance and map points, higher SIM id first."""
    settings = settings or ReportSettings()
    pairs = pairing.with_map_columns(
        Edition(spark, sources, settings).pairs, settings.band_minutes
    )
    return pairs.select(*GROUP_PERIOD_KEYS, *PAIR_COLUMNS, *METRIC_COLUMNS)


def representative_pair(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Select one pair per group and period, by highest SIM id and then smallest time gap."""
    return Edition(spark, sources, settings, text_ids=True).report


def custom_pair_report(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the report with custom settings.

    Defaults to last month's run with three-SIM groups, weekly periods and a 30-minute band.
    """
    settings = settings or replace(ReportSettings().months_later(-1), **WEEKLY_TRIPLES)
    return representative_pair(spark, sources, settings)


def point_in_time_report(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the report from each month's own snapshot so that reassigned SIMs pair correctly."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    subscriptions = membership.filter_months(
        edition.subscriptions, settings.first_month, settings.run_month
    )
    snapshots = membership.counted_active_rows(
        subscriptions, edition.products, settings
    )
    qualifying = membership.qualifying_rows(
        snapshots, edition.accounts, settings.group_size
    )
    members = Lookup(membership.installed_sims(qualifying, ["group_id", "month"]))
    return edition.choose_pairs(members.join_to(edition.pings, [SIM, "month"]))


def scap_pair_report(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the report for groups with only a scap id, which the main report excludes."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    group_key = "scap_instance_id"
    ungrouped = edition.snapshot.where(isnull("group_id"))
    qualifying = membership.qualifying_rows(
        ungrouped, edition.accounts, settings.group_size, group_key
    )
    members = Lookup(membership.installed_sims(qualifying, [group_key]))
    return edition.choose_pairs(
        members.join_to(edition.pings), [group_key, *PERIOD_KEYS]
    )
