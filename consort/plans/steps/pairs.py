"""Steps that build ranked pairs from pings."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from consort.functions.times import is_on_dates
from consort.operators import pairing
from consort.operators.pairing import (
    FIRST_PING_COLUMNS,
    GROUP_PERIOD_KEYS,
    PING_COLUMNS,
)
from consort.operators.ranking import top_n_per_key
from consort.operators.representative import pair_sort_order, with_pair_rank
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import SIM, TIME


def id_to_string(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count pings per SIM and cast its id to the string a subscription must match exactly."""
    counts = (
        read_source(spark, sources, "positions")
        .groupBy(SIM)
        .agg(count("*").alias("pings"))
    )
    return counts.withColumn("sim_text", col(SIM).cast("string"))


def join_cast_key(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Join pings from all dates to installed members by SIM id as a string, adding the group."""
    edition = Edition(spark, sources, settings)
    return edition.members.join_to(edition.positions)


def project_rename(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Rename member ping columns to the report's names for the first side of a pair."""
    aliased_cols = pairing.alias_columns(
        ["group_id", *PING_COLUMNS], ["group_id_t1", *FIRST_PING_COLUMNS]
    )
    return Edition(spark, sources, settings).tagged.select(aliased_cols)


def project_extend(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return member pings as a pair's first side, with the band bounds used to match partners."""
    settings = settings or ReportSettings()
    return pairing.with_band_bounds(
        project_rename(spark, sources, settings), settings.band_minutes
    )


def shift_minutes(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Compute the time band bounds for every ping, including those of non-members."""
    settings = settings or ReportSettings()
    pings = read_source(spark, sources, "positions").select(SIM, TIME)
    return pairing.with_band_bounds(pings, settings.band_minutes, about=TIME)


def reuse_relation(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count each member's pings and those of the other SIMs in its group, per period."""
    member_pings = Edition(spark, sources, settings).tagged
    sim_counts = member_pings.groupBy(*GROUP_PERIOD_KEYS, SIM).agg(
        count("*").alias("pings")
    )
    group_counts = sim_counts.groupBy(GROUP_PERIOD_KEYS).agg(
        F.sum("pings").alias("group_pings")
    )
    partner_pings = (col("group_pings") - col("pings")).alias("partner_pings")
    return sim_counts.join(group_counts, GROUP_PERIOD_KEYS).select(
        *sim_counts.columns, partner_pings
    )


def join_interval(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Pair ping times of a group's SIMs within the band, including across period boundaries."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    matched_pings = edition.matches.join_to(edition.pings.select(SIM, TIME))
    return pairing.band_join(
        matched_pings, ["group_id"], settings.band_minutes, distinct=True
    )


def rank_pairs(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Rank the distinct pairs within each group and period."""
    return with_pair_rank(
        Edition(spark, sources, settings).pairs, GROUP_PERIOD_KEYS, "group_id_rank"
    )


def top1_per_group(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Select the top pair per group and period from all pairs: the report, unoptimized."""
    return top_n_per_key(
        Edition(spark, sources, settings).pairs, GROUP_PERIOD_KEYS, pair_sort_order()
    )


def union_periods(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the report as a union of independent runs, one per period number."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    period_dates = defaultdict(list)
    for day_offset in range((settings.run_month - settings.first_month).days):
        day = settings.first_month + timedelta(days=day_offset)
        period_dates[bisect_left(settings.period_cuts, day.day)].append(day)
    return reduce(
        DataFrame.union,
        [
            edition.report_of(is_on_dates(TIME, dates))
            for dates in period_dates.values()
        ],
    )
