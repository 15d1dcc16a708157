"""SIM usage and data quality analyses for the position feed behind the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    last_day,
    trunc,
    when,
)

from consort.functions.text import extract_first_number, parse_sim_id
from consort.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    midnight,
    utc_month,
    to_whole_units,
)
from consort.operators import presence, quantiles
from consort.operators.changes import compare_versions
from consort.operators.loads import loaded_before
from consort.operators.lookups import Lookup
from consort.operators.pairing import GROUP_PERIOD_KEYS, PAIR_COLUMNS
from consort.operators.periods import PERIOD_KEYS, label_periods
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import SIM, SIM_NAME, TIME
from consort.sources.scratch import checkpointed


def refresh_late_changes(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return report rows added or replaced by late pings, loaded since the 1st of the month."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    is_on_time = loaded_before(midnight(settings.run_month))
    affected_keys = Lookup(
        edition.tagged_with_loads.where(~is_on_time)
        .select(GROUP_PERIOD_KEYS)
        .distinct()
    )
    pings = checkpointed(
        affected_keys.join_to(edition.tagged_with_loads, GROUP_PERIOD_KEYS)
    )
    old_pairs = edition.choose_pairs(pings.where(is_on_time))
    new_pairs = edition.choose_pairs(pings)
    changes = compare_versions(old_pairs, new_pairs, GROUP_PERIOD_KEYS, PAIR_COLUMNS)
    return changes.where(col("change_type") != "kept").select(
        *GROUP_PERIOD_KEYS,
        when(isnull("old"), "added").otherwise("replaced").alias("change_type"),
        col("old.between_two_accessid_minutes").alias("old_minutes"),
        col("old.distance_miles").alias("old_miles"),
        col("new.between_two_accessid_minutes").alias("new_minutes"),
        col("new.distance_miles").alias("new_miles"),
    )


def arrival_delay_profile(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Measure each period's completeness by the 1st and the 9th, with exact delays in seconds."""
    settings = settings or ReportSettings()
    pings = label_periods(Edition(spark, sources, settings).loaded_positions, settings)
    delays = pings.where(col("loaded_at") >= col(TIME)).withColumn(
        "delay", to_whole_units(micros_between(TIME, "loaded_at"), SECOND)
    )
    cutoff_days = {"by_first": 1, "by_ninth": 9}
    arrival_counts = [
        count_if(loaded_before(midnight(date_add(last_day("month"), day)))).alias(name)
        for name, day in cutoff_days.items()
    ]
    return (
        quantiles.cumulative_counts(delays, PERIOD_KEYS, "delay", *arrival_counts)
        .groupBy(PERIOD_KEYS)
        .agg(
            F.sum("count").alias("pings"),
            *[F.sum(name).alias(name) for name in cutoff_days],
            quantiles.percentile("delay", 50).alias("median_delay"),
            quantiles.percentile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def sim_id_reconciliation(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Check whether each member's pings go unmatched because of an id format mismatch."""
    edition = Edition(spark, sources, settings)
    ping_counts = edition.pings.groupBy(SIM).agg(count("*").alias("pings"))
    reporting_sims = ping_counts.select(
        col(SIM).cast("string").alias("repaired_name"), "pings"
    )
    outcome = (
        when(isnull("repaired_name"), "unreadable")
        .when(col("pings") == 0, "silent")
        .when(col(SIM_NAME) == col("repaired_name"), "matched")
        .otherwise("repairable")
    )
    return (
        edition.member_names.withColumn("repaired_name", extract_first_number(SIM_NAME))
        .join(reporting_sims, "repaired_name", "left")
        .fillna(0, ["pings"])
        .select(
            "group_id", SIM_NAME, "repaired_name", "pings", outcome.alias("outcome")
        )
    )


def unsubscribed_usage(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Find SIMs that sent positions in a month in which they had no active subscription."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    usage = (
        edition.pings.where(isnotnull(SIM))
        .groupBy(SIM, "month")
        .agg(
            count("*").alias("pings"),
            F.min(TIME).alias("first_ping"),
            F.max(TIME).alias("last_ping"),
        )
    )
    subscription_status = edition.subscriptions.groupBy(
        parse_sim_id(SIM_NAME).alias(SIM), trunc("view_month", "month").alias("month")
    ).agg(bool_or(col("status").eqNullSafe(settings.status)).alias("active"))
    sim_window = Window.partitionBy(SIM)
    reason = (
        when(isnotnull("active"), "not_active")
        .when(count("active").over(sim_window) > 0, "not_listed")
        .otherwise("unknown")
    )
    last_active = F.max(when(col("active"), col("month"))).over(
        sim_window.orderBy("month")
    )
    return (
        usage.join(subscription_status, [SIM, "month"], "full")
        .withColumns({"reason": reason, "last_active_month": last_active})
        .where(isnotnull("pings") & ~col("active").eqNullSafe(True))
        .select(
            SIM,
            "month",
            "reason",
            "pings",
            "first_ping",
            "last_ping",
            "last_active_month",
        )
    )


def member_silences(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    longer_than_hours: int = 240,
) -> DataFrame:
    """Find long gaps in each member's pings during the report months."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    start = midnight(settings.first_month)
    end = midnight(settings.run_month)
    pings = edition.tagged.select(
        "group_id", col(SIM).cast("string").alias(SIM_NAME), TIME
    )
    # Add sentinel pings at both ends of the range to detect leading and trailing gaps too.
    sentinels = edition.member_names.withColumn(TIME, explode(array(start, end)))
    gaps = presence.find_gaps(
        pings.unionByName(sentinels), ["group_id", SIM_NAME], longer_than_hours * HOUR
    )
    return gaps.withColumns(
        {
            "silent_hours": to_whole_units(
                micros_between("silent_from", "silent_until"), HOUR
            ),
            "ongoing": col("silent_until") == end,
        }
    )


def simultaneous_use(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Measure how long a group's SIMs were online at once, to tell backup from parallel use."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    intervals = presence.online_intervals(edition.tagged, edition.pings.count())
    overlap_micros = when(col("sims") > 1, col("micros")).otherwise(0)
    return (
        intervals.where(col("started_at") < midnight(settings.run_month))
        .groupBy("group_id", utc_month("started_at").alias("month"))
        .agg(
            (F.sum("micros") / SECOND).alias("online_seconds"),
            (F.sum(overlap_micros) / SECOND).alias("shared_seconds"),
            F.max("sims").alias("peak_sims"),
        )
    )
