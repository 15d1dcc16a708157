"""Identify SIMs that travel together, based on their positions rather than their subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from consort.operators.components import connected_components
from consort.operators.encounters import daily_encounters
from consort.operators.fixes import to_fixes
from consort.operators.lookups import Lookup
from consort.operators.periods import filter_report_months
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM
from consort.sources.scratch import checkpointed

SIM_PAIR_KEYS = ["high_accessid", "low_accessid"]


def close_encounters(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Find each day's SIM pairs that were within half a mile and an hour of each other."""
    settings = settings or ReportSettings()
    positions = filter_report_months(read_loaded_positions(spark, sources), settings)
    return daily_encounters(to_fixes(positions))


def usual_companion(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Find the SIM each reporting member encountered on the most days, and flag group partners.

    Ties are broken in favour of a member of the same group, then the highest id.
    """
    edition = Edition(spark, sources, settings)
    companion_col = "companion_accessid"
    both_directions = explode(
        create_map(*SIM_PAIR_KEYS, *reversed(SIM_PAIR_KEYS))
    ).alias(SIM, companion_col)
    encounter_days = (
        close_encounters(spark, sources, settings).groupBy(SIM_PAIR_KEYS).count()
    )
    reporting_members = Lookup(edition.tagged.select("group_id", SIM).distinct())
    partners = _broadcast_if_small(edition.members).select(
        "group_id", col(SIM).alias(companion_col)
    )
    is_partner = isnotnull("listed")
    top_companion = F.max(
        struct("count", is_partner.alias("is_partner"), companion_col)
    )
    # Encounter pairs grow faster than the fleet, so the members are the side to broadcast. An outer
    # join cannot broadcast its preserved side, so the union retains members with no encounters.
    return (
        encounter_days.select(both_directions, "count")
        .join(_broadcast_if_small(reporting_members), SIM)
        .join(
            partners.withColumn("listed", lit(True)),
            ["group_id", companion_col],
            "left",
        )
        .unionByName(reporting_members.rows, allowMissingColumns=True)
        .groupBy("group_id", SIM)
        .agg(
            top_companion[companion_col].alias(companion_col),
            coalesce(top_companion["count"], lit(0)).alias("companion_days"),
            when(
                top_companion[companion_col].isNotNull(), top_companion["is_partner"]
            ).alias("is_partner"),
            F.max(when(is_partner, col("count")).otherwise(0)).alias("partner_days"),
        )
    )


def co_travel_clusters(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    min_days: int = 3,
) -> DataFrame:
    """Cluster SIMs by vessel each month, as connected components of repeated encounters."""
    edges = checkpointed(
        close_encounters(spark, sources, settings)
        .groupBy(trunc("encounter_date", "month").alias("month"), *SIM_PAIR_KEYS)
        .count()
        .where(col("count") >= min_days)
        .select(
            *[struct("month", col(key).alias(SIM)).alias(key) for key in SIM_PAIR_KEYS]
        )
    )
    degrees = (
        edges.select(explode(array(*SIM_PAIR_KEYS)).alias("node"))
        .groupBy("node")
        .count()
    )
    return (
        connected_components(edges)
        .join(degrees, "node")
        .select(
            "node.*",
            col(f"component.{SIM}").alias("cluster_id"),
            col("size").alias("cluster_size"),
            col("count").alias("links"),
        )
    )


def _broadcast_if_small(table: Lookup) -> DataFrame:
    return broadcast(table.rows) if table.is_small else table.rows
