"""Track comparisons between a group's SIMs that do not require simultaneous pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from consort.functions.geo import (
    haversine_miles,
    position_from_columns,
    position_from_struct,
)
from consort.functions.times import HOUR, SECOND, micros_between
from consort.operators.pairing import GROUP_PERIOD_KEYS, PARTNER
from consort.operators.partners import with_nearest_partner, with_partner_positions
from consort.operators.periods import PERIOD_KEYS
from consort.operators.ranking import top_n_per_key
from consort.operators.routes import route_offsets
from consort.operators.tracks import INBOUND, TOP_SPEED_MPH
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed

# Tolerance for floating-point error from interpolation where two tracks coincide.
NEGLIGIBLE_MILES = 0.0001


def nearest_partner_fix(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Match each member fix to the partner fix nearest in time, with no limit on the gap."""
    group_fixes = Edition(spark, sources, settings).member_fixes_by("group_id")
    return with_nearest_partner(group_fixes).select(
        "group_id",
        SIM,
        TIME,
        col(f"partner.{SIM}").alias(PARTNER),
        col(f"partner.{TIME}").alias("partner_timestamp"),
        (micros_between(TIME, f"partner.{TIME}") / SECOND).alias("gap_seconds"),
        haversine_miles(position_from_columns(), position_from_struct("partner")).alias(
            "distance_miles"
        ),
    )


def interpolated_separation(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    max_span_hours: int = 6,
) -> DataFrame:
    """Compute the distance from each fix to the partner's interpolated position at that time.

    Interpolation corrects for the distance travelled between pings.
    """
    tracks = Edition(spark, sources, settings).member_fixes_by("group_id", SIM)
    miles = haversine_miles(position_from_columns(), position_from_columns("_partner"))
    return with_partner_positions(tracks, max_span_hours * HOUR).select(
        "group_id",
        SIM,
        TIME,
        PARTNER,
        (col("span") / SECOND).alias("span_seconds"),
        when(miles < NEGLIGIBLE_MILES, 0.0).otherwise(miles).alias("distance_miles"),
    )


def member_period_travel(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Compare each member's distance travelled per period with the maximum among its partners.

    The distances should match for SIMs on the same vessel.
    """
    keys = ["group_id", SIM, *PERIOD_KEYS]
    tracks = Edition(spark, sources, settings).member_fixes_by(*keys)
    exceeds_max_speed = INBOUND.mph > TOP_SPEED_MPH
    travel_stats = checkpointed(
        tracks.neighbours(col("fix"), previous=-1)
        .rows.groupBy(keys)
        .agg(
            count("*").alias("fixes"),
            F.sum(when(~exceeds_max_speed, INBOUND.miles).otherwise(0.0)).alias(
                "travelled_miles"
            ),
            count_if(exceeds_max_speed).alias("skipped_legs"),
        )
    )
    miles = col("travelled_miles")
    top_distances = (
        top_n_per_key(travel_stats, GROUP_PERIOD_KEYS, [miles.desc()], count=2)
        .groupBy(GROUP_PERIOD_KEYS)
        .agg(
            F.max(miles).alias("most"),
            when(count("*") > 1, F.min(miles)).alias("next_most"),
        )
    )
    max_partner_miles = when(miles < col("most"), col("most")).otherwise(
        col("next_most")
    )
    joined = travel_stats.join(top_distances, GROUP_PERIOD_KEYS)
    return joined.select(
        *travel_stats.columns, max_partner_miles.alias("partner_miles")
    )


def pair_route_distance(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Compute route distances for each SIM pair per group and period, ignoring timestamps.

    Each fix is measured against the other SIM's nearest fix. The maximum of these offsets is the
    Hausdorff distance between the two routes.
    """
    routes = Edition(spark, sources, settings).member_fixes_by(*GROUP_PERIOD_KEYS, SIM)
    offsets = route_offsets(routes.rows, GROUP_PERIOD_KEYS)
    is_higher_sim = col(SIM) > col(PARTNER)
    fix_count = col("fixes")
    return offsets.groupBy(
        *GROUP_PERIOD_KEYS,
        greatest(SIM, PARTNER).alias("objectid_t1"),
        least(SIM, PARTNER).alias("objectid_t2"),
    ).agg(
        F.sum(when(is_higher_sim, fix_count)).alias("fixes_t1"),
        F.sum(when(~is_higher_sim, fix_count)).alias("fixes_t2"),
        F.min("offset_miles").alias("min_miles"),
        (F.sum(col("offset_miles") * fix_count) / F.sum(fix_count)).alias("mean_miles"),
        F.max("offset_miles").alias("max_miles"),
    )
