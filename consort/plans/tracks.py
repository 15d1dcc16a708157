"""Per-SIM track analytics: legs, GPS faults, stops and anchorage clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from consort.functions.times import utc_month
from consort.operators import tracks
from consort.operators.anchorages import stops_in_anchorages
from consort.operators.fixes import fixes_in_order, rejection_reason
from consort.operators.pairing import PING_COLUMNS
from consort.operators.thinning import thin_tracks
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME


def track_legs(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute time, distance and speed between each SIM's consecutive fixes, with no gap limit."""
    return tracks.legs(fixes_in_order(read_loaded_positions(spark, sources)))


def suspect_fixes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return GPS spikes and frozen fixes, which make SIMs on the same vessel appear far apart."""
    flagged = tracks.with_faults(fixes_in_order(read_loaded_positions(spark, sources)))
    return flagged.rows.where(isnotnull("reason")).select(*PING_COLUMNS, "reason")


def receiver_quality(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count each SIM's pings by quality category to identify terminals that need repair.

    The category counts sum to ``pings``, and ``sound_share`` is the fraction of valid pings.
    """
    positions = read_loaded_positions(spark, sources)
    reason = col("reason")

    def count_by_reason(*reasons: str) -> list[Column]:
        return [count_if(reason == name).alias(name) for name in reasons]

    pings = positions.withColumn("reason", rejection_reason()).groupBy(SIM)
    pings = pings.agg(
        count("*").alias("pings"), *count_by_reason("bad_time", "bad_coordinates")
    )
    fixes = tracks.with_faults(fixes_in_order(positions)).rows.groupBy(SIM)
    fixes = fixes.agg(
        *count_by_reason("spike", "frozen"), count_if(reason.isNull()).alias("sound")
    )
    classified_count = sum(
        map(col, ["bad_time", "bad_coordinates", "spike", "frozen", "sound"])
    )
    return (
        pings.where(isnotnull(SIM))
        .join(fixes, SIM, "left")
        .fillna(0)
        .withColumn("repeated", col("pings") - classified_count)
        .withColumn("sound_share", col("sound") / col("pings"))
    )


def track_stops(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the location and duration of each SIM's stops."""
    return tracks.stops(fixes_in_order(read_loaded_positions(spark, sources)))


def simplify_tracks(
    spark: SparkSession, sources: Sources, tolerance_miles: float = 1.0
) -> DataFrame:
    """Simplify each SIM's monthly track for map display, staying within tolerance of every fix."""
    positions = read_loaded_positions(spark, sources).withColumn(
        "month", utc_month(TIME)
    )
    return thin_tracks(fixes_in_order(positions, [SIM, "month"]), tolerance_miles)


def anchorage_clusters(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find harbours and anchorages by clustering connected grid cells with frequent stops."""
    return (
        stops_in_anchorages(track_stops(spark, sources))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.max("cells").alias("cells"),
            count("*").alias("stops"),
            count_distinct(SIM).alias("sims"),
        )
    )
