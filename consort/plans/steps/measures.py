"""Steps that compute time gaps, distances and map points for ping pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from consort.functions.geo import (
    MILES_PER_METER,
    haversine_meters,
    to_wkt_point,
    position_from_columns,
)
from consort.functions.times import HOUR, MINUTE, micros_between, to_whole_units
from consort.operators.pairing import GROUP_PERIOD_KEYS, PAIR_COLUMNS, pair_gap
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_source

PAIR_TIME_COLUMNS = [
    "group_id",
    "objectid_t1",
    "noted_datetime_t1",
    "objectid_t2",
    "noted_datetime_t2",
]


def elapsed_units(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each reported pair's signed time difference (t1 - t2) in whole hours and minutes."""
    elapsed_micros = micros_between("noted_datetime_t2", "noted_datetime_t1")
    return Edition(spark, sources, settings).report.select(
        *PAIR_TIME_COLUMNS,
        to_whole_units(elapsed_micros, HOUR).alias("elapsed_hours"),
        to_whole_units(elapsed_micros, MINUTE).alias("elapsed_minutes"),
    )


def absolute_gap(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each reported pair's exact gap, used in the band check, and its gap in minutes."""
    pairs = Edition(spark, sources, settings).report
    return pairs.select(
        *PAIR_TIME_COLUMNS,
        pair_gap().alias("gap_micros"),
        "between_two_accessid_minutes",
    )


def geo_points(spark: SparkSession, sources: Sources) -> DataFrame:
    """Add a WKT point to each ping, or null if its position is invalid."""
    return read_source(spark, sources, "positions").withColumn(
        "geopoint", to_wkt_point(position_from_columns())
    )


def geo_distance(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Compute the great-circle distance in metres for reported pairs with two valid positions."""
    meters = haversine_meters(
        position_from_columns("_t1"), position_from_columns("_t2")
    ).alias("distance_meters")
    valid_pairs = Edition(spark, sources, settings).report.where(
        isnotnull("distance_miles")
    )
    return valid_pairs.select(*GROUP_PERIOD_KEYS, *PAIR_COLUMNS, meters)


def meters_to_miles(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return the distance in metres and miles for reported pairs with two valid positions."""
    miles = (col("distance_meters") * MILES_PER_METER).alias("distance_miles")
    return geo_distance(spark, sources, settings).select(
        *PAIR_TIME_COLUMNS, "distance_meters", miles
    )
