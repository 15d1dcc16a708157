"""Geospatial column expressions based on a spherical Earth model."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    format_string,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

# Mean Earth radius and the meters-to-miles factor used for all published distances.
EARTH_RADIUS_METERS = 6371008.8
MILES_PER_METER = 0.00062137

EARTH_RADIUS_MILES = EARTH_RADIUS_METERS * MILES_PER_METER
MILES_PER_DEGREE = math.radians(EARTH_RADIUS_MILES)
AXES = ("x", "y", "z")


class Position(NamedTuple):
    """A longitude and a latitude, in degrees east and north."""

    longitude: Column
    latitude: Column


def position_from_columns(suffix: str = "") -> Position:
    """Build a position from the ``longitude<suffix>`` and ``latitude<suffix>`` columns."""
    return Position(col(f"longitude{suffix}"), col(f"latitude{suffix}"))


def position_from_struct(struct: str) -> Position:
    """Build a position from the ``longitude`` and ``latitude`` fields of a struct column."""
    return Position(col(f"{struct}.longitude"), col(f"{struct}.latitude"))


def is_valid(point: Position) -> Column:
    """Return whether both coordinates are finite and the latitude is in [-90, 90]. Never null."""
    # Spark sorts NaN above infinity, so NaN fails both comparisons.
    in_range = (F.abs(point.latitude) <= 90) & (F.abs(point.longitude) < math.inf)
    return coalesce(in_range, lit(False))


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude to [-180, 180). Values already in range are unchanged."""
    angle = degrees % 360
    return (
        when(angle >= 180, angle - 360).when(angle < -180, angle + 360).otherwise(angle)
    )


def haversine_meters(a: Position, b: Position) -> Column:
    """Return the great-circle (haversine) distance in meters between two valid positions."""
    sin_half_dlat = sin(radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = sin(radians(b.longitude - a.longitude) / 2)
    cos_lat_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    # For antipodal points, rounding error can push the haversine above 1, where asin is undefined.
    half_angle = nanvl(asin(sqrt(haversine)), lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_METERS)


def haversine_miles(a: Position, b: Position) -> Column:
    """Return great-circle miles between two valid positions; null if any coordinate is null."""
    return haversine_meters(a, b) * MILES_PER_METER


def haversine_miles_if_valid(a: Position, b: Position) -> Column:
    """Return great-circle miles between two raw positions; null if either is invalid."""
    return when(is_valid(a) & is_valid(b), haversine_miles(a, b))


def to_wkt_point(point: Position) -> Column:
    """Format a position as WKT ``POINT(lon lat)`` with six decimals; null if it is invalid."""
    longitude = when(point.longitude == 180, 180.0).otherwise(
        wrap_longitude(point.longitude)
    )
    # Adding zero normalizes -0.0 to 0.0.
    wkt = format_string("POINT(%.6f %.6f)", longitude + 0.0, point.latitude + 0.0)
    return when(is_valid(point), wkt)


def interpolate(start: Position, end: Position, fraction: Column) -> Position:
    """Linearly interpolate both coordinates a ``fraction`` of the way from ``start`` to ``end``.

    Longitude follows the shorter arc, going west on a tie. The resulting longitude is not
    wrapped.
    """
    return Position(
        start.longitude + wrap_longitude(end.longitude - start.longitude) * fraction,
        start.latitude + (end.latitude - start.latitude) * fraction,
    )


def unit_vector(point: Position) -> dict[str, Column]:
    """Convert a position to a Cartesian unit vector, keyed by axis.

    Vectors avoid discontinuities at the antimeridian and the poles.
    """
    longitude = radians(point.longitude)
    latitude = radians(point.latitude)
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def grid_cell(point: Position, cell_degrees: Column | int) -> dict[str, Column]:
    """Return the south-west corner of the square grid cell containing a valid position.

    The North Pole is assigned to the cell south of it.
    """
    south = least(floor(point.latitude), lit(89))
    west = floor(wrap_longitude(point.longitude))
    return {
        "cell_west": west - pmod(west, lit(cell_degrees)),
        "cell_south": south - pmod(south, lit(cell_degrees)),
    }
