"""Column expressions that classify a pair by its ``distance_miles``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

from consort.settings import ReportSettings

DISTANCE_BANDS = ["together", "near", "far", "unknown"]


def is_far(settings: ReportSettings) -> Column:
    """Return whether the SIMs are too far apart to share a vessel; null if the distance is null."""
    return col("distance_miles") > settings.far_miles


def is_together(settings: ReportSettings) -> Column:
    """Return whether the SIMs are co-located; null if the distance is null."""
    return col("distance_miles") <= settings.together_miles


def distance_band(settings: ReportSettings) -> Column:
    """Classify the distance as one of :data:`DISTANCE_BANDS`."""
    return (
        when(isnull("distance_miles"), "unknown")
        .when(is_together(settings), "together")
        .when(is_far(settings), "far")
        .otherwise("near")
    )
