"""Validate and deduplicate raw pings into *fixes*: one valid position per SIM and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    struct,
    when,
)

from consort.functions.geo import is_valid, position_from_columns, wrap_longitude
from consort.functions.times import midnight
from consort.operators.ranking import top_n_per_key
from consort.operators.sequences import Sequences
from consort.operators.skew import Sampler, draw
from consort.sources.schemas import SIM, TIME

# A receiver that has lost its clock reports dates in 1980.
EARLIEST_DAY = date(2000, 1, 1)


def rejection_reason() -> Column:
    """Return the reason for the first validation check that a ping fails, or null if it is valid."""
    time = col(TIME)
    bad_time = (
        time.isNull() | (time < midnight(EARLIEST_DAY)) | (time > col("loaded_at"))
    )
    no_gps_lock = (col("longitude") == 0) & (col("latitude") == 0)
    return (
        when(isnull(SIM), "no_sim")
        .when(bad_time, "bad_time")
        .when(~is_valid(position_from_columns()) | no_gps_lock, "bad_coordinates")
    )


def accepted_pings(positions: DataFrame) -> DataFrame:
    """Return the pings that pass validation, unchanged and including duplicates."""
    return positions.where(rejection_reason().isNull())


def rejected_pings(positions: DataFrame) -> DataFrame:
    """Return the pings that fail validation, with an added ``reason`` column."""
    return positions.withColumn("reason", rejection_reason()).where(isnotnull("reason"))


def dedup_order() -> list[Column]:
    """Return the sort order for duplicate pings. A later load is a correction and sorts first."""
    return [desc_nulls_last("loaded_at"), asc("longitude"), asc("latitude")]


def with_wrapped_longitude(pings: DataFrame) -> DataFrame:
    """Normalise longitudes reported from 0 to 360 into [-180, 180)."""
    return pings.withColumn("longitude", wrap_longitude(col("longitude")))


def to_fixes(positions: DataFrame, keys: Sequence[str] = (SIM,)) -> DataFrame:
    """Deduplicate valid pings by key (SIM by default) and timestamp, preserving other columns."""
    deduplicated_df = top_n_per_key(
        accepted_pings(positions), [*keys, TIME], dedup_order()
    )
    return with_wrapped_longitude(deduplicated_df)


def fixes_in_order(
    positions: DataFrame, keys: Sequence[str] = (SIM,), probe: Sampler | None = None
) -> Sequences:
    """Return the fixes in time order per key, each also packed into a ``fix`` struct column.

    With the default key these are the SIMs' tracks. Where a key spans several SIMs, fixes with
    the same timestamp are ordered by SIM.
    """
    order_cols = [TIME] if SIM in keys else [TIME, SIM]
    # Estimate key sizes from unvalidated pings, so that scan can skip coordinates and load times.
    probe = probe or partial(draw, positions.select(*keys, TIME).dropna())
    return (
        Sequences.of(accepted_pings(positions), keys, *order_cols, probe=probe)
        .without_ties(dedup_order())
        .drop("loaded_at")
        .with_columns(longitude=wrap_longitude(col("longitude")))
        .with_columns(fix=struct(*order_cols, "longitude", "latitude"))
    )
