"""Track simplification using the top-down time-ratio algorithm (Meratnia and de By, 2004).

Each *segment* between two retained fixes is split at the fix farthest from its time-interpolated
position, until no error exceeds the tolerance. Segments too long for one task are split in Spark,
and all shorter ones are finished in NumPy.

On a zigzag, the standard algorithm splits off only one fix per iteration. So after eight
consecutive *unbalanced* splits, each leaving over two thirds of a long segment, it is split at the
max-error fix of its middle third if that error is near the overall maximum, and after twenty
unconditionally. The iteration count is then logarithmic in track length, at the cost of one split
in twenty whose error is not near the maximum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from consort.functions import geo
from consort.functions.geo import EARTH_RADIUS_MILES
from consort.functions.times import micros_between
from consort.operators.pairing import PING_COLUMNS
from consort.operators.sequences import Sequences
from consort.operators.skew import slice_rows
from consort.sources.schemas import TIME
from consort.sources.scratch import staged

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A segment is only four numeric arrays, so a task can hold this many slices of it.
_SLICES_PER_SEGMENT = 10

# Errors are quantized to this resolution so that Spark and NumPy see the same ties.
_STEPS_PER_MILE = 1e7

_UNBALANCED_SPLITS_SOFT_LIMIT = 8
_MAX_UNBALANCED_SPLITS = 20
_LONG_SEGMENT_LEGS = 64
_NEAR_MAX_ERROR_RATIO = 0.9

Numbers = TypeVar("Numbers", Column, np.ndarray)


def thin_tracks(tracks: Sequences, tolerance_miles: float) -> DataFrame:
    """Simplify tracks and return the retained fixes, regardless of track size or partitioning."""

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fixes in _rebatch_by_segment(batches):
            keep_mask = fixes_to_keep(
                fixes[TIME].cast(pa.int64()).to_numpy(),
                fixes["longitude"].to_numpy(),
                fixes["latitude"].to_numpy(),
                fixes["is_last"].to_numpy(),
                tolerance_miles,
                fixes["lopsided"].to_numpy(),
            )
            yield from fixes.filter(keep_mask).select(PING_COLUMNS).to_batches()

    def simplify_segments(fixes: DataFrame, segment_keys: list[str]) -> DataFrame:
        # The window leaves each segment's fixes contiguous and sorted, as simplify_batches needs.
        is_last = (
            lead(TIME).over(Window.partitionBy(*segment_keys).orderBy(TIME)).isNull()
        )
        segments = fixes.select(*PING_COLUMNS, "lopsided", is_last.alias("is_last"))
        return segments.mapInArrow(simplify_batches, fixes.select(PING_COLUMNS).schema)

    simplified = simplify_segments(
        tracks.calm.withColumn("lopsided", lit(0)), tracks.keys
    )
    if tracks.busy is None:
        return simplified
    numbered = tracks.running_total(lit(1), "place", "places").busy
    segments = _split_long_segments(numbered, tracks.keys, tolerance_miles)
    return simplified.union(
        simplify_segments(segments, [*tracks.keys, "start"]).distinct()
    )


def _split_long_segments(
    fixes: DataFrame, keys: list[str], tolerance_miles: float
) -> DataFrame:
    """Split tracks until each segment fits in one task or simplifies to its endpoints.

    A segment is identified by ``keys`` and its ``start``. A boundary fix belongs to both segments.
    """
    max_segment_rows = _SLICES_PER_SEGMENT * slice_rows(fixes.sparkSession)
    columns = list(dict.fromkeys([*keys, *PING_COLUMNS, "place"]))
    segment_keys = [*keys, "start"]
    index = col("place")
    fix = struct("place", *PING_COLUMNS[1:])
    start = col("start")
    end = col("end")
    unbalanced_splits = col("lopsided")
    num_legs = end["place"] - start["place"]
    offset = index - start["place"]

    time_ratio = try_divide(
        micros_between(start[TIME], TIME), micros_between(start[TIME], end[TIME])
    )
    interpolated = geo.interpolate(
        geo.position_from_struct("start"), geo.position_from_struct("end"), time_ratio
    )
    error = ceil(
        geo.haversine_miles(interpolated, geo.position_from_columns()) * _STEPS_PER_MILE
    )
    is_interior = (offset > 0) & (offset < num_legs)
    candidate = when(
        is_interior, struct(error.alias("error"), -index, fix.alias("fix"))
    )
    central_max = F.max(when(_is_central(offset, num_legs), candidate)).alias("central")
    aggregations = F.max(candidate).alias("worst"), central_max
    fits_in_task = num_legs < max_segment_rows
    exceeds_tolerance = col("worst.error") > tolerance_miles * _STEPS_PER_MILE

    is_near_max = col("central.error") >= _NEAR_MAX_ERROR_RATIO * col("worst.error")
    split_centrally = _should_split_centrally(unbalanced_splits, num_legs, is_near_max)
    split_fix = when(split_centrally, col("central.fix")).otherwise(col("worst.fix"))

    def build_subsegment(contains_fix: Column, first: Column, last: Column) -> Column:
        is_unbalanced = 3 * (last["place"] - first["place"]) > 2 * num_legs
        unbalanced_count = when(
            split_centrally & is_near_max, _UNBALANCED_SPLITS_SOFT_LIMIT
        )
        unbalanced_count = (
            unbalanced_count.when(is_unbalanced, unbalanced_splits + 1)
            .otherwise(0)
            .alias("lopsided")
        )
        return when(
            contains_fix,
            struct(first.alias("start"), last.alias("end"), unbalanced_count),
        )

    split_idx = split_fix["place"]
    subsegments = array(
        build_subsegment(index <= split_idx, start, split_fix),
        build_subsegment(index >= split_idx, split_fix, end),
    )
    fixes = staged(fixes.select(columns), "fixes")
    endpoints = fixes.groupBy(keys).agg(
        F.min(fix).alias("start"), F.max(fix).alias("end")
    )
    remaining = fixes.join(
        staged(endpoints.withColumn("lopsided", lit(0)), "ends"), keys
    )
    finished_parts = []
    while True:
        segments_to_split = (
            remaining.where(~fits_in_task)
            .groupBy(segment_keys)
            .agg(*aggregations)
            .where(exceeds_tolerance)
        )
        segments_to_split = staged(segments_to_split, "stretches")
        finished = remaining.join(segments_to_split, segment_keys, "anti").where(
            fits_in_task | ~is_interior
        )
        finished_parts.append(finished.select(*columns, "start", "lopsided"))
        if segments_to_split.isEmpty():
            return reduce(DataFrame.union, finished_parts)
        fixes_to_split = remaining.join(segments_to_split, segment_keys)
        remaining = staged(
            fixes_to_split.select(*columns, inline(array_compact(subsegments))), "fixes"
        )


def _should_split_centrally(
    unbalanced_splits: Numbers, num_legs: Numbers, is_near_max: Numbers
) -> Numbers:
    limit_reached = (
        unbalanced_splits >= _UNBALANCED_SPLITS_SOFT_LIMIT
    ) & is_near_max | (unbalanced_splits >= _MAX_UNBALANCED_SPLITS)
    return limit_reached & (num_legs >= _LONG_SEGMENT_LEGS)


def _is_central(offset: Numbers, num_legs: Numbers) -> Numbers:
    return (3 * offset >= num_legs) & (3 * offset <= 2 * num_legs)


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each one ends on a segment boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        segment_ends = np.flatnonzero(batch["is_last"].to_numpy(zero_copy_only=False))
        if segment_ends.size:
            yield pa.Table.from_batches([*pending, batch[: segment_ends[-1] + 1]])
            pending, batch = [], batch[segment_ends[-1] + 1 :]
        pending.append(batch)


def fixes_to_keep(
    micros: np.ndarray,
    longitude: np.ndarray,
    latitude: np.ndarray,
    is_last: np.ndarray,
    tolerance_miles: float,
    unbalanced_splits: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the fixes to retain from consecutive segments, each sorted by time.

    Args:
        is_last: True for the last fix of each segment.
        unbalanced_splits: For each fix, the number of consecutive unbalanced splits that produced
            its segment. Defaults to zero.
    """
    last = np.flatnonzero(is_last)
    first = np.concatenate([[0], last[:-1] + 1])
    keep_mask = is_last.copy()
    keep_mask[first] = True
    unbalanced_counts = (
        np.zeros_like(last) if unbalanced_splits is None else unbalanced_splits[last]
    )

    while (has_interior := last - first > 1).any():
        first, last, unbalanced_counts = (
            first[has_interior],
            last[has_interior],
            unbalanced_counts[has_interior],
        )
        interior_counts = last - first - 1
        offsets = np.cumsum(interior_counts) - interior_counts
        segment_idx = np.repeat(np.arange(interior_counts.size), interior_counts)
        interior_idx = (
            np.arange(segment_idx.size) - offsets[segment_idx] + first[segment_idx] + 1
        )

        errors = _errors(
            micros,
            longitude,
            latitude,
            interior_idx,
            first[segment_idx],
            last[segment_idx],
        )
        max_error = np.maximum.reduceat(errors, offsets)
        num_legs = last - first
        is_candidate = errors == max_error[segment_idx]
        reset_to_soft_limit = np.zeros(num_legs.size, bool)
        if _should_split_centrally(unbalanced_counts, num_legs, True).any():
            central_errors = np.where(
                _is_central(interior_idx - first[segment_idx], num_legs[segment_idx]),
                errors,
                -1,
            )
            central_max = np.maximum.reduceat(central_errors, offsets)
            is_near_max = central_max >= _NEAR_MAX_ERROR_RATIO * max_error
            split_centrally = _should_split_centrally(
                unbalanced_counts, num_legs, is_near_max
            )
            is_candidate = np.where(
                split_centrally[segment_idx],
                central_errors == central_max[segment_idx],
                is_candidate,
            )
            reset_to_soft_limit = split_centrally & is_near_max
        split_idx = np.minimum.reduceat(
            np.where(is_candidate, interior_idx, keep_mask.size), offsets
        )

        starts, ends = np.stack([first, split_idx]), np.stack([split_idx, last])
        is_unbalanced = 3 * (ends - starts) > 2 * num_legs
        unbalanced_counts = np.where(
            reset_to_soft_limit,
            _UNBALANCED_SPLITS_SOFT_LIMIT,
            (unbalanced_counts + 1) * is_unbalanced,
        )
        exceeds_tolerance = max_error > tolerance_miles * _STEPS_PER_MILE
        keep_mask[split_idx[exceeds_tolerance]] = True
        first, last, unbalanced_counts = (
            values[:, exceeds_tolerance].ravel()
            for values in (starts, ends, unbalanced_counts)
        )
    return keep_mask


def _errors(
    micros: np.ndarray,
    longitude: np.ndarray,
    latitude: np.ndarray,
    at: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Return the quantized error of the fixes ``at`` when interpolating ``start`` to ``end``."""
    time_ratio = (micros[at] - micros[start]) / (micros[end] - micros[start])
    lon_delta = (longitude[end] - longitude[start] + 180) % 360 - 180
    lon_error = np.radians(longitude[start] + time_ratio * lon_delta - longitude[at])
    expected_lat = np.radians(
        latitude[start] + time_ratio * (latitude[end] - latitude[start])
    )
    actual_lat = np.radians(latitude[at])
    haversine = np.sin((expected_lat - actual_lat) / 2) ** 2
    haversine += np.cos(expected_lat) * np.cos(actual_lat) * np.sin(lon_error / 2) ** 2
    miles = 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
    return np.ceil(miles * _STEPS_PER_MILE)
