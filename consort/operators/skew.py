"""Detect data skew by finding *hot* keys: those with more rows than one task should process.

Row counts are estimated from a small sample. They only affect partitioning, so an inaccurate
estimate can hurt load balance, but never correctness.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

SLICE_ROWS_SETTING = "spark.consort.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# These cap the skew statistics, not the data: a key outside the top 10,000 holds less than
# 1/10,000 of all rows, and once the slice or salt limit is reached, each bucket simply grows.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 20_000
_MAX_SALTS = 1024
_SAMPLES_PER_SLICE = 250

_SLICES_PER_TASK = 10

# Returns a random sample of a table, given the sampling fraction.
Sampler = Callable[[float], DataFrame]


class HotKeys(NamedTuple):
    """The detected hot keys and how to partition their rows.

    Attributes:
        condition: True for rows with a hot key, in any table that has the key columns.
        salts: Number of salt buckets a join should use for the row's key; 1 if it is not hot.
        cuts: Ascending boundaries on the ordering column that split hot-key rows about evenly.
    """

    condition: Column
    salts: Column
    cuts: list[float]


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def target_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and bounds task size as ``rows`` grows.

    Adaptive query execution relies on compressed size, which misleads it when rows fan out.
    """
    min_partitions = math.ceil(rows / (_SLICES_PER_TASK * slice_rows(spark)))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def draw(rows: DataFrame, share: float) -> DataFrame:
    """Sample a fraction of the rows, reproducibly across runs over the same files."""
    return rows.sample(share, seed=1)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_col: str, probe: Sampler | None = None
) -> HotKeys | None:
    """Detect hot keys in one scan of ``keys`` and ``order_col``. Return None if there are none.

    Args:
        probe: Optional sampler that is cheaper than computing all of ``rows``.
    """
    samples_per_slice, fraction = _sampling_params(rows.sparkSession)
    key_hash = xxhash64(*keys)
    sample = probe(fraction) if probe else draw(rows, fraction)
    sample = sample.select(
        key_hash.alias("key"), col(order_col).cast("double").alias("place")
    ).persist()
    try:
        key_counts = (
            sample.groupBy("key").count().where(col("count") > samples_per_slice)
        )
        hot_counts = dict(key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS))
        if not hot_counts:
            return None
        num_slices = min(
            math.ceil(sum(hot_counts.values()) / samples_per_slice), _MAX_SLICES
        )
        boundaries = sample.where(col("key").isin(list(hot_counts))).approxQuantile(
            "place", [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
        )
        salts = _salt_count(
            key_hash,
            {value: count / samples_per_slice for value, count in hot_counts.items()},
        )
        return HotKeys(
            key_hash.isin(sorted(hot_counts)), salts, sorted(set(boundaries))
        )
    finally:
        sample.unpersist()


def find_bursting_keys(
    rows: DataFrame, keys: Sequence[str], bucket: Column
) -> HotKeys | None:
    """Detect keys that are hot within one ``bucket``, such as a time bin. ``cuts`` is left empty.

    Including the bucket in the join key already spreads a steady high volume, so each key gets
    only as many salts as its largest bucket needs.
    """
    samples_per_slice, fraction = _sampling_params(rows.sparkSession)
    key_hash = xxhash64(*keys)
    bucket_counts = draw(rows, fraction).groupBy(key_hash.alias("key"), bucket).count()
    peak_counts = (
        bucket_counts.where(col("count") > samples_per_slice)
        .groupBy("key")
        .agg(F.max("count").alias("most"))
    )
    slice_counts = peak_counts.orderBy(desc("most")).select(
        "key", col("most") / samples_per_slice
    )
    slices_by_key = dict(slice_counts.take(_MAX_HOT_KEYS))
    return (
        HotKeys(
            key_hash.isin(sorted(slices_by_key)),
            _salt_count(key_hash, slices_by_key),
            [],
        )
        if slices_by_key
        else None
    )


def _sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the number of sampled rows per full slice and the matching sampling fraction."""
    max_rows = slice_rows(spark)
    samples_per_slice = min(_SAMPLES_PER_SLICE, max_rows)
    return samples_per_slice, samples_per_slice / max_rows


def _salt_count(key: Column, slices_by_key: dict[int, float]) -> Column:
    """Return each key's salt count, rounded up to a power of two so a few set lookups suffice."""
    keys_by_salt_count = defaultdict(list)
    for value, count in slices_by_key.items():
        keys_by_salt_count[min(2 ** math.ceil(math.log2(count)), _MAX_SALTS)].append(
            value
        )
    return coalesce(
        *[
            when(key.isin(values), salts)
            for salts, values in keys_by_salt_count.items()
        ],
        lit(1),
    )
