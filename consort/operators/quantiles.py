"""Exact order statistics for groups that are too large for one task.

Spark's exact ``percentile`` holds all values of a group in one task's memory. This module counts
each distinct value first, then accumulates the counts with a range-partitioned running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from consort.operators.sequences import Sequences
from consort.sources.scratch import checkpointed


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct value, as input to :func:`percentile` and :func:`median`.

    ``count`` is the number of rows with that value in ``column``, ``at_most`` is the number of the
    key's non-null values less than or equal to it, and ``values`` is the key's total non-null
    count. ``extra_aggs`` are computed along with the count.
    """
    counts = checkpointed(
        df.groupBy(*keys, column).agg(count("*").alias("count"), *extra_aggs)
    )
    # Nulls have zero weight, so their position in the sort order does not matter.
    sortable = counts.withColumn("_order", zeroifnull(column))
    weight = when(isnotnull(column), col("count")).otherwise(0)
    cumulative = Sequences.of(sortable, keys, "_order").running_total(
        weight, "at_most", "values"
    )
    return cumulative.rows.drop("_order")


def percentile(column: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with a cumulative share of at least ``percent``%."""
    return F.min(when(col("at_most") * 100 >= col("values") * percent, col(column)))


def median(column: str) -> Column:
    """Return an aggregate for the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("at_most") * 2 > col("values"), col(column)))
    return (percentile(column, 50) + upper_median) / 2
