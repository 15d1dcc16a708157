"""SIM online intervals and gaps. Pings are pre-aggregated into time bins before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from consort.functions.times import DAY, HOUR, micros_between, time_bin
from consort.operators.skew import target_partition_count
from consort.sources.schemas import SIM, TIME


def online_intervals(
    group_pings: DataFrame, ping_count: int | None = None
) -> DataFrame:
    """Split each group's online time into intervals with a constant number of SIMs online.

    A SIM is online for one hour after each ping, so its pings within one clock hour form a single
    continuous span. Spans are split at midnight, and a sweep line runs per group and day.

    Args:
        ping_count: Approximate number of pings, to avoid a count. Only used to size partitions.

    Returns:
        ``group_id``, ``started_at``, the duration in ``micros`` and the number of ``sims``.
    """
    time_micros = unix_micros(TIME)
    day = col("day")
    since, until = col("since"), col("until")
    spans = group_pings.groupBy("group_id", SIM, time_bin(TIME, HOUR)).agg(
        F.min(time_micros).alias("since"), (F.max(time_micros) + HOUR).alias("until")
    )
    days = sequence(floor(since / DAY), floor((until - 1) / DAY))
    # Clamp each span's start to the end of the SIM's previous span so that they never overlap.
    previous_end = lag(until).over(
        Window.partitionBy("group_id", "day", SIM).orderBy(until)
    )
    change_events = array(
        _long_struct(at=since, change=lit(1)),
        _long_struct(at=least(until, (day + 1) * DAY), change=lit(-1)),
    )
    sweep_window = Window.partitionBy("group_id", "day").orderBy("at")
    num_partitions = target_partition_count(
        group_pings.sparkSession,
        group_pings.count() if ping_count is None else ping_count,
    )
    return (
        spans.select("group_id", SIM, since, until, explode(days).alias("day"))
        # Repartition once so that both windows share a single shuffle.
        .repartition(num_partitions, "group_id", "day")
        .withColumn("since", greatest(since, day * DAY, previous_end))
        .select("group_id", "day", inline(change_events))
        .select(
            "group_id",
            timestamp_micros("at").alias("started_at"),
            (lead("at").over(sweep_window) - col("at")).alias("micros"),
            F.sum("change")
            .over(sweep_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("sims"),
        )
        .where((col("micros") > 0) & (col("sims") > 0))
    )


def find_gaps(
    events: DataFrame, keys: Sequence[str], threshold_micros: int
) -> DataFrame:
    """Return ``silent_from`` and ``silent_until`` per key for each gap over ``threshold_micros``.

    Such a gap cannot fit inside a bin of that width, so only each bin's first and last timestamps
    are needed.
    """
    bins = events.groupBy(*keys, time_bin(TIME, threshold_micros)).agg(
        F.min(TIME).alias("silent_until"), F.max(TIME).alias("last")
    )
    previous_time = lag("last").over(Window.partitionBy(*keys).orderBy("last"))
    gaps = bins.select(*keys, previous_time.alias("silent_from"), "silent_until")
    return gaps.where(micros_between("silent_from", "silent_until") > threshold_micros)


def _long_struct(**fields: Column) -> Column:
    return struct(*[value.cast("long").alias(name) for name, value in fields.items()])
