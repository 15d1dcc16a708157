"""Load-time filters and change detection for incremental processing of pings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    timestamp_micros,
    xxhash64,
)

from consort.functions.times import HOUR, micros_between
from consort.sources.schemas import TIME

MAX_LOAD_DELAY_HOURS = 48


def loaded_before(instant: Column | int) -> Column:
    """Whether a ping was loaded before ``instant``. Always true if its load time is null.

    An integer is interpreted as epoch microseconds, the format in which jobs record it.
    """
    if isinstance(instant, int):
        instant = timestamp_micros(lit(instant))
    return isnull("loaded_at") | (col("loaded_at") < instant)


def daily_checksums(pings: DataFrame, day: Column) -> dict[str, str]:
    """Return the ping count and a checksum over all columns per ``day``, which must be non-null.

    A job records the checksums of the data it has processed. Comparing them with the source's
    detects every change, whereas a ``loaded_at`` watermark would miss wrong or null load times.
    """
    # The hash ignores nulls, so include a null indicator for each column.
    row_hash = xxhash64(*pings.columns, *map(isnull, pings.columns)).cast(
        "decimal(20, 0)"
    )
    checksum = concat_ws("/", count("*"), F.sum(row_hash))
    return dict(pings.groupBy(day.cast("string")).agg(checksum).collect())


def changed_days(
    checksums: Mapping[str, str], recorded: Mapping[str, str]
) -> list[str]:
    """Return the sorted days whose checksums differ from the recorded ones."""
    return sorted({day for day, _ in checksums.items() ^ recorded.items()})


def is_on_time() -> Column:
    """Whether a ping was loaded at most :data:`MAX_LOAD_DELAY_HOURS` after sending. Never null."""
    delay = micros_between(TIME, "loaded_at")
    return coalesce(delay.between(0, MAX_LOAD_DELAY_HOURS * HOUR), lit(False))
