"""Filter historical pings to those that could pair with a batch of new pings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, sequence

from consort.functions.times import MINUTE, is_on_dates, add_micros, time_bin, utc_date
from consort.operators.lookups import Lookup
from consort.operators.pairing import GROUP_PERIOD_KEYS
from consort.sources.schemas import TIME


def days_near(pings: DataFrame, minutes: int = 0) -> list[date]:
    """Return the distinct UTC days within ``minutes`` of any ping."""
    bounds = [
        utc_date(add_micros(TIME, offset * MINUTE)) for offset in (-minutes, minutes)
    ]
    days = pings.select(explode(sequence(*bounds)).alias("day"))
    return days.agg(collect_set("day")).first()[0]


def within_reach(
    history: DataFrame,
    new: DataFrame,
    band_minutes: int,
    labels: Sequence[str] = (),
    days: list[date] | None = None,
) -> DataFrame:
    """Return tagged pings whose time bin overlaps a new ping's band in the same group and period.

    The result covers every new pair. Only the relevant days of ``history`` are scanned.

    Args:
        new: Tagged pings. They are read twice, so they should be materialised.
        labels: Columns of ``new`` to add. A ping is returned once per distinct matching value.
        days: Precomputed days within the band of the new pings, if available.
    """
    band = band_minutes * MINUTE
    bin_width = max(band, 1)
    bin_range = sequence(
        *[time_bin(add_micros(TIME, offset), bin_width) for offset in (-band, band)]
    )
    bins = Lookup(
        new.select(
            *GROUP_PERIOD_KEYS, *labels, explode(bin_range).alias("bin")
        ).distinct()
    )
    pruned = history.where(
        is_on_dates(TIME, days_near(new, band_minutes) if days is None else days)
    )
    binned = pruned.withColumn("bin", time_bin(TIME, bin_width))
    return bins.join_to(binned, [*GROUP_PERIOD_KEYS, "bin"]).drop("bin")
