"""UTC date and timestamp arithmetic.

Spark's ``to_date``, ``date_trunc`` and day intervals depend on the session time zone. These
expressions use epoch offsets instead, so they return the same result in any session.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)


def midnight_micros(day: date) -> int:
    """Return 00:00 UTC on ``day`` as epoch microseconds."""
    return (day - _EPOCH).days * DAY


def midnight(day: date | Column) -> Column:
    """Return 00:00 UTC on ``day`` as a timestamp. A literal date allows predicate pushdown."""
    return timestamp_micros(unix_date(lit(day)) * DAY)


def time_bin(time_col: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned bin of ``width_micros`` containing a timestamp."""
    return floor(unix_micros(time_col) / width_micros)


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time_col) / (DAY // SECOND)).cast("int")
    )


def utc_month(time_col: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time_col), "month")


def period_of_month(day: Column | str, cutoffs: Sequence[int]) -> Column:
    """Return a date's 1-based period of the month. Each cutoff is the last day of a period."""
    day_of_month = dayofmonth(day)
    return sum((day_of_month > cutoff).cast("long") for cutoff in (0, *cutoffs))


def in_date_range(time_col: str, start: date, end: date) -> Column:
    """Return whether a timestamp is in the half-open UTC date range ``[start, end)``."""
    return (col(time_col) >= midnight(start)) & (col(time_col) < midnight(end))


def is_on_dates(time_col: str, days: Iterable[date]) -> Column:
    """Return whether a timestamp is on any of the UTC dates, as ranges for predicate pushdown."""
    days, one_day = set(days), timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    predicates = [
        in_date_range(time_col, start, end) for start, end in zip(starts, ends)
    ]
    return reduce(operator.or_, predicates, lit(False))


def add_micros(time_col: Column | str, micros: int | Column) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time_col) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def to_whole_units(micros: Column, unit: int) -> Column:
    """Convert a duration in microseconds to whole units, truncating towards zero."""
    return call_function("div", micros, lit(unit))
