"""Configuration for a single run of the pair report."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

RUN_DATE_VARIABLE = "CONSORT_RUN_DATE"


def default_run_date() -> date:
    """Return today's UTC date, unless a scheduler sets ``CONSORT_RUN_DATE`` (YYYY-MM-DD)."""
    override = os.environ.get(RUN_DATE_VARIABLE)
    return date.fromisoformat(override) if override else datetime.now(UTC).date()


def month_start(day: date, months_ahead: int = 0) -> date:
    """Return the first day of the month containing ``day``, offset by ``months_ahead`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_ahead, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start`` to ``end``, including both months."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(num_months)]


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters, validated on construction before any data is read.

    Attributes:
        run_date: Only the month is used. Membership is based on the previous month.
        months: The number of complete months to cover before the run month.
        period_cuts: The last day of each period within a month, excluding the final period.
        group_size: The number of SIM rows a group must have to qualify.
        status: The subscription status to include, matched exactly.
        plan_token: A substring required in the plan name, ignoring case and character width.
        band_minutes: The maximum time gap between the two pings of a pair, inclusive.
        together_miles: SIMs at most this far apart are classified as together.
        far_miles: SIMs more than this far apart are classified as separated.
    """

    run_date: date = field(default_factory=default_run_date)
    months: int = 6
    period_cuts: tuple[int, ...] = (10, 20)
    group_size: int = 2
    status: str = "Active"
    plan_token: str = "FB"
    band_minutes: int = 60
    together_miles: float = 1.0
    far_miles: float = 50.0

    def __post_init__(self) -> None:
        if not isinstance(self.run_date, date):
            raise ValueError(f"run_date must be a date, not {self.run_date!r}")
        for name, minimum in (("months", 1), ("group_size", 2), ("band_minutes", 0)):
            value = getattr(self, name)
            if type(value) is not int or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number from {minimum} up, not {value!r}"
                )
        cuts = list(self.period_cuts)
        if any(cut not in range(1, 31) for cut in cuts) or cuts != sorted(set(cuts)):
            raise ValueError(
                f"period_cuts must be rising days from 1 to 30, not {cuts}"
            )
        for name in ("status", "plan_token"):
            value = getattr(self, name)
            if not isinstance(value, str) or not value:
                raise ValueError(f"{name} must be non-empty text, not {value!r}")
        if not 0 <= self.together_miles <= self.far_miles:
            raise ValueError("together_miles must lie between 0 and far_miles")

    @property
    def run_month(self) -> date:
        """The first day of the run month, which is the exclusive end of the reporting window."""
        return month_start(self.run_date)

    @property
    def snapshot_month(self) -> date:
        """The month of the subscription snapshot that determines membership."""
        return month_start(self.run_date, -1)

    @property
    def first_month(self) -> date:
        """The first day of the reporting window."""
        return month_start(self.run_date, -self.months)

    def months_later(self, months: int) -> ReportSettings:
        """Return a copy with the run date shifted by ``months``, which may be negative."""
        day = min(self.run_date.day, 28)
        return replace(
            self, run_date=month_start(self.run_date, months).replace(day=day)
        )
