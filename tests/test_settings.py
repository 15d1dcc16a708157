from __future__ import annotations

import os
import subprocess
import sys
from datetime import UTC, date, datetime

import pytest

from consort.operators.periods import calendar
from consort.plans.edition import Edition
from consort.settings import RUN_DATE_VARIABLE, ReportSettings, month_range
from tests.fleets import collect_records


def test_run_date_defaults_to_today_unless_set_in_environment():
    assert Edition(None, {}).settings.run_date == date(2024, 2, 9)

    code = "from consort.plans.edition import Edition; print(Edition(None, {}).settings.run_date)"
    env = os.environ | {RUN_DATE_VARIABLE: "", "PYTHONPATH": os.pathsep.join(sys.path)}
    start_date = datetime.now(UTC).date()
    output = subprocess.check_output([sys.executable, "-c", code], env=env, text=True)
    assert start_date <= date.fromisoformat(output.strip()) <= datetime.now(UTC).date()


@pytest.mark.parametrize("day", [1, 9, 29])
def test_report_months_depend_only_on_run_month(day):
    settings = ReportSettings(run_date=date(2024, 2, day))
    assert settings.first_month == date(2023, 8, 1)
    assert settings.snapshot_month == date(2024, 1, 1)
    assert settings.run_month == date(2024, 2, 1)


def test_month_arithmetic_handles_month_end_dates():
    assert ReportSettings(date(2024, 3, 31)).months_later(-1).run_month == date(
        2024, 2, 1
    )
    assert month_range(date(2023, 12, 31), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


@pytest.mark.parametrize(
    "name, value",
    [
        ("run_date", "2024-02-09"),
        ("months", 0),
        ("months", 1.5),
        ("group_size", 1),
        ("band_minutes", -1),
        ("period_cuts", (20, 10)),
        ("period_cuts", (10, 10)),
        ("period_cuts", (0,)),
        ("period_cuts", (31,)),
        ("status", ""),
        ("plan_token", None),
        ("together_miles", 60),
    ],
)
def test_invalid_setting_raises_error_with_field_name(name, value):
    with pytest.raises(ValueError, match=name):
        ReportSettings(**{name: value})


@pytest.mark.parametrize("cuts", [(), (10, 20), (7, 14, 21, 28), (29, 30)])
def test_periods_cover_each_month_without_overlap(stressed, cuts):
    settings = ReportSettings(date(2024, 4, 1), months=15, period_cuts=cuts)
    days = [
        day
        for period in collect_records(calendar(stressed, settings), "month", "period")
        for day in range(
            period["first_day"].toordinal(), period["last_day"].toordinal() + 1
        )
    ]
    assert days == list(
        range(settings.first_month.toordinal(), settings.run_month.toordinal())
    )
