from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from consort.functions import geo, text, times
from tests.fleets import utc


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def at(longitude, latitude):
    return geo.Position(lit(longitude).cast("double"), lit(latitude).cast("double"))


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ((10, 20), (10, 20), 0),
        ((0, 0), (1, 0), 69.093287),
        ((179.5, 0), (-179.5, 0), 69.093287),
        ((359, 0), (0, 0), 69.093287),
        ((0, 60), (1, 60), 34.546315),
        ((0, 90), (120, 90), 0),
        ((0, 0), (180, 0), 12436.791661),
        ((0, None), (1, 0), None),
        ((0, 91), (1, 0), None),
        ((math.nan, 0), (1, 0), None),
        ((0, math.nan), (1, 0), None),
        ((-math.inf, 0), (1, 0), None),
    ],
)
def test_haversine_miles_is_symmetric(spark, start, end, expected):
    for a, b in ((start, end), (end, start)):
        assert evaluate(
            spark, geo.haversine_miles_if_valid(at(*a), at(*b))
        ) == pytest.approx(expected, abs=1e-6)


def test_haversine_miles_handles_antipodal_points(spark):
    latitude = col("id") / 100
    miles = geo.haversine_miles(
        geo.Position(lit(0), latitude), geo.Position(lit(180), -latitude)
    )
    extremes = spark.range(9000).agg(F.min(miles), F.max(miles)).first()
    assert list(extremes) == pytest.approx([12436.791661] * 2, abs=1e-3)


@pytest.mark.parametrize(
    "point, expected",
    [
        ((1.5, -2.25), "POINT(1.500000 -2.250000)"),
        ((180, 90), "POINT(180.000000 90.000000)"),
        ((-180, 0), "POINT(-180.000000 0.000000)"),
        ((540, 0), "POINT(-180.000000 0.000000)"),
        ((-360, -0.0), "POINT(0.000000 0.000000)"),
        ((181, 91), None),
        ((None, 0), None),
    ],
)
def test_to_wkt_point(spark, point, expected):
    assert evaluate(spark, geo.to_wkt_point(at(*point))) == expected


@pytest.mark.parametrize(
    "start, end, halfway", [(179, -179, 180), (0, -180, -90), (-90, 90, -180)]
)
def test_interpolate_takes_shorter_arc_and_breaks_ties_westward(
    spark, start, end, halfway
):
    assert (
        evaluate(spark, geo.interpolate(at(start, 0), at(end, 0), lit(0.5)).longitude)
        == halfway
    )


@pytest.mark.parametrize(
    "point, corner", [((180, 90), [-180, 60]), ((-0.1, -90), [-30, -90])]
)
def test_grid_cell(spark, point, corner):
    assert evaluate(spark, array(*geo.grid_cell(at(*point), 30).values())) == corner


@pytest.mark.parametrize(
    "name, token, expected",
    [
        ("FB Standard", "FB", True),
        ("Surfboard", "FB", True),
        ("ＦＢ 50", "FB", True),
        ("fb", "ＦＢ", True),
        ("F B", "FB", False),
        ("FAB", "F.B", False),
        ("Crew (Fb)", "(fb", True),
        (None, "FB", None),
    ],
)
def test_contains_token(spark, name, token, expected):
    assert evaluate(spark, text.contains_token(lit(name), token)) is expected


@pytest.mark.parametrize(
    "name, sim, repaired",
    [
        ("123", 123, "123"),
        ("0123", None, "123"),
        ("123 ", None, "123"),
        ("+123", None, "123"),
        ("SIM-123.0", None, "123"),
        ("000", None, "0"),
        ("9" * 30, None, "9" * 30),
        ("１２３", None, None),
        ("", None, None),
    ],
)
def test_parse_sim_id_and_extract_first_number(spark, name, sim, repaired):
    df = spark.range(1).withColumn("name", lit(name))
    assert tuple(
        df.select(text.parse_sim_id("name"), text.extract_first_number("name")).first()
    ) == (sim, repaired)


@pytest.mark.parametrize(
    "instant, period",
    [
        ("2024-01-10 23:59:59.999999", 1),
        ("2024-01-11 00:00", 2),
        ("2024-02-29 23:59:59.999999", 3),
        ("1969-12-31 23:59:59.999999", 3),
    ],
)
def test_utc_date_ignores_session_time_zone(stressed, instant, period):
    day = times.utc_date(lit(utc(instant)))
    assert evaluate(stressed, day) == date.fromisoformat(instant[:10])
    assert evaluate(stressed, times.period_of_month(day, (10, 20))) == period
