"""Builders for small source tables. All SIMs, customers and positions are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from consort.settings import month_range
from consort.sources.schemas import COLUMN_TYPES, OPTIONAL_COLUMNS, declared_schema

MILES_PER_DEGREE = 69.093287


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def miles(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance in miles between two (longitude, latitude) pairs.

    Uses the chord length rather than the haversine formula.
    """

    def to_unit_vector(longitude: float, latitude: float) -> tuple[float, float, float]:
        lon = math.radians(longitude)
        lat = math.radians(latitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(*a), to_unit_vector(*b))
    return 2 * math.asin(min(1.0, chord / 2)) * 6371008.8 * 0.00062137


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict[str, Any]]:
    """Collect sorted rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


class Fleet:
    """Test data builder for all five source tables."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict[str, Any]]] = {
            table: [] for table in COLUMN_TYPES
        }
        self._instances = 0

    def subscribe(
        self,
        sim: int | str | None,
        group_id: int | None = 1,
        snapshots: Sequence[str] = ("2024-01-31",),
        product_rows: int = 1,
        account_rows: int = 1,
        **columns: Any,
    ) -> Fleet:
        """Add an active, installed instance with its own account. ``columns`` override defaults."""
        self._instances += 1
        row = {
            "instance_id": self._instances,
            "provisioning_account_id": self._instances,
            "customer_name": f"Customer {self._instances}",
            "primary_network_name": None if sim is None else str(sim),
            "status": "Active",
            "is_closing_base": 1,
            "installed_at": "bridge",
            "group_id": group_id,
            "product_name": "Terminal A",
            "product_cluster": "Maritime",
            "package_group_name": "Standard",
            "subscription_plan_id": 1,
            "subscription_plan_name": "FB Standard",
            **columns,
        }
        self.rows["subscriptions"] += [
            {**row, "view_month": date.fromisoformat(day)} for day in snapshots
        ]
        self.rows["products"] += [row] * product_rows
        self.rows["accounts"] += [row] * account_rows
        return self

    def ping(
        self,
        sim: int | None,
        sent_at: str | datetime | None,
        longitude: float | None = 10.0,
        latitude: float | None = 0.0,
        loaded: str | timedelta | None = timedelta(hours=1),
    ) -> Fleet:
        """Add a ping. ``loaded`` is either the load timestamp or the delay after ``sent_at``."""
        sent_at = utc(sent_at) if isinstance(sent_at, str) else sent_at
        if isinstance(loaded, timedelta):
            loaded_at = sent_at and sent_at + loaded
        else:
            loaded_at = loaded and utc(loaded)
        values = (sim, sent_at, longitude, latitude, loaded_at)
        self.rows["positions"].append(dict(zip(COLUMN_TYPES["positions"], values)))
        return self

    def review(self, group_id: int, month: str, verdict: str | None) -> Fleet:
        """Add a manual group review."""
        row = {
            "group_id": group_id,
            "review_month": date.fromisoformat(month),
            "verdict": verdict,
        }
        self.rows["group_reviews"].append(row)
        return self

    def table(self, name: str) -> pa.Table:
        """Return one source as an Arrow table with its declared schema."""
        schema = to_arrow_schema(declared_schema(name, OPTIONAL_COLUMNS))
        return pa.Table.from_pylist(self.rows[name], schema)

    def sources(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return all sources as DataFrames, keyed by table name."""
        return {name: spark.createDataFrame(self.table(name)) for name in self.rows}

    def write(self, output_dir: Path) -> str:
        """Write all sources to a directory as Parquet files and return its path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in self.rows:
            pq.write_table(self.table(name), output_dir / f"{name}.parquet")
        return str(output_dir)


_BOUNDARY_DATES = [
    "2023-07-11",
    "2023-08-01",
    "2023-10-11",
    "2023-11-05",
    "2024-01-01",
    "2024-01-21",
    "2024-02-01",
]
_BOUNDARY_POSITIONS = [
    (179.999, 10.0),
    (-179.999, 10.0),
    (20.0, 89.999),
    (-160.0, 89.999),
    (3.0, -0.001),
    (350.0, 45.0),
]
_EDGE_CASE_COORDINATES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    90.0,
    91.0,
    180.0,
    -180.0,
    540.0,
    -999.0,
]
_MICROSECOND = timedelta(microseconds=1)
_DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 1, 1, 1, 2, 30, 48, 100, 400)]


def make_messy_fleet(seed: int) -> Fleet:
    """Generate source tables dense with edge cases.

    Includes ties, duplicates, nulls, date and coordinate boundaries, and skew on one SIM.
    """
    rng, fleet = random.Random(seed), Fleet()
    months = month_range(date(2023, 7, 1), date(2024, 2, 1))

    def maybe_replace(default: Any, *alternatives: Any) -> Any:
        return rng.choice(alternatives) if rng.random() < 0.04 else default

    for group_id in range(1, 25):
        origin = rng.choice(_BOUNDARY_POSITIONS)
        dates = rng.sample(_BOUNDARY_DATES, 4)
        group_size = rng.choice([2, 2, 2, 3, 3, 7])
        for member in range(group_size):
            sim = maybe_replace(group_id * 10 + member, 10, 100)
            fleet.subscribe(
                maybe_replace(
                    sim, None, f"0{sim}", f"SIM-{sim}", f"{sim}\n", "", "pending"
                ),
                None if group_id % 8 == 0 else group_id,
                [
                    str(month.replace(day=rng.choice([1, 28])))
                    for month in months
                    if maybe_replace(True, False)
                ],
                product_rows=maybe_replace(1, 0, 2),
                account_rows=maybe_replace(rng.choice([1, 2]), 0),
                product_name=(
                    "Terminal B" if member >= 2 and group_size > 3 else "Terminal A"
                ),
                product_cluster=(
                    rng.choice(["Maritime", None, ""])
                    if member >= 2 and group_size > 3
                    else None
                ),
                subscription_plan_name=["ｆＢ 50", "Surfboard", 'FB, "old"\r\nterms '][
                    group_id % 3
                ],
                scap_instance_id=group_id // 8 if group_id % 4 == 0 else None,
                status=maybe_replace("Active", "active", None),
                installed_at=maybe_replace("", None),
                customer_name=rng.choice(
                    [None, "", " Øst, AS ", 'say "ahoy"\\', "two\nlines"]
                ),
            )
            _add_messy_pings(
                fleet,
                rng,
                sim,
                origin,
                dates,
                400 if (group_id, member) == (2, 1) else 40,
            )
    for table in ("subscriptions", "positions"):
        for row in rng.sample(fleet.rows[table], len(fleet.rows[table]) // 25):
            fleet.rows[table].append(
                {**row, rng.choice([*COLUMN_TYPES[table], "nothing"]): None}
            )
        rng.shuffle(fleet.rows[table])
    return fleet


def _add_messy_pings(
    fleet: Fleet,
    rng: random.Random,
    sim: int,
    position: tuple[float, float],
    dates: list[str],
    count: int,
) -> None:
    schedule = [
        (rng.choice(dates), rng.randint(-12, 12) * rng.choice([1, 1, 8]))
        for _ in range(count)
    ]
    for day, offset in sorted(schedule):
        if rng.random() < 0.1:
            position = rng.choice(_BOUNDARY_POSITIONS)
        elif rng.random() < 0.2:
            position = position[0] + rng.uniform(-0.01, 0.01), position[
                1
            ] - rng.uniform(0, 0.01)
        sent_at = (
            utc(day)
            + offset * timedelta(minutes=30)
            + rng.choice([0, 0, 0, -1, 1]) * _MICROSECOND
        )
        for _ in range(rng.choice([1, 1, 1, 2])):
            coords = [
                rng.choice(_EDGE_CASE_COORDINATES) if rng.random() < 0.06 else value
                for value in position
            ]
            delay = rng.choice([*_DELAYS, timedelta(hours=48) + _MICROSECOND, None])
            fleet.ping(sim, sent_at, *coords, loaded=delay)
