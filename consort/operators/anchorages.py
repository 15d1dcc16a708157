"""Cluster adjacent grid cells with repeated SIM stops into anchorages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
)

from consort.functions.geo import position_from_columns
from consort.operators.components import connected_components
from consort.sources.scratch import checkpointed

CELLS_PER_DEGREE = 8
MIN_STOPS_PER_CELL = 2

# (east, north) offsets to adjacent cells. The other four directions are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, 1), (1, 0), (1, -1)]


def stops_in_anchorages(stops: DataFrame) -> DataFrame:
    """Return stops in dense cells with their anchorage's size (``cells``) and minimum cell id."""
    cell = _cell_id(
        *[floor(degrees * CELLS_PER_DEGREE) for degrees in position_from_columns()]
    )
    stops = checkpointed(stops.withColumn("node", cell))
    counts = stops.groupBy("node").count()
    dense = checkpointed(
        counts.where(col("count") >= MIN_STOPS_PER_CELL).select("node")
    )

    x, y = col("node.cell_x"), col("node.cell_y")
    neighbours = array(*[_cell_id(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS])
    edges = dense.withColumn("other", explode(neighbours)).join(
        dense.toDF("other"), "other"
    )
    anchorages = dense.join(connected_components(edges), "node", "left").select(
        "node",
        coalesce("component", "node").alias("lowest"),
        coalesce("size", lit(1)).alias("cells"),
    )
    anchorage_stops = stops.join(checkpointed(anchorages), "node")
    return anchorage_stops.select("*", "lowest.*").drop("node", "lowest")


def _cell_id(x: Column, y: Column) -> Column:
    """Build a cell id, wrapping the x index at the antimeridian."""
    half_width = 180 * CELLS_PER_DEGREE
    wrapped_x = pmod(x + half_width, 2 * half_width) - half_width
    return struct(wrapped_x.alias("cell_x"), y.alias("cell_y"))
