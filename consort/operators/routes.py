"""Exact nearest-neighbour distance from each point of one SIM's route to another SIM's route.

Routes are split into *tiles*: a limited number of nearby points and their bounding box. The boxes
alone give an upper bound on the distance from a tile's points to the other route, and only tiles
within that bound are joined. They are found by traversing a bounding-box tree with one join per
level. Within a task, a similar tree search runs for each point.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    conv,
    count,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sqrt,
    struct,
    xxhash64,
)

from consort.functions.geo import (
    AXES,
    EARTH_RADIUS_MILES,
    position_from_columns,
    unit_vector,
)
from consort.operators.pairing import PARTNER, expand_by_partner_sim
from consort.operators.sequences import Sequences
from consort.sources.schemas import SIM
from consort.sources.scratch import checkpointed, staged

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_POINTS = 1 << 16
_BRANCH_BITS = 4
_BRUTE_FORCE_MAX_TARGETS = 64
_MAX_FRONTIER_SIZE = 1 << 17
_CURVE_STEPS_PER_DEGREE = 2**16


def route_offsets(
    fixes: DataFrame, keys: Sequence[str], points_per_tile: int = TILE_POINTS
) -> DataFrame:
    """Return one row per distinct SIM position and partner SIM with the same ``keys``.

    Returns:
        The keys, ``accessid``, ``partner_accessid``, the number of ``fixes`` at the position and
        ``offset_miles``, its distance to the partner's nearest fix.
    """
    tiles = staged(_build_tiles(fixes, keys, points_per_tile), "tiles")
    query_keys = [*keys, SIM, "tile", PARTNER]
    candidates = _candidate_tile_pairs(tiles, keys)
    # Join the points by tile so that a long route is distributed across tasks.
    tile_points = tiles.drop("start", "box")
    targets = tile_points.toDF(*keys, PARTNER, "target_tile", "targets")
    pairs = candidates.join(tile_points, [*keys, SIM, "tile"]).join(
        targets, targets.columns[:-1]
    )

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"]
            results = list(
                map(
                    nearest_squares,
                    _tile_vectors(points),
                    _tile_vectors(batch["targets"]),
                )
            )
            rows = batch.select(query_keys).take(pc.list_parent_indices(points))
            yield (
                rows.append_column(
                    "number",
                    np.concatenate(
                        [np.arange(sq_dists.size) for sq_dists, _ in results]
                    ),
                )
                .append_column("fixes", points.flatten().field("fixes"))
                .append_column(
                    "square", np.concatenate([sq_dists for sq_dists, _ in results])
                )
            )

    key_schema = pairs.select(query_keys).schema.toNullable().toDDL()
    min_sq_dist = F.min("square")
    miles = 2 * EARTH_RADIUS_MILES * asin(least(sqrt(min_sq_dist) / 2, lit(1.0)))
    return (
        pairs.mapInArrow(
            compute_distances, f"{key_schema}, number long, fixes long, square double"
        )
        .groupBy(*query_keys, "number")
        .agg(F.max("fixes").alias("fixes"), miles.alias("offset_miles"))
        .drop("tile", "number")
    )


def _candidate_tile_pairs(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each tile with every partner ``target_tile`` that may contain a nearest neighbour.

    Each node of a route's tree covers a contiguous range of tiles in Z-order. A tile is joined only
    to the children of nodes within its distance bound, which avoids a cross join of two long routes.
    """
    max_tiles = tiles.groupBy(*keys, SIM).count().agg(F.max("count")).first()[0] or 1
    curve_window = Window.partitionBy(*keys, PARTNER).orderBy("start", "tile")
    leaves = tiles.withColumnRenamed(SIM, PARTNER)
    leaves = leaves.withColumn("place", row_number().over(curve_window) - 1)
    bounding_box = struct(
        *[F.min(f"box.low_{axis}").alias(f"low_{axis}") for axis in AXES],
        *[F.max(f"box.high_{axis}").alias(f"high_{axis}") for axis in AXES],
    )
    query_keys = [*keys, SIM, "tile", PARTNER]
    tile_boxes = tiles.drop("start", "points")
    upper_bound = F.min(_box_gap_squared(farthest=True)).over(
        Window.partitionBy(*query_keys)
    )

    candidates = expand_by_partner_sim(tile_boxes, tile_boxes, keys).withColumn(
        "node", lit(0)
    )
    for shift in reversed(range(0, max((max_tiles - 1).bit_length(), 1), _BRANCH_BITS)):
        nodes = (
            leaves.groupBy(*keys, PARTNER, shiftright("place", shift).alias("node"))
            .agg(bounding_box.alias("target_box"), F.min("tile").alias("target_tile"))
            .withColumn("parent", shiftright("node", _BRANCH_BITS))
        )
        candidates = (
            candidates.select(*query_keys, "box", col("node").alias("parent"))
            .join(nodes, [*keys, PARTNER, "parent"])
            .withColumn("reach", upper_bound)
            .where(_box_gap_squared(farthest=False) <= col("reach"))
        )
    return candidates.select(*query_keys, "target_tile")


def _tile_vectors(tiles: pa.ListArray) -> list[np.ndarray]:
    points = np.column_stack([tiles.flatten().field(axis).to_numpy() for axis in AXES])
    return np.split(points, np.cumsum(pc.list_value_length(tiles).to_numpy())[:-1])


def nearest_squares(points: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each point's squared distance to its nearest target, and the number of comparisons.

    Builds a k-d tree by repeatedly splitting the targets along their widest axis. A point visits a
    node only if the node's bounding box is closer than the nearest target found so far.
    """
    if len(targets) <= _BRUTE_FORCE_MAX_TARGETS:
        sq_dists = np.square(points[:, None] - targets).sum(axis=2)
        return sq_dists.min(axis=1), sq_dists.size

    depth = (len(targets) - 1).bit_length()
    nodes = targets[np.minimum(np.arange(1 << depth), len(targets) - 1)][None]
    min_sq_dists = np.full(len(points), np.inf)
    comparisons = 0
    levels = []
    for _ in range(depth + 1):
        low, high = nodes.min(axis=1), nodes.max(axis=1)
        split_coords = nodes[np.arange(len(nodes)), :, (high - low).argmax(axis=1)]
        nodes = np.take_along_axis(
            nodes, split_coords.argsort(axis=1)[:, :, None], axis=1
        )
        levels.append((low, high, nodes[:, nodes.shape[1] // 2]))
        nodes = nodes.reshape(-1, max(nodes.shape[1] // 2, 1), len(AXES))

    def sq_dist_to_box(
        level: int, point_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        low, high, _ = levels[level]
        return np.square(
            points[point_idx]
            - np.clip(points[point_idx], low[node_idx], high[node_idx])
        ).sum(axis=1)

    # Greedily descend to a leaf through the closer child to get a good initial upper bound.
    all_idx, node_idx = np.arange(len(points)), np.zeros(len(points), int)
    for level in range(1, depth + 1):
        node_idx = 2 * node_idx + (
            sq_dist_to_box(level, all_idx, 2 * node_idx + 1)
            < sq_dist_to_box(level, all_idx, 2 * node_idx)
        )
    stack = [(0, all_idx, np.zeros_like(node_idx)), (depth, all_idx, node_idx)]
    while stack:
        level, point_idx, node_idx = stack.pop()
        can_improve = (
            sq_dist_to_box(level, point_idx, node_idx) < min_sq_dists[point_idx]
        )
        point_idx, node_idx = point_idx[can_improve], node_idx[can_improve]
        np.minimum.at(
            min_sq_dists,
            point_idx,
            np.square(points[point_idx] - levels[level][2][node_idx]).sum(axis=1),
        )
        comparisons += point_idx.size
        for start in range(
            0, point_idx.size if level < depth else 0, _MAX_FRONTIER_SIZE
        ):
            chunk = slice(start, start + _MAX_FRONTIER_SIZE)
            children = (2 * node_idx[chunk, None] + [0, 1]).ravel()
            stack.append((level + 1, np.repeat(point_idx[chunk], 2), children))
    return min_sq_dists, comparisons


def _build_tiles(
    fixes: DataFrame, keys: Sequence[str], points_per_tile: int
) -> DataFrame:
    """Deduplicate each route's positions and split them into tiles along a Z-order curve."""
    route_keys = [*keys, SIM]
    points = fixes.groupBy(*route_keys, "longitude", "latitude").agg(
        count("*").alias("fixes")
    )
    z_ordered = Sequences.of(
        checkpointed(points.withColumn("curve", _z_order())), route_keys, "curve"
    )
    bounding_box = struct(
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    )

    def split_into_tiles(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        curve_window = Window.partitionBy(*partition_keys).orderBy(
            "curve", "longitude", "latitude"
        )
        return (
            df.withColumn(
                "number", ceil(row_number().over(curve_window) / points_per_tile)
            )
            .withColumns(unit_vector(position_from_columns()))
            .groupBy(*partition_keys, "number")
            .agg(
                F.min("curve").alias("start"),
                bounding_box.alias("box"),
                collect_list(struct(*AXES, "fixes")).alias("points"),
            )
            .select(
                *route_keys,
                xxhash64(*partition_keys, "number").alias("tile"),
                "start",
                "box",
                "points",
            )
        )

    return z_ordered.per_piece(split_into_tiles).rows


def _z_order() -> Column:
    """Return a position's Z-order index. Parsing bits as base 4 spaces them for interleaving."""
    lon_bits, lat_bits = (
        conv(F.bin(floor((degrees + 180) * _CURVE_STEPS_PER_DEGREE)), 4, 10).cast(
            "long"
        )
        for degrees in position_from_columns()
    )
    return 2 * lon_bits + lat_bits


def _squared_length(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z


def _box_gap_squared(farthest: bool) -> Column:
    """Return the min (max if ``farthest``) squared distance between ``box`` and ``target_box``."""
    start, end = ("low", "high") if farthest else ("high", "low")
    gaps = [
        greatest(
            col(f"target_box.{end}_{axis}") - col(f"box.{start}_{axis}"),
            col(f"box.{end}_{axis}") - col(f"target_box.{start}_{axis}"),
            lit(0.0),
        )
        for axis in AXES
    ]
    return _squared_length(gaps)
