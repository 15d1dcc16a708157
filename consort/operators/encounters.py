"""Spatiotemporal proximity join of fixes, regardless of their SIMs' groups.

Fixes are indexed by time bin and by cube in a 3D grid, which avoids special cases at the
antimeridian and poles. Each fix probes every cube and bin in its search range, so no match is lost.

A fix probes about three such *cells*, so shuffling by cell is expensive. Cells are nested in
*blocks*, and blocks in large *areas*, where few fixes lie near a boundary. Fixes are shuffled by
area before being replicated per block, so shuffled rows per fix do not grow with traffic density.
Only *hot* areas, those with many fixes in a single cell, are searched with cell-level joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from consort.functions.geo import (
    AXES,
    EARTH_RADIUS_MILES,
    haversine_miles,
    position_from_columns,
    unit_vector,
)
from consort.functions.times import (
    MINUTE,
    micros_between,
    add_micros,
    time_bin,
    utc_date,
)
from consort.operators.lookups import Lookup
from consort.operators.pairing import PARTNER, PING_COLUMNS, alias_columns
from consort.operators.skew import draw, target_partition_count, slice_rows
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed

# Cube and bin widths as multiples of the search range. Wider cells need fewer probes (about three
# per fix at these values) but produce more candidates that turn out to be out of range.
_CUBE_WIDTH_FACTOR = 8
_BIN_WIDTH_FACTOR = 2

# Log2 of the cells per block and the blocks per area, along each spatial axis and in time.
_BLOCK_BITS = (1, 1, 1, 2)
_AREA_BITS = (3, 3, 3, 0)

# An area is hot if more than this many fixes from one cell probe it. The count is estimated from a
# sample, which only affects the search strategy: both strategies find the same matches.
_SPARSE_AREA_MAX_PROBES = 128
_SAMPLE_FRACTION = 1 / 16

_GRID_COLUMNS = ["cube_x", "cube_y", "cube_z", "bin"]
_LATER_FIX_COLUMNS = ["time_later", "longitude_later", "latitude_later"]


def daily_encounters(
    fixes: DataFrame, miles: float = 0.5, minutes: int = 60
) -> DataFrame:
    """Return the match count and minimum distance per SIM pair and UTC day.

    A match is two fixes of different SIMs at most ``miles`` and ``minutes`` apart. It is counted
    once, on the day of its earlier fix.
    """
    return (
        find_close_fixes(fixes, miles, minutes)
        .groupBy(
            greatest(SIM, PARTNER).alias("high_accessid"),
            least(SIM, PARTNER).alias("low_accessid"),
            utc_date(TIME).alias("encounter_date"),
        )
        .agg(
            count("*").alias("match_count"), F.min("distance_miles").alias("min_miles")
        )
    )


def find_close_fixes(fixes: DataFrame, miles: float, minutes: int) -> DataFrame:
    """Return one row per match: the earlier fix, ``partner_accessid`` and ``distance_miles``."""
    if miles <= 0 or minutes <= 0:
        raise ValueError("the reach must be positive in both miles and minutes")
    fixes = checkpointed(fixes.select(PING_COLUMNS))
    # Arc length is an upper bound on chord length; the epsilon covers rounding in the vectors.
    radius = miles / EARTH_RADIUS_MILES + 1e-12
    max_gap = minutes * MINUTE
    cube_width = _CUBE_WIDTH_FACTOR * radius
    bin_width = _BIN_WIDTH_FACTOR * max_gap
    points = fixes.withColumns(unit_vector(position_from_columns()))

    def cell_at_offset(axis_offset: float, time_offset: int) -> list[Column]:
        cube_coords = [floor((col(axis) + axis_offset) / cube_width) for axis in AXES]
        return [*cube_coords, time_bin(add_micros(TIME, time_offset), bin_width)]

    origin = cell_at_offset(0, 0)
    lower = cell_at_offset(-radius, 0)
    upper = cell_at_offset(radius, max_gap)
    area_probes = _explode_grid_range(points, _area_of(lower), _area_of(upper)).select(
        _area_key([*map(col, _GRID_COLUMNS)]).alias("area"),
        *PING_COLUMNS,
        F.hash(*origin).alias("origin"),
    )
    sample_counts = (
        draw(area_probes.select("area", "origin"), _SAMPLE_FRACTION)
        .groupBy("area", "origin")
        .count()
    )
    hot_cells = sample_counts.where(
        col("count") > _SPARSE_AREA_MAX_PROBES * _SAMPLE_FRACTION
    )
    hot_areas = Lookup(hot_cells.select("area").distinct())
    num_partitions = target_partition_count(fixes.sparkSession, fixes.count())

    def find_sparse_candidates(df: DataFrame) -> DataFrame:
        by_area = df.select("area", *PING_COLUMNS).repartition(num_partitions, "area")
        return _block_candidates(
            by_area.withColumns(unit_vector(position_from_columns())),
            origin,
            lower,
            upper,
            max_gap,
        )

    def filter_to_hot_areas(df: DataFrame, cell: list[Column]) -> DataFrame:
        keys = {"cell": xxhash64(*cell), "area": _area_key(_area_of(cell))}
        matched_df = hot_areas.join_to(df.withColumns(keys), ["area"], "left_semi")
        return matched_df.select("cell", *PING_COLUMNS, *AXES)

    if hot_areas.rows.isEmpty():
        candidates = find_sparse_candidates(area_probes)
    else:
        sparse_df = find_sparse_candidates(
            hot_areas.join_to(area_probes, ["area"], "left_anti")
        )
        probes = filter_to_hot_areas(
            _explode_grid_range(points, lower, upper), [*map(col, _GRID_COLUMNS)]
        )
        partners = filter_to_hot_areas(points, origin).withColumnRenamed(SIM, PARTNER)
        candidates = sparse_df.union(
            _cell_candidates(probes, partners, radius, max_gap).select(
                sparse_df.columns
            )
        )

    gap = micros_between(TIME, "time_later")
    return (
        candidates.where(
            gap.between(1, max_gap) | ((gap == 0) & (col(SIM) < col(PARTNER)))
        )
        .withColumn(
            "distance_miles",
            haversine_miles(position_from_columns(), position_from_columns("_later")),
        )
        .where(col("distance_miles") <= miles)
        .select(*PING_COLUMNS, PARTNER, "distance_miles")
    )


def _coarsen_cell(coords: list[Column], shifts: tuple[int, ...]) -> list[Column]:
    """Map grid coordinates to a grid that is ``2 ** shift`` times coarser in each dimension."""
    return [shiftright(coord, shift) for coord, shift in zip(coords, shifts)]


def _area_of(cell: list[Column]) -> list[Column]:
    """Return the grid coordinates of the area that contains a cell."""
    return _coarsen_cell(_coarsen_cell(cell, _BLOCK_BITS), _AREA_BITS)


def _area_key(area: list[Column]) -> Column:
    """Pack the low byte of each area coordinate into a key with half the shuffle size of a hash.

    Adjacent areas never collide. Collisions between distant areas only send them to the same task.
    """
    return sum(shiftleft(coord.bitwiseAND(255), 8 * i) for i, coord in enumerate(area))


def _explode_grid_range(
    df: DataFrame, lower: list[Column], upper: list[Column]
) -> DataFrame:
    """Replicate each row for every grid position from ``lower`` to ``upper``, inclusive."""
    for name, low, high in zip(_GRID_COLUMNS, lower, upper):
        df = df.withColumn(name, explode(sequence(low, high)))
    return df


def _block_candidates(
    probes: DataFrame,
    origin: list[Column],
    lower: list[Column],
    upper: list[Column],
    max_gap: int,
) -> DataFrame:
    """Pair each probe with other SIMs' fixes up to ``max_gap`` later in the same area and block.

    A fix lies in cell ``origin`` and probes the cells from ``lower`` to ``upper``. Input that is
    already partitioned by area is not shuffled again.
    """
    origin, lower, upper = (
        _coarsen_cell(cell, _BLOCK_BITS) for cell in (origin, lower, upper)
    )
    block = [*map(col, _GRID_COLUMNS)]
    is_origin = array(*block) == array(*origin)
    partner = when(
        is_origin, struct(*alias_columns(PING_COLUMNS, [PARTNER, *_LATER_FIX_COLUMNS]))
    )
    window = Window.partitionBy("area", xxhash64(*block)).orderBy(unix_micros(TIME))
    return (
        _explode_grid_range(probes, lower, upper)
        .where(_area_key(_coarsen_cell(block, _AREA_BITS)) == col("area"))
        .withColumn(
            "residents", collect_list(partner).over(window.rangeBetween(0, max_gap))
        )
        .select(*PING_COLUMNS, inline("residents"))
        .where(col(SIM) != col(PARTNER))
    )


def _cell_candidates(
    probes: DataFrame, partners: DataFrame, radius: float, max_gap: int
) -> DataFrame:
    """Pair each probe with the fixes of other SIMs in its cell whose bounding box is in range.

    Partner fixes are aggregated into one bounding box and time span per cell and SIM.
    """
    box_keys = ["cell", PARTNER]
    extents = [
        agg_func(name).alias(f"{bound}_{name}")
        for bound, agg_func in (("low", F.min), ("high", F.max))
        for name in (*AXES, TIME)
    ]
    boxes = checkpointed(
        partners.groupBy(box_keys).agg(count("*").alias("fixes"), *extents)
    )
    later_fixes = partners.select(
        *box_keys, *alias_columns(PING_COLUMNS[1:], _LATER_FIX_COLUMNS)
    )

    axis_distances = [
        greatest(col(f"low_{x}") - col(x), col(x) - col(f"high_{x}"), lit(0.0))
        for x in AXES
    ]
    in_range = (col(SIM) != col(PARTNER)) & (
        sum(d * d for d in axis_distances) <= radius**2
    )
    in_range &= col(TIME).between(
        add_micros(f"low_{TIME}", -max_gap), col(f"high_{TIME}")
    )

    # A cell's cost is its fix count times its SIM count, so join input size does not reveal skew.
    max_rows = slice_rows(probes.sparkSession)
    num_salts = ceil(F.sum("fixes") * (count("*") / max_rows)).alias("salts")
    cell_stats = boxes.groupBy("cell").agg(num_salts, F.sum("fixes").alias("crowd"))
    skewed_cells = Lookup(cell_stats.where(col("salts") > 1))
    if skewed_cells.rows.isEmpty():
        return probes.join(boxes, "cell").where(in_range).join(later_fixes, box_keys)

    # Salt in two dimensions: "shares" splits a box's own fixes and "lanes" splits other SIMs'.
    salt_counts = {
        "shares": ceil(col("fixes") / max_rows),
        "lanes": ceil((col("crowd") - col("fixes") + 1) / max_rows),
    }
    boxes = checkpointed(
        boxes.join(skewed_cells.rows, "cell", "left").withColumns(salt_counts)
    )
    skewed_boxes = Lookup(
        boxes.where("shares * lanes > 1").select(*box_keys, *salt_counts)
    )
    probes = skewed_cells.join_to(probes, ["cell"], "left").withColumn(
        "salt", _hash_salt("salts", SIM)
    )
    salted_boxes = boxes.withColumn("salt", _explode_salts("salts"))
    salted_probes = _join_without_coalescing(
        probes, salted_boxes, ["cell", "salt"]
    ).where(in_range)
    salted_probes = salted_probes.select(
        *box_keys,
        *PING_COLUMNS,
        _hash_salt("lanes", SIM).alias("lane"),
        _explode_salts("shares").alias("share"),
    )
    salted_partners = skewed_boxes.join_to(partners, box_keys, "left").select(
        *box_keys,
        *alias_columns(PING_COLUMNS[1:], _LATER_FIX_COLUMNS),
        _explode_salts("lanes").alias("lane"),
        _hash_salt("shares", PARTNER).alias("share"),
    )
    return _join_without_coalescing(
        salted_probes, salted_partners, [*box_keys, "lane", "share"]
    )


def _hash_salt(num_salts_col: str, sim_col: str) -> Column:
    return pmod(xxhash64(sim_col, TIME), coalesce(num_salts_col, lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(num_salts_col, lit(1)) - 1))


def _join_without_coalescing(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join without AQE partition coalescing, because the output is far larger than the input."""
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(partitions, *keys).join(
        right.repartition(partitions, *keys), keys
    )
