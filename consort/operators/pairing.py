"""Band join that pairs pings from different SIMs of the same group that are close in time.

A self-join on the group alone is quadratic, and a high-volume SIM mostly joins to its own pings.
Two extra join keys keep the cost proportional to the number of output pairs:

* a *match* id, which puts any two SIMs of a group on opposite sides of the join exactly once and
  never joins a SIM to itself (:func:`bracket`), and
* a time bin, so that a ping is only compared with pings close in time (:func:`band_join`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
)

from consort.functions.geo import (
    haversine_miles_if_valid,
    to_wkt_point,
    position_from_columns,
)
from consort.functions.times import (
    MINUTE,
    micros_between,
    add_micros,
    time_bin,
    to_whole_units,
)
from consort.operators.sequences import Sequences
from consort.operators.skew import HotKeys, find_bursting_keys
from consort.sources.schemas import SIM, TIME

GROUP_PERIOD_KEYS = ["group_id", "month", "period"]
PING_COLUMNS = [SIM, TIME, "longitude", "latitude"]
FIRST_PING_COLUMNS = ["objectid_t1", "noted_datetime_t1", "longitude_t1", "latitude_t1"]
SECOND_PING_COLUMNS = [
    "objectid_t2",
    "noted_datetime_t2",
    "longitude_t2",
    "latitude_t2",
]
PAIR_COLUMNS = [*FIRST_PING_COLUMNS, *SECOND_PING_COLUMNS]
GAP_AND_MILES_COLUMNS = ["between_two_accessid_minutes", "distance_miles"]
PARTNER = "partner_accessid"


def alias_columns(columns: Sequence[str], names: Sequence[str]) -> list[Column]:
    """Alias each column to the name at the same position in ``names``."""
    return [
        col(column).alias(name) for column, name in zip(columns, names, strict=True)
    ]


def bracket(members: DataFrame) -> DataFrame:
    """Assign ``match`` join keys so that every two SIMs of a group are joined exactly once.

    SIMs are ranked by id. Ranks are grouped into blocks of 1, 2, 4, ... and each block is matched
    with its sibling, so a SIM in a group of k gets at most ceil(log2(k)) match keys: just one in
    a group of two.

    Args:
        members: Distinct ``group_id`` and ``accessid``.

    Returns:
        The input columns plus ``match`` and ``upper``, which flags the side with the higher SIM ids.
    """
    ranked = (
        Sequences.of(members, ["group_id"], SIM)
        .running_total(lit(1), "seat", "seats")
        .rows
    )
    levels = sequence(lit(0), log2("seats").cast("int"))
    return (
        ranked.withColumn("level", explode(levels))
        .withColumn("block", expr("shiftright(seat - 1, level)"))
        # The match id is the first zero-based rank of the upper block, which may be out of range.
        .withColumn("match", expr("shiftleft(block | 1, level)"))
        .where(col("match") < col("seats"))
        .select("group_id", SIM, "match", (col("seat") > col("match")).alias("upper"))
    )


def find_bursting_sims(pings: DataFrame, band_minutes: int) -> HotKeys | None:
    """Find SIMs with more pings in one band-join time bin than a single task should process."""
    return find_bursting_keys(pings, [SIM], time_bin(TIME, _bin_width(band_minutes)))


def _bin_width(band_minutes: int) -> int:
    return max(2 * band_minutes * MINUTE, 1)


def with_salt_buckets(matches: DataFrame, hot_sims: HotKeys | None) -> DataFrame:
    """Add the salting columns for the band join if there are any hot SIMs.

    ``lanes`` is the number of salt buckets that a match's hottest SIM needs, and ``floods`` flags
    that SIM's side of the join. Time bins alone would not distribute a burst or a streaming
    micro-batch, which spans only a few bins.
    """
    if hot_sims is None:
        return matches
    join_keys = ["group_id", "match"]
    hottest = F.max(struct(hot_sims.salts.alias("lanes"), "upper")).alias("busiest")
    skewed_matches = matches.where(hot_sims.condition).groupBy(join_keys).agg(hottest)
    return matches.join(skewed_matches, join_keys, "left").select(
        *matches.columns,
        coalesce("busiest.lanes", lit(1)).alias("lanes"),
        col("upper").eqNullSafe(col("busiest.upper")).alias("floods"),
    )


def _ping_salts() -> Column:
    """Return a ping's salts: one hashed bucket on the skewed side, otherwise every bucket."""
    hashed_salt = array(pmod(F.hash(TIME), "lanes"))
    return when(col("floods"), hashed_salt).otherwise(
        sequence(lit(0), col("lanes") - 1)
    )


def pair_gap() -> Column:
    """Return the absolute time between a pair's pings, in microseconds."""
    return F.abs(micros_between("noted_datetime_t1", "noted_datetime_t2"))


def band_join(
    pings: DataFrame,
    keys: Sequence[str],
    band_minutes: int,
    distinct: bool = False,
    either: str | None = None,
) -> DataFrame:
    """Pair pings of different SIMs that match on ``keys`` and lie within the band, inclusive.

    Args:
        pings: Pings, with or without coordinates, joined to the result of :func:`bracket` or
            :func:`with_salt_buckets`.
        keys: Join keys. Must include ``group_id``.
        distinct: Deduplicate each side before the join. Otherwise duplicate pings produce
            duplicate pairs.
        either: A boolean column that must be true for at least one ping of a pair.

    Returns:
        The keys and both pings, with the higher SIM id first.
    """
    band_micros = band_minutes * MINUTE
    bin_width = _bin_width(band_minutes)
    band_bins = sequence(
        *[
            time_bin(add_micros(TIME, offset), bin_width)
            for offset in (-band_micros, band_micros)
        ]
    )
    ping_columns = [column for column in PING_COLUMNS if column in pings.columns]
    match_keys = ["match"]
    if "lanes" in pings.columns:
        pings, match_keys = pings.withColumn("lane", explode(_ping_salts())), [
            "match",
            "lane",
        ]
    flags = [either] if either else []

    def build_side(upper: bool, names: Sequence[str], bins: Column) -> DataFrame:
        df = pings.where(col("upper") == upper).select(
            *keys, *match_keys, *ping_columns, *flags
        )
        df = df.distinct() if distinct else df
        return df.withColumn("bin", bins).withColumnsRenamed(
            dict(zip([*PING_COLUMNS, *flags], names))
        )

    left = build_side(True, [*FIRST_PING_COLUMNS, "flag_t1"], explode(band_bins))
    right = build_side(
        False, [*SECOND_PING_COLUMNS, "flag_t2"], time_bin(TIME, bin_width)
    )
    pairs = left.join(right, [*keys, *match_keys, "bin"]).where(
        pair_gap() <= band_micros
    )
    if either:
        pairs = pairs.where("flag_t1 OR flag_t2")
    return pairs.drop(*match_keys, "bin", "flag_t1", "flag_t2")


def expand_by_partner_sim(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repeat each row once for every other SIM in ``candidates`` with the same keys.

    The other SIM is added as ``partner_accessid``. Using it as a key in the next join prevents a
    SIM from joining to its own rows. Intended for SIMs whose grouping is not known in advance.
    """
    partners = candidates.select(*keys, col(SIM).alias(PARTNER)).distinct()
    return df.join(partners, list(keys)).where(col(SIM) != col(PARTNER))


def both_pings() -> Column:
    """Return a pair's two pings as an array of structs with the ping table's column names."""
    return array(
        *[
            struct(*alias_columns(side, PING_COLUMNS))
            for side in (FIRST_PING_COLUMNS, SECOND_PING_COLUMNS)
        ]
    )


def in_both_directions(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every pair twice: once unchanged and once with its sides swapped."""
    swapped = struct(
        *alias_columns([*SECOND_PING_COLUMNS, *FIRST_PING_COLUMNS], PAIR_COLUMNS)
    )
    return pairs.select(*keys, inline(array(struct(*PAIR_COLUMNS), swapped)))


def with_band_bounds(
    pairs: DataFrame, band_minutes: int, about: str = "noted_datetime_t1"
) -> DataFrame:
    """Add the band bounds ``minus`` and ``plus`` around ``about``, by default the first ping."""
    band_micros = band_minutes * MINUTE
    return pairs.withColumns(
        {
            "minus": add_micros(about, -band_micros),
            "plus": add_micros(about, band_micros),
        }
    )


def with_gap_and_miles(pairs: DataFrame) -> DataFrame:
    """Add the gap in whole minutes and the distance, which is null if a position is invalid."""
    return pairs.withColumns(
        {
            "between_two_accessid_minutes": to_whole_units(pair_gap(), MINUTE),
            "distance_miles": haversine_miles_if_valid(
                position_from_columns("_t1"), position_from_columns("_t2")
            ),
        }
    )


def with_map_columns(pairs: DataFrame, band_minutes: int) -> DataFrame:
    """Add the band's full width in whole hours and both positions as WKT points."""
    return pairs.withColumns(
        {
            "time_window_in_hour": lit(2 * band_minutes // 60).cast("long"),
            "geopoint1": to_wkt_point(position_from_columns("_t1")),
            "geopoint2": to_wkt_point(position_from_columns("_t2")),
        }
    )


def closest_per_moment(pairs: DataFrame) -> DataFrame:
    """Return the minimum non-null distance per group and ``moment``, a pair's later timestamp."""
    moment = greatest("noted_datetime_t1", "noted_datetime_t2").alias("moment")
    valid_pairs = pairs.where(isnotnull("distance_miles"))
    return valid_pairs.groupBy("group_id", moment).agg(
        F.min("distance_miles").alias("distance_miles")
    )
