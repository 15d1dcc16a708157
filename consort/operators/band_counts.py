"""Count the pairs within several time bands without materialising them.

A ping at time t has S(t + b) - S(t - b - 1) partners within band b, where S is the running count
of the other side's pings. This costs one sort, regardless of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from consort.functions.times import MINUTE
from consort.operators.sequences import Sequences
from consort.operators.skew import find_hot_keys
from consort.sources.schemas import TIME
from consort.sources.scratch import checkpointed


def count_pairs(
    entries: DataFrame, keys: Sequence[str], bands: Sequence[int]
) -> DataFrame:
    """Count the ``pairs`` per key and ``band_minutes``, omitting zero counts.

    Args:
        entries: Pings joined to their matches, as for the band join. Duplicates are counted.
    """
    match_keys = [*keys, "match"]
    pings = entries.select(*match_keys, "upper", unix_micros(TIME).alias("at"))
    ping_counts = pings.groupBy(*match_keys, "at").agg(
        count_if("upper").alias("asking"), count_if(~col("upper")).alias("counted")
    )
    hot_keys = find_hot_keys(pings, match_keys, "at")
    if hot_keys is None:
        partial_counts = _count_by_range_frames(ping_counts, match_keys, bands)
    else:
        skewed_df = _probe_from_smaller_side(
            checkpointed(ping_counts.where(hot_keys.condition)), match_keys
        )
        partial_counts = _count_by_range_frames(
            ping_counts.where(~hot_keys.condition), match_keys, bands
        )
        partial_counts = partial_counts.unionByName(
            _count_by_markers(skewed_df, match_keys, bands)
        )
    totals = partial_counts.groupBy(*keys, "band_minutes").agg(
        F.sum("pairs").alias("pairs")
    )
    return totals.where(col("pairs") > 0)


def _band_offsets(band_minutes: int) -> dict[int, int]:
    """Return the time offsets at which to read the running count, keyed by each term's sign."""
    return {1: band_minutes * MINUTE, -1: -band_minutes * MINUTE - 1}


def _count_by_range_frames(
    ping_counts: DataFrame, keys: list[str], bands: Sequence[int]
) -> DataFrame:
    """Count pairs using range window frames, for match keys that fit in one task."""
    window = Window.partitionBy(*keys).orderBy("at")

    def running_count_at(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("counted").over(frame), lit(0))

    counts = []
    for band in bands:
        num_partners = sum(
            sign * running_count_at(offset)
            for sign, offset in _band_offsets(band).items()
        )
        counts += [lit(band), col("asking") * num_partners]
    probe_df = ping_counts.withColumn("counts", create_map(*counts)).where(
        col("asking") > 0
    )
    return probe_df.select(*keys, explode("counts").alias("band_minutes", "pairs"))


def _probe_from_smaller_side(ping_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Make the smaller side of each hot key the probe side. The pair count is unaffected."""
    swap_flags = ping_counts.groupBy(keys).agg(
        (F.sum("asking") > F.sum("counted")).alias("swap")
    )
    swapped_cols = {
        side: when(col("swap"), col(other)).otherwise(col(side))
        for side, other in (("asking", "counted"), ("counted", "asking"))
    }
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    return (
        ping_counts.join(broadcast(swap_flags), keys)
        .withColumns(swapped_cols)
        .drop("swap")
    )


def _count_by_markers(
    ping_counts: DataFrame, keys: list[str], bands: Sequence[int]
) -> DataFrame:
    """Count pairs using marker rows at the band boundaries, so a key can be split across tasks."""
    bounds = [
        struct(
            lit(band).alias("band_minutes"),
            (col("at") + offset).alias("at"),
            (col("asking") * sign).alias("factor"),
        )
        for band in bands
        for sign, offset in _band_offsets(band).items()
    ]
    markers = ping_counts.where(col("asking") > 0).select(*keys, inline(array(*bounds)))
    partner_counts = ping_counts.where(col("counted") > 0).select(
        *keys, "at", "counted"
    )
    # Nulls sort first, so pings are counted before any markers with the same timestamp.
    timeline = partner_counts.unionByName(markers, allowMissingColumns=True)
    running_counts = Sequences.of(timeline, keys, "at", "band_minutes").running_total(
        zeroifnull("counted"), "so_far", "overall"
    )
    return running_counts.rows.where(isnotnull("band_minutes")).select(
        *keys, "band_minutes", (col("factor") * col("so_far")).alias("pairs")
    )
