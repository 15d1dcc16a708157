"""Select the representative pair of each group and period without generating all pairs.

The representative pair has the highest SIM id and, for that SIM, the smallest time gap. No third
ping can lie strictly between its two pings, because it would pair with one of them at a smaller
gap. It is therefore enough to sort by time and compare adjacent pings, and each ping yields at
most one candidate regardless of how often the SIMs report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bitwise_not,
    col,
    desc,
    expr,
    inline,
    lag,
    row_number,
    struct,
    when,
)

from consort.functions.times import MINUTE
from consort.operators.pairing import (
    FIRST_PING_COLUMNS,
    PING_COLUMNS,
    SECOND_PING_COLUMNS,
    both_pings,
    pair_gap,
    with_gap_and_miles,
)
from consort.operators.ranking import top_n_per_key
from consort.operators.sequences import Sequences
from consort.operators.skew import Sampler
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed


def pair_sort_order() -> list[Column]:
    """Return the total order used to rank the pairs of a group and period, best first."""
    coordinates = ["longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2"]
    return [
        desc("objectid_t1"),
        pair_gap(),
        asc("noted_datetime_t1"),
        asc("noted_datetime_t2"),
        desc("objectid_t2"),
        *map(asc_nulls_last, coordinates),
    ]


def representative_pairs(
    keyed_pings: DataFrame,
    keys: Sequence[str],
    band_minutes: int,
    probe: Sampler | None = None,
) -> DataFrame:
    """Return the top-ranked pair for each key that has one, with its time gap and distance.

    Args:
        keyed_pings: Pings with the key columns, usually group, month and period. Duplicates do
            not affect the result.
        probe: Sampler for hot key detection, passed to :meth:`Sequences.of`.
    """
    pings = keyed_pings.select(*keys, *PING_COLUMNS)
    timeline = Sequences.of(pings, keys, TIME, probe=probe)
    if timeline.busy is not None:
        candidates = _prune_candidates(timeline.busy, timeline.slice_keys, band_minutes)
        pings = timeline.calm.unionByName(candidates.select(*keys, *PING_COLUMNS))
    return with_gap_and_miles(_best_adjacent_pairs(pings, keys, band_minutes))


def with_pair_rank(
    pairs: DataFrame, keys: Sequence[str], rank_column: str
) -> DataFrame:
    """Add each pair's 1-based rank within its key, ordered by :func:`pair_sort_order`.

    Only pairs that tie on the first SIM and the gap are sorted together. The rank offset of each
    tie group comes from cumulative counts, first by SIM and then by gap.
    """
    pairs = checkpointed(pairs.withColumn("gap", pair_gap()))
    sim_keys = [*keys, "objectid_t1"]
    tie_keys = [*keys, "objectid_t1", "gap"]

    def count_preceding(
        group_keys: list[str], sort_key: Column, output_column: str
    ) -> DataFrame:
        counts = checkpointed(pairs.groupBy(group_keys).count()).withColumn(
            "order", sort_key
        )
        totals = Sequences.of(counts, group_keys[:-1], "order").running_total(
            col("count"), "n", "all"
        )
        return totals.rows.select(
            *group_keys, (col("n") - col("count")).alias(output_column)
        )

    rank_in_tie = row_number().over(
        Window.partitionBy(*tie_keys).orderBy(*pair_sort_order())
    )
    return (
        pairs.join(
            count_preceding(sim_keys, bitwise_not("objectid_t1"), "of_higher_sims"),
            sim_keys,
        )
        .join(count_preceding(tie_keys, col("gap"), "with_smaller_gaps"), tie_keys)
        .withColumn(
            rank_column, col("of_higher_sims") + col("with_smaller_gaps") + rank_in_tie
        )
        .select(*pairs.drop("gap").columns, rank_column)
    )


def _tie_break_order() -> list[Column]:
    """Return the sort order for pings with the same timestamp. The first ping is the *leader*."""
    return [desc(SIM), asc_nulls_last("longitude"), asc_nulls_last("latitude")]


def _best_adjacent_pairs(
    pings: DataFrame, keys: Sequence[str], band_minutes: int
) -> DataFrame:
    """Pair each ping with the preceding leader and keep the best pair per key, in one shuffle.

    A leader is paired with the leader of the previous timestamp, and any other ping with the
    leader of its own timestamp.
    """
    window = Window.partitionBy(*keys).orderBy(TIME, *_tie_break_order())
    is_leader = ~lag(TIME).over(window).eqNullSafe(col(TIME))
    has_higher_sim = col(SIM) > col(f"other.{SIM}")
    candidates = (
        pings.withColumn("own", struct(*PING_COLUMNS))
        .withColumn("leader", when(is_leader, col("own")))
        .withColumn("other", expr("lag(leader) IGNORE NULLS").over(window))
        .where(col(SIM) != col(f"other.{SIM}"))
        .select(
            *keys,
            when(has_higher_sim, col("own")).otherwise(col("other")).alias("first"),
            when(has_higher_sim, col("other")).otherwise(col("own")).alias("second"),
        )
        .select(*keys, "first.*", "second.*")
        .toDF(*keys, *FIRST_PING_COLUMNS, *SECOND_PING_COLUMNS)
        .where(pair_gap() <= band_minutes * MINUTE)
    )
    return top_n_per_key(candidates, keys, pair_sort_order())


def _prune_candidates(
    pings: DataFrame, slice_keys: Sequence[str], band_minutes: int
) -> DataFrame:
    """Reduce each time slice of a hot key to at most four candidate pings.

    The best pair either lies within one slice, where it is that slice's best pair, or consists of
    the last leader of one slice and the first leader of the next.
    """
    # Slicing never splits a timestamp, so deduplicate and keep only the top two SIMs per
    # timestamp before the slices are sorted.
    deduplicated = top_n_per_key(
        pings, [*slice_keys, TIME, SIM], _tie_break_order()[1:]
    )
    top_two = top_n_per_key(
        deduplicated, [*slice_keys, TIME], _tie_break_order(), count=2
    )
    return (
        _best_adjacent_pairs(top_two, slice_keys, band_minutes)
        .select(*slice_keys, inline(both_pings()))
        .unionByName(
            top_n_per_key(top_two, slice_keys, [asc(TIME), *_tie_break_order()])
        )
        .unionByName(
            top_n_per_key(top_two, slice_keys, [desc(TIME), *_tie_break_order()])
        )
    )
