"""As-of joins between the fixes of a group's SIMs, using sorts instead of pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from consort.functions.geo import interpolate, position_from_struct
from consort.functions.times import micros_between, time_bin
from consort.operators.pairing import PARTNER, PING_COLUMNS
from consort.operators.sequences import Sequences
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed


def with_nearest_partner(timeline: Sequences) -> DataFrame:
    """Add ``partner``: the fix of another SIM that is nearest in time, as a struct, or null.

    Ties go to the earlier fix, then to the higher SIM id. The cost is linear for any group size.

    Args:
        timeline: The result of ``fixes_in_order`` keyed by group.
    """

    def get_other_sim_fix(top_two_column: str) -> Column:
        highest = col(f"{top_two_column}.highest")
        return when(highest[SIM] != col(SIM), highest).otherwise(
            col(f"{top_two_column}.runner_up")
        )

    # In a run of consecutive fixes from one SIM, only the first and last are adjacent to another
    # SIM, so their neighbours are forward- and back-filled across the run.
    filled = (
        timeline.per_piece(_with_top_two_sims)
        .neighbours(col("now"), previous=-1, next=1)
        .with_columns(
            here=get_other_sim_fix("now"),
            before=get_other_sim_fix("previous"),
            after=get_other_sim_fix("next"),
        )
        .drop("now", "previous", "next")
        .spread_both_ways(("earlier", col("before")), ("later", col("after")))
    )
    later_is_closer = micros_between(TIME, f"later.{TIME}") < micros_between(
        f"earlier.{TIME}", TIME
    )
    partner = coalesce("here", when(later_is_closer, col("later")), "earlier", "later")
    return filled.rows.select(*timeline.rows.columns, partner.alias("partner"))


def _with_top_two_sims(fixes: DataFrame, piece: list[str]) -> DataFrame:
    """Add ``now``: the fixes of the ``highest`` and ``runner_up`` SIM ids at a row's timestamp."""
    timestamp_window = Window.partitionBy(*piece).orderBy(TIME).rangeBetween(0, 0)
    other_sim_fix = when(col(SIM) != col(f"highest.{SIM}"), col("fix"))
    return (
        fixes.withColumn("highest", F.max("fix").over(timestamp_window))
        .withColumn(
            "now",
            struct(
                "highest",
                F.max(other_sim_fix).over(timestamp_window).alias("runner_up"),
            ),
        )
        .drop("highest")
    )


def with_partner_positions(tracks: Sequences, max_span: int) -> DataFrame:
    """Interpolate the position of every other SIM in the group at each fix's timestamp.

    Args:
        tracks: The result of ``fixes_in_order`` keyed by group and SIM.
        max_span: Maximum gap between the partner's two surrounding fixes, in microseconds.

    Returns:
        The fix with ``partner_accessid``, ``span``, ``longitude_partner`` and
        ``latitude_partner``, for each partner whose surrounding fixes are close enough.
    """
    can_interpolate = micros_between(TIME, "next") <= max_span
    valid_until = when(can_interpolate, col("next")).otherwise(col(TIME)).alias("until")
    fixes = checkpointed(
        tracks.neighbours(col(TIME), next=1).rows.select(
            "group_id", *PING_COLUMNS, valid_until
        )
    )
    # Only look up partners whose coverage in the fix's time bin includes the fix's timestamp.
    bins = sequence(time_bin(TIME, max_span), time_bin("until", max_span))
    coverage = (
        fixes.withColumn("bin", explode(bins))
        .groupBy("group_id", "bin", col(SIM).alias(PARTNER))
        .agg(F.min(TIME).alias("known_from"), F.max("until").alias("known_until"))
    )
    lookups = (
        fixes.withColumn("bin", time_bin(TIME, max_span))
        .join(coverage, ["group_id", "bin"])
        .where(col(SIM) != col(PARTNER))
        .where(col(TIME).between(col("known_from"), col("known_until")))
    )
    # Union each lookup row into its partner's track. It sorts after a fix with the same timestamp.
    timeline = checkpointed(
        lookups.select("group_id", *PING_COLUMNS, PARTNER)
        .unionByName(fixes.select("group_id", *PING_COLUMNS, col(SIM).alias(PARTNER)))
        .withColumn("is_question", col(SIM) != col(PARTNER))
    )
    partner_fix = when(~col("is_question"), struct(TIME, "longitude", "latitude"))
    is_exact_match = col(f"before.{TIME}") == col(TIME)
    matched = (
        Sequences.of(timeline, ["group_id", PARTNER], TIME, "is_question")
        .neighbours(partner_fix, before=-1, after=1)
        .rows.where("is_question")
        .withColumn(
            "after", when(is_exact_match, col("before")).otherwise(col("after"))
        )
        .withColumn("span", micros_between(f"before.{TIME}", f"after.{TIME}"))
        .where(col("span") <= max_span)
    )
    fraction = micros_between(f"before.{TIME}", TIME) / greatest("span", lit(1))
    partner_position = interpolate(
        position_from_struct("before"), position_from_struct("after"), fraction
    )
    return matched.select(
        "group_id",
        *PING_COLUMNS,
        PARTNER,
        "span",
        partner_position.longitude.alias("longitude_partner"),
        partner_position.latitude.alias("latitude_partner"),
    )
