"""Extract a group's *handovers*: consecutive fixes that come from different SIMs.

Unlike pairs, handovers have no maximum time gap, and there is at most one per fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from consort.functions.times import HOUR
from consort.operators.sequences import Sequences
from consort.operators.tracks import INBOUND
from consort.sources.schemas import SIM, TIME

# Two fixes could come from the same vessel if they are within this tolerance plus the distance
# covered at cruising speed in the time between them.
TOLERANCE_MILES = 5
CRUISING_MPH = 25


def handovers(timeline: Sequences) -> DataFrame:
    """Return each handover's group, end time, ``hours``, ``miles`` and ``impossible`` flag.

    Args:
        timeline: The output of ``fixes_in_order``, keyed by group.
    """
    hours = INBOUND.micros / HOUR
    return (
        timeline.neighbours(col("fix"), previous=-1)
        .rows.where(col(f"previous.{SIM}") != col(SIM))
        .select("group_id", TIME, hours.alias("hours"), INBOUND.miles.alias("miles"))
        .withColumn(
            "impossible", col("miles") > TOLERANCE_MILES + CRUISING_MPH * col("hours")
        )
    )
