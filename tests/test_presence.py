"""Online intervals are computed in partitions whose size is independent of input volume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from consort.functions.times import HOUR, add_micros
from consort.operators.presence import online_intervals
from consort.operators.skew import SLICE_ROWS_SETTING
from consort.sources.schemas import SIM, TIME
from tests.fleets import utc
from tests.sessions import create_session


@pytest.mark.parametrize("pings", [600, 2400])
def test_partition_size_stays_bounded_as_ping_count_grows(spark, pings):
    session = create_session(spark, {SLICE_ROWS_SETTING: "10"})
    time = add_micros(lit(utc("2023-08-01 00:30")), col("id") * HOUR)
    tagged_df = session.range(pings).select(col("id") % 50, col("id") % 100, time)
    intervals_df = online_intervals(tagged_df.toDF("group_id", SIM, TIME))
    partition_totals = (
        intervals_df.groupBy(spark_partition_id()).agg(F.sum("micros") / HOUR).collect()
    )
    hours = [row[1] for row in partition_totals]
    assert sum(hours) == pings and max(hours) < 200
