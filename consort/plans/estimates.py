"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
)

from consort.functions.geo import grid_cell, position_from_columns
from consort.functions.times import utc_month
from consort.operators.fixes import to_fixes
from consort.operators.heavy_hitters import heavy_hitters
from consort.operators.periods import filter_report_months
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable

SEA_AREA_DEGREES = 10
SEA_AREA_KEYS = ["cell_west", "cell_south"]

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of about 1%.
SKETCH_BITS = 13

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2000


def approx_reporting_sims(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of reporting SIMs per sea area.

    Both estimates are derived from sketches stored at ``target``, one per month and area.
    """
    settings = settings or ReportSettings()
    fixes = to_fixes(
        filter_report_months(read_loaded_positions(spark, sources), settings)
    )
    sketches = VersionedTable(
        spark, target or new_scratch_path(spark, "sim-sketches"), month="month"
    )
    sketches.replace(
        fixes.withColumns(
            {
                "month": utc_month(TIME),
                **grid_cell(position_from_columns(), SEA_AREA_DEGREES),
            }
        )
        .groupBy("month", *SEA_AREA_KEYS)
        .agg(count("*").alias("fixes"), hll_sketch_agg(SIM, SKETCH_BITS).alias("sims"))
    )
    cumulative_sketch = hll_union_agg("sims").over(
        Window.partitionBy(*SEA_AREA_KEYS).orderBy("month")
    )
    return sketches.read().select(
        "month",
        *SEA_AREA_KEYS,
        "fixes",
        hll_sketch_estimate("sims").alias("month_sims"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_sims"),
    )


def approx_distance_quantiles(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    ranks: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate monthly percentiles of pair distance, to help choose a distance threshold."""
    probabilities = [rank / 100 for rank in ranks]
    estimates = percentile_approx("distance_miles", probabilities, PERCENTILE_ACCURACY)
    by_rank = map_from_arrays(lit(list(ranks)).cast("array<long>"), estimates)
    return (
        Edition(spark, sources, settings)
        .located_pairs.groupBy("month")
        .agg(count("*").alias("pairs"), by_rank.alias("by_rank"))
        .select("*", explode("by_rank").alias("percentile_rank", "distance_miles"))
        .select("month", "percentile_rank", "pairs", "distance_miles")
    )


def approx_chatty_sims(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: all SIMs that send at least ``min_share`` of a month's pings."""
    pings = Edition(spark, sources, settings).pings.where(isnotnull(SIM))
    return heavy_hitters(pings, "month", SIM, min_share).select(
        "month",
        SIM,
        col("total").alias("month_pings"),
        col("count").alias("estimated_pings"),
    )
