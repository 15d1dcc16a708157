"""Analyses over all ping pairs, including those the report does not select."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from consort.functions.bands import is_far
from consort.functions.geo import grid_cell, position_from_columns
from consort.functions.times import MINUTE, midnight, add_micros, to_whole_units
from consort.operators import membership, pairing, quantiles
from consort.operators.band_counts import count_pairs
from consort.operators.lookups import Lookup
from consort.operators.pairing import GROUP_PERIOD_KEYS, PING_COLUMNS
from consort.operators.periods import period_bounds, period_labels
from consort.operators.sequences import Sequences
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import SIM, TIME
from consort.sources.scratch import checkpointed


def any_size_group_distances(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Aggregate monthly distances between paired SIMs for groups of any size."""
    edition = Edition(spark, sources, settings)
    snapshot = membership.filter_known_accounts(edition.snapshot, edition.accounts)
    matches = Lookup(
        edition.matches_among(checkpointed(membership.installed_sims(snapshot)))
    )
    return (
        edition.distinct_pairs(edition.pings, matches)
        .groupBy("group_id", "month", "objectid_t1", "objectid_t2")
        .agg(
            F.count("*").alias("pairs"),
            F.count("distance_miles").alias("located_pairs"),
            F.min("distance_miles").alias("min_miles"),
            F.max("distance_miles").alias("max_miles"),
        )
    )


def period_distance_profile(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return exact distance statistics and the reported distance per group and period."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    miles = col("distance_miles")
    count = col("count")
    distance_stats = (
        quantiles.cumulative_counts(edition.pairs, GROUP_PERIOD_KEYS, "distance_miles")
        .groupBy(GROUP_PERIOD_KEYS)
        .agg(
            F.sum(count).alias("pairs"),
            F.max("values").alias("located_pairs"),
            F.sum(when(is_far(settings), count).otherwise(0)).alias("far_pairs"),
            F.min(miles).alias("min_miles"),
            quantiles.median("distance_miles").alias("median_miles"),
            try_divide(F.sum(miles * count), F.max("values")).alias("mean_miles"),
            F.max(miles).alias("max_miles"),
        )
    )
    reported_distances = edition.report.select(
        *GROUP_PERIOD_KEYS, miles.alias("reported_miles")
    )
    return distance_stats.join(reported_distances, GROUP_PERIOD_KEYS)


def edge_crossing_pairs(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return pairs excluded from the report because they cross a period boundary."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    band_micros = settings.band_minutes * MINUTE
    bounds = period_bounds(settings)
    is_near_boundary = (
        add_micros(TIME, -band_micros) < midnight(bounds["first_day"])
    ) | (add_micros(TIME, band_micros) >= midnight(date_add(bounds["last_day"], 1)))
    matched_pings = edition.matches.join_to(
        edition.pings.where(is_near_boundary).select(SIM, TIME)
    )
    first, second = (
        struct(
            col(f"noted_datetime{suffix}").alias("time"),
            col(f"objectid{suffix}").alias("sim"),
        )
        for suffix in ("_t1", "_t2")
    )
    return (
        pairing.band_join(
            matched_pings, ["group_id"], settings.band_minutes, distinct=True
        )
        .withColumns(
            {"earlier": least(first, second), "later": greatest(first, second)}
        )
        .withColumns(period_labels("later.time", settings))
        .where(col("earlier.time") < midnight(bounds["first_day"]))
        .select(
            "group_id",
            col("earlier.sim").alias("earlier_accessid"),
            col("earlier.time").alias("earlier_time"),
            col("later.sim").alias("later_accessid"),
            col("later.time").alias("later_time"),
            bounds["first_day"].alias("edge_date"),
            to_whole_units(pairing.pair_gap(), MINUTE).alias("gap_minutes"),
        )
    )


def tolerance_sweep(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    bands: Sequence[int] = (5, 15, 30, 60, 120, 240),
) -> DataFrame:
    """Count pairs, report rows and paired groups for each time band width, given in minutes."""
    edition = Edition(spark, sources, settings)
    pair_counts = count_pairs(
        edition.matches.join_to(edition.pings), GROUP_PERIOD_KEYS, bands
    )
    totals = pair_counts.groupBy("band_minutes").agg(
        F.sum("pairs").alias("pairs"),
        F.count("*").alias("report_rows"),
        count_distinct("group_id").alias("paired_groups"),
    )
    bands_df = spark.tvf.explode(lit(list(bands)).cast("array<long>")).toDF(
        "band_minutes"
    )
    return bands_df.join(totals, "band_minutes", "left").fillna(0)


def separation_episodes(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return intervals when a group's SIMs were far apart, with the time they were next close."""
    settings = settings or ReportSettings()
    pairs = Edition(spark, sources, settings).located_pairs
    observations = checkpointed(pairing.closest_per_moment(pairs)).withColumn(
        "far", is_far(settings)
    )
    far_observations = (
        Sequences.of(observations, ["group_id"], "moment")
        .neighbours(struct("moment", "far"), previous=-1, next=1)
        .where(col("far"))
        .spread(
            "started_at", when(~col("previous.far").eqNullSafe(True), col("moment"))
        )
    )
    return far_observations.rows.groupBy("group_id", "started_at").agg(
        F.max("moment").alias("last_far_at"),
        F.max(when(~col("next.far"), col("next.moment"))).alias("rejoined_at"),
        F.count("*").alias("moments"),
        F.max("distance_miles").alias("max_miles"),
    )


def separation_map_grid(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    cell_degrees: Sequence[int] = (1, 5, 30),
) -> DataFrame:
    """Count paired pings, and those far from a partner, per month and map grid cell."""
    settings = settings or ReportSettings()
    pairs = Edition(spark, sources, settings).located_pairs
    paired_pings = (
        pairs.select(
            "group_id", "month", "distance_miles", inline(pairing.both_pings())
        )
        .groupBy("group_id", "month", *PING_COLUMNS)
        .agg(bool_or(is_far(settings)).alias("far"))
    )
    cell_sizes = lit(list(cell_degrees)).cast("array<long>")
    return (
        paired_pings.withColumn("cell_degrees", explode(cell_sizes))
        .withColumns(grid_cell(position_from_columns(), col("cell_degrees")))
        .groupBy("cell_degrees", "month", "cell_west", "cell_south")
        .agg(
            F.count("*").alias("sightings"),
            count_if("far").alias("far_sightings"),
            count_distinct("group_id").alias("group_count"),
        )
    )
