"""Unsupervised outlier ranking of groups by their distances, time gaps and SIM usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log10,
    nullif,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from consort.functions.geo import is_valid, position_from_columns
from consort.models.handovers import handovers
from consort.operators.sequences import Sequences
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import SIM, SIM_NAME
from consort.sources.scratch import checkpointed

# In a normal distribution, the 10th and 90th percentiles lie this many standard deviations apart.
_DECILE_RANGE = 2.563

# Features are fractions or base-10 logarithms. This floor on the scale keeps small differences
# from producing large z-scores when most groups are nearly identical.
_MIN_SPREAD = 0.05


def unusual_group_scores(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each group's features, outlier score, rank and most anomalous feature.

    Each feature's median and scale are estimated from all groups. The score is the L2 norm of a
    group's robust z-scores, so about 2.5 is typical and anything above 5 is worth reviewing.
    """
    return rank_outliers(group_features(Edition(spark, sources, settings)), "group_id")


def group_features(edition: Edition) -> DataFrame:
    """Compute numeric features per group, null where there are too few pings or handovers.

    ``silent_share`` is the fraction of members with no pings. The imbalance excludes them.
    """
    ping_counts = edition.tagged.groupBy(
        "group_id", col(SIM).cast("string").alias(SIM_NAME)
    ).agg(
        count("*").alias("pings"),
        count_if(~is_valid(position_from_columns())).alias("invalid"),
    )
    nonzero_pings = nullif("pings", lit(0))
    imbalance = when(
        count(nonzero_pings) > 1, F.max(nonzero_pings) / F.min(nonzero_pings)
    )
    usage_features = (
        edition.member_names.join(ping_counts, ["group_id", SIM_NAME], "left")
        .fillna(0, ["pings", "invalid"])
        .groupBy("group_id")
        .agg(
            log10(F.sum("pings") + 1).alias("log_pings"),
            log10(imbalance).alias("log_imbalance"),
            avg((col("pings") == 0).cast("double")).alias("silent_share"),
            try_divide(F.sum("invalid"), F.sum("pings")).alias("invalid_share"),
        )
    )
    log_miles = log10(col("miles") + 1)
    handover_features = (
        handovers(edition.member_fixes_by("group_id"))
        .groupBy("group_id")
        .agg(
            avg(log_miles).alias("log_miles"),
            stddev(log_miles).alias("log_miles_spread"),
            avg(log10(col("hours") * 60 + 1)).alias("log_gap_minutes"),
            avg(col("impossible").cast("double")).alias("impossible_share"),
        )
    )
    return usage_features.join(handover_features, "group_id", "left")


def rank_outliers(features: DataFrame, key_col: str) -> DataFrame:
    """Score and rank rows, using every column except ``key_col`` as a feature.

    Centre and scale are estimated from percentiles so that outliers do not distort them.
    """
    features = checkpointed(features)
    feature_cols = [name for name in features.columns if name != key_col]
    z_scores = {}
    for name, deciles in zip(
        feature_cols, features.approxQuantile(feature_cols, [0.1, 0.5, 0.9], 1e-4)
    ):
        p10, median, p90 = deciles or (0.0, 0.0, 0.0)
        scale = max((p90 - p10) / _DECILE_RANGE, _MIN_SPREAD)
        z_scores[name] = coalesce(F.abs(col(name) - median) / scale, lit(0.0))

    named_scores = [
        struct(z.alias("size"), lit(name).alias("name")) for name, z in z_scores.items()
    ]
    scored = features.withColumns(
        {
            "score": sqrt(sum(z * z for z in z_scores.values())),
            "main_reason": array_max(array(*named_scores))["name"],
        }
    )
    with_sort_keys = scored.withColumns({"list": lit(0), "place": -col("score")})
    ordered = Sequences.of(with_sort_keys, ["list"], "place", key_col)
    ranked = ordered.running_total(lit(1), "list_rank", "size")
    return ranked.rows.select(
        "list_rank", key_col, "score", "main_reason", *feature_cols
    )
