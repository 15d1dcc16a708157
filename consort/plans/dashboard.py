"""Report summaries for the dashboard and for follow-up investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping_id,
    isnull,
    lag,
    least,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from consort.functions.bands import DISTANCE_BANDS, distance_band, is_far
from consort.functions.text import parse_sim_id
from consort.operators import membership
from consort.operators.pairing import GAP_AND_MILES_COLUMNS, GROUP_PERIOD_KEYS
from consort.operators.periods import (
    PERIOD_KEYS,
    calendar,
    expand_by_period,
    period_bounds,
)
from consort.operators.ranking import top_n_per_key
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import ACCOUNT, SIM, SIM_NAME
from consort.sources.scratch import checkpointed

LABEL_COLUMNS = [ACCOUNT, "subscription_plan_name", "product_cluster"]


def labelled_report(edition: Edition) -> DataFrame:
    """Enrich the report with the account, plan and market of each row's first SIM.

    A SIM with several subscription rows gets the labels that sort first, preserving the row count.
    """
    join_keys = ["group_id", "objectid_t1"]
    subscriptions = membership.filter_known_accounts(edition.snapshot, edition.accounts)
    candidates = subscriptions.select(
        "group_id", parse_sim_id(SIM_NAME).alias("objectid_t1"), *LABEL_COLUMNS
    )
    labels = top_n_per_key(
        candidates, join_keys, [asc_nulls_last(label) for label in LABEL_COLUMNS]
    )
    return edition.report.join(labels, join_keys).select(
        *GROUP_PERIOD_KEYS,
        "objectid_t1",
        "objectid_t2",
        *GAP_AND_MILES_COLUMNS,
        *LABEL_COLUMNS,
    )


def distance_band_trend(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count groups per period and distance band, including empty combinations."""
    settings = settings or ReportSettings()
    report = Edition(spark, sources, settings).report
    counts = report.groupBy(*PERIOD_KEYS, distance_band(settings).alias("band")).count()
    period_bands = calendar(spark, settings).withColumn(
        "band", explode(lit(DISTANCE_BANDS))
    )
    group_count = coalesce("count", lit(0))
    previous_count = lag(group_count).over(
        Window.partitionBy("band").orderBy(*PERIOD_KEYS)
    )
    return period_bands.join(counts, [*PERIOD_KEYS, "band"], "left").select(
        *PERIOD_KEYS,
        "band",
        group_count.alias("group_count"),
        try_divide(
            group_count, F.sum(group_count).over(Window.partitionBy(*PERIOD_KEYS))
        ).alias("share"),
        (group_count - previous_count).alias("count_change"),
    )


def separation_cube(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Aggregate the report by month, market and plan, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions (month = 4, market = 2, plan = 1),
    which distinguishes a subtotal from a real null.
    """
    settings = settings or ReportSettings()
    dimensions = ["month", "product_cluster", "subscription_plan_name"]
    report = labelled_report(Edition(spark, sources, settings))
    grouping_sets = [
        [name for bit, name in enumerate(dimensions) if mask >> bit & 1] + ["group_id"]
        for mask in range(2 ** len(dimensions))
    ]
    # Pre-aggregating per group turns both distinct counts into plain counts.
    per_group = report.groupingSets(grouping_sets, "group_id", *dimensions).agg(
        grouping_id().alias("rolled_up"),
        count("*").alias("rows"),
        count_if(is_far(settings)).alias("far"),
        count("distance_miles").alias("located"),
        F.sum("distance_miles").alias("miles"),
    )
    return per_group.groupBy("rolled_up", *dimensions).agg(
        F.sum("rows").alias("report_rows"),
        F.sum("far").alias("far_rows"),
        count("*").alias("group_count"),
        count_if(col("far") > 0).alias("far_groups"),
        try_divide(F.sum("miles"), F.sum("located")).alias("mean_miles"),
    )


def top_separated_groups(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    limit: int = 100,
) -> DataFrame:
    """Rank the groups whose SIMs were most often far apart, to prioritize investigation."""
    groups = _group_totals(Edition(spark, sources, settings)).where(
        col("far_periods") > 0
    )
    sort_order = [desc("far_periods"), "located_periods", desc("max_miles"), "group_id"]
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return groups.orderBy(*sort_order).limit(limit).select(rank.alias("list_rank"), "*")


def account_separation_summary(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count each account's qualifying groups, and how many were located and were far apart."""
    edition = Edition(spark, sources, settings)
    located_count = count("max_miles")
    far_count = count_if(col("far_periods") > 0)
    totals = (
        edition.member_rows.select(ACCOUNT, "group_id")
        .distinct()
        .join(_group_totals(edition), "group_id", "left")
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("group_count"),
            located_count.alias("located_groups"),
            far_count.alias("far_groups"),
            try_divide(far_count, located_count).alias("far_share"),
            F.max("max_miles").alias("max_miles"),
        )
    )
    return edition.customers.join(totals, ACCOUNT)


def separation_streaks(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Find streaks of two or more consecutive periods in which a group's SIMs were far apart."""
    settings = settings or ReportSettings()
    far_rows = Edition(spark, sources, settings).report.where(is_far(settings))
    group_window = Window.partitionBy("group_id").orderBy("first_day")
    is_consecutive = date_add(lag("last_day").over(group_window), 1).eqNullSafe(
        col("first_day")
    )
    return (
        far_rows.withColumns(period_bounds(settings))
        .withColumn("opening", when(~is_consecutive, col("first_day")))
        .withColumn("start_date", F.max("opening").over(group_window))
        .groupBy("group_id", "start_date")
        .agg(
            F.max("last_day").alias("end_date"),
            count("*").alias("period_count"),
            F.max("distance_miles").alias("max_miles"),
        )
        .where(col("period_count") >= 2)
        .withColumn("ongoing", date_add("end_date", 1) == settings.run_month)
    )


def report_coverage(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return whether each qualifying group and period has a report row and, if not, why."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    groups = edition.combinations.select("group_id").dropna().distinct()
    group_sizes = edition.member_names.groupBy("group_id").agg(
        count("*").alias("members")
    )
    activity = edition.tagged.groupBy(GROUP_PERIOD_KEYS).agg(
        count("*").alias("pings"), count_distinct(SIM).alias("reporting_sims")
    )
    count_columns = ["members", "pings", "reporting_sims"]
    outcome = (
        when(col("members") < 2, "too_few_members")
        .when(col("pings") == 0, "no_pings")
        .when(col("reporting_sims") == 1, "one_sim")
        .when(isnull("objectid_t1"), "no_match")
        .otherwise("paired")
    )
    return (
        expand_by_period(groups.join(group_sizes, "group_id", "left"), settings)
        .join(activity, GROUP_PERIOD_KEYS, "left")
        .join(edition.report, GROUP_PERIOD_KEYS, "left")
        .fillna(0, count_columns)
        .select(*GROUP_PERIOD_KEYS, *count_columns, outcome.alias("outcome"))
    )


def review_sample(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    seed: int = 0,
    per_stratum: int = 20,
) -> DataFrame:
    """Return a reproducible sample of report rows for manual review, stratified by month and band.

    Rows are ranked by a seeded hash of their key, so sampling is uniform within a stratum and
    independent of row order. ``weight`` is the number of rows that each sampled row represents.
    """
    settings = settings or ReportSettings()
    stratum_keys = ["month", "band"]
    report = Edition(spark, sources, settings).report
    rows = checkpointed(
        report.select(
            *GROUP_PERIOD_KEYS, distance_band(settings).alias("band"), "distance_miles"
        )
    )
    stratum_sizes = rows.groupBy(stratum_keys).agg(count("*").alias("stratum_rows"))
    hash_order = [xxhash64(lit(seed), *GROUP_PERIOD_KEYS), *GROUP_PERIOD_KEYS]
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    sample = top_n_per_key(rows, stratum_keys, hash_order, per_stratum).join(
        stratum_sizes, stratum_keys
    )
    return sample.select(*rows.columns, "stratum_rows", weight.alias("weight"))


def _group_totals(edition: Edition) -> DataFrame:
    is_far_apart = is_far(edition.settings)
    return edition.report.groupBy("group_id").agg(
        count_if(is_far_apart).alias("far_periods"),
        count("distance_miles").alias("located_periods"),
        F.max("distance_miles").alias("max_miles"),
        F.max(when(is_far_apart, col("noted_datetime_t1"))).alias("last_far_time"),
    )
