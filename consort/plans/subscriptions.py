"""Audits and histories of the subscription base. These plans do not read ping data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    when,
)

from consort.operators import membership
from consort.operators.components import connected_components
from consort.operators.periods import month_series
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import ACCOUNT, SIM_NAME
from consort.sources.scratch import checkpointed


def membership_funnel(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count subscription rows left after each successive membership rule, per snapshot month."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    plan_keys = membership.plan_key()
    instance_keys = ["month", "instance_id"]
    qualifying = membership.combinations_of_size(
        edition.all_snapshots, settings.group_size
    )
    qualifying = qualifying.select(*plan_keys, lit(True).alias("qualifies")).distinct()
    # Include every instance on a covered plan, whether or not its group qualifies.
    instances = (
        edition.all_snapshots.select("instance_id", *plan_keys)
        .distinct()
        .join(checkpointed(qualifying), plan_keys, "left")
        .groupBy(instance_keys)
        .agg(bool_or(isnotnull("qualifies")).alias("in_group"))
    )
    flags = {
        "active": membership.is_active(settings),
        "installed": membership.is_installed(),
    }
    known_accounts = edition.accounts.distinct().withColumn("known", lit(True))
    # Pre-aggregate before each join to avoid skew from hot instance or account keys.
    row_counts = (
        membership.with_month(edition.subscriptions)
        .withColumns(flags)
        .groupBy(*instance_keys, ACCOUNT, *flags)
        .count()
        .join(instances, instance_keys, "left")
        .groupBy("month", ACCOUNT, "in_group", *flags)
        .agg(F.sum("count").alias("count"))
        .join(known_accounts, ACCOUNT, "left")
    )
    rules = {
        "snapshot_rows": lit(True),
        "active_rows": col("active"),
        "plan_rows": isnotnull("in_group"),
        "group_rows": col("in_group"),
        "account_rows": col("known"),
        "installed_rows": col("installed"),
    }
    count_exprs, passes_rules = [], lit(True)
    for name, rule in rules.items():
        passes_rules &= rule
        count_exprs.append(
            F.sum(when(passes_rules, col("count")).otherwise(0)).alias(name)
        )
    return row_counts.groupBy("month").agg(*count_exprs)


def group_size_audit(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Find groups whose qualification by row count conflicts with their distinct SIM count."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    group_sizes = (
        edition.snapshot.where(isnotnull("group_id"))
        .groupBy("group_id")
        .agg(
            membership.sim_row_count().alias("sim_rows"),
            count_distinct(SIM_NAME).alias("distinct_sims"),
        )
    )
    combination_counts = edition.combinations.groupBy("group_id").agg(
        count("subscription_plan_id").alias("qualifying_sets")
    )
    sim_count = col("distinct_sims")
    qualifies = col("qualifying_sets") > 0
    finding = (
        when(~qualifies & (sim_count == settings.group_size), "missed")
        .when(qualifies & (sim_count == 1), "single_sim")
        .when(qualifies & (sim_count > settings.group_size), "extra_sims")
    )
    group_stats = group_sizes.join(combination_counts, "group_id", "left").fillna(
        0, ["qualifying_sets"]
    )
    return group_stats.withColumn("finding", finding).where(isnotnull("finding"))


def group_base_movement(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count retained, new, reactivated and churned qualifying groups per month."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    qualifying = membership.combinations_of_size(
        edition.all_snapshots, settings.group_size
    )
    window = Window.partitionBy("group_id").orderBy("month")
    previous_month = lag("month").over(window)
    next_month = lead("month").over(window)
    status = (
        when(previous_month.isNull(), "new")
        .when(previous_month == add_months("month", -1), "kept")
        .otherwise("returned")
    )
    churn_status = when(~next_month.eqNullSafe(add_months("month", 1)), "lost")
    transitions = (
        qualifying.select("group_id", "month")
        .dropna()
        .distinct()
        .select(
            create_map("month", status, add_months("month", 1), churn_status).alias(
                "moves"
            )
        )
        .select(explode("moves").alias("month", "move"))
    )
    counts = transitions.groupBy("month").agg(
        count_if(col("move") != "lost").alias("group_count"),
        *[
            count_if(col("move") == transition).alias(f"{transition}_groups")
            for transition in ("kept", "new", "returned", "lost")
        ],
    )
    month_range = membership.with_month(edition.subscriptions).agg(
        month_series(F.min("month"), F.max("month")).alias("months")
    )
    return (
        month_range.select(explode("months").alias("month"))
        .join(counts, "month", "left")
        .fillna(0)
    )


def sim_membership_spells(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build membership history with one row per SIM, group and run of consecutive months."""
    edition = Edition(spark, sources, settings)
    member_keys = [SIM_NAME, "group_id"]
    row_number = F.row_number().over(Window.partitionBy(*member_keys).orderBy("month"))
    latest_month_end = edition.subscriptions.agg(last_day(F.max("view_month"))).scalar()
    return (
        edition.all_snapshots.select(*member_keys, "month")
        .dropna()
        .distinct()
        # Gaps and islands: month minus row number is constant across consecutive months.
        .withColumn("spell", add_months("month", -row_number))
        .groupBy(*member_keys, "spell")
        .agg(
            F.min("month").alias("valid_from"),
            last_day(F.max("month")).alias("valid_to"),
            count("*").alias("month_count"),
        )
        .withColumn("is_current", col("valid_to") == latest_month_end)
        .drop("spell")
    )


def linked_group_components(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find connected components of groups linked by reassigned SIMs or a shared scap id."""
    sim_key = when(col(SIM_NAME).rlike(r"\A[0-9]+\z"), col(SIM_NAME))
    scap_key = concat(lit("scap "), "scap_instance_id")
    groups = (
        read_source(spark, sources, "products")
        .select("instance_id", "group_id")
        .dropna()
    )
    # Link groups that share an instance, SIM or scap id to their minimum group id, which connects
    # n groups with n - 1 edges.
    instance_roots = checkpointed(
        groups.groupBy("instance_id").agg(F.min("group_id").alias("lead"))
    )
    links = checkpointed(
        read_source(spark, sources, "subscriptions")
        .select("instance_id", explode(array(sim_key, scap_key)).alias("tie"))
        .distinct()
        .join(instance_roots, "instance_id")
    )
    link_roots = checkpointed(links.groupBy("tie").agg(F.min("lead").alias("hub")))
    root_if_linked = F.min(when(isnotnull("tie"), col("lead"))).alias("lead")
    matched_groups = groups.distinct().join(
        links.groupBy("instance_id").agg(root_if_linked), "instance_id"
    )

    instance_edges = matched_groups.select("group_id", "lead").dropna()
    components = connected_components(
        instance_edges.union(links.join(link_roots, "tie").select("lead", "hub"))
    )
    return (
        matched_groups.select("group_id")
        .distinct()
        .join(components.withColumnRenamed("node", "group_id"), "group_id", "left")
        .select(
            "group_id",
            coalesce("component", "group_id").alias("family_id"),
            coalesce("size", lit(1)).alias("family_size"),
        )
    )
