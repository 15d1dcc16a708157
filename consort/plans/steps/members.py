"""Steps that derive the member list from subscription rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from consort.operators import membership
from consort.operators.periods import calendar
from consort.operators.ranking import top_n_per_key
from consort.plans.edition import Edition
from consort.plans.report import active_snapshot, group_members
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import ACCOUNT, SIM, SIM_NAME


def filter_active(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return active, closing-base subscription rows from all months."""
    settings = settings or ReportSettings()
    return read_source(spark, sources, "subscriptions").where(
        membership.is_active(settings)
    )


def filter_scalar_subquery(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Filter subscriptions to the calendar's last month, which determines membership."""
    settings = settings or ReportSettings()
    last_month = calendar(spark, settings).agg(F.max("month")).scalar()
    subscriptions = membership.with_month(
        Edition(spark, sources, settings).last_month_subscriptions
    )
    return subscriptions.where(col("month") == last_month).drop("month")


def plan_contains(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Flag whether each product row's plan name contains the plan token."""
    settings = settings or ReportSettings()
    is_covered = membership.is_on_plan(settings).alias("is_covered")
    products = read_source(spark, sources, "products")
    return products.select("instance_id", "subscription_plan_name", is_covered)


def join_equi(spark: SparkSession, sources: Sources) -> DataFrame:
    """Inner-join subscriptions to products on ``instance_id``."""
    products = read_source(spark, sources, "products")
    return read_source(spark, sources, "subscriptions").join(products, "instance_id")


def join_star(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join subscriptions to products and accounts; the latter only drops or duplicates rows."""
    return join_equi(spark, sources).join(
        read_source(spark, sources, "accounts"), ACCOUNT
    )


def filter_any_key(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Filter the active snapshot to rows with a group id or a scap id."""
    return active_snapshot(spark, sources, settings).where(membership.is_grouped())


def group_count(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Count last month's SIM rows per attribute combination, before the group size filter."""
    return membership.combination_sizes(
        Edition(spark, sources, settings).snapshot
    ).drop("month")


def having_count(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return each snapshot month's combinations that pass the group size filter."""
    settings = settings or ReportSettings()
    snapshots = Edition(spark, sources, settings).all_snapshots
    return membership.combinations_of_size(snapshots, settings.group_size)


def join_composite(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Join the active snapshot to qualifying combinations on group and plan, one row per match."""
    join_keys = ["group_id", "subscription_plan_id"]
    qualifying = Edition(spark, sources, settings).combinations.select(
        *join_keys, "count_imsi"
    )
    return active_snapshot(spark, sources, settings).join(qualifying, join_keys)


def filter_installed(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Filter the member list to installed SIMs."""
    return group_members(spark, sources, settings).where(membership.is_installed())


def sort_members(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Return distinct installed members, sorted by group and SIM name."""
    return Edition(spark, sources, settings).member_names.orderBy("group_id", SIM_NAME)


def join_self_theta(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Match each member to the highest other SIM id in its group, dropping unmatched members.

    The match is always one of the group's top two ids, so joining to those avoids a full self-join.
    """
    members = Edition(spark, sources, settings).members.rows
    top_sims = top_n_per_key(members, ["group_id"], [desc(SIM)], count=2)
    return (
        members.join(top_sims.withColumnRenamed(SIM, "other"), "group_id")
        .where(col(SIM) != col("other"))
        .groupBy("group_id", SIM)
        .agg(F.max("other").alias("partner_accessid"))
    )
