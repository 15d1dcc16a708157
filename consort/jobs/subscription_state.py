"""Merge monthly subscription snapshots into a current-state table with one row per instance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, lit, max_by

from consort.operators.membership import with_month
from consort.operators.ranking import top_n_per_key
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import ACCOUNT, SIM_NAME
from consort.sources.scratch import new_scratch_path
from consort.sources.tables import VersionedTable

STATE_COLUMNS = [ACCOUNT, SIM_NAME, "status"]


def merge_snapshots(subscriptions: DataFrame, table: VersionedTable) -> list[str]:
    """Upsert each unprocessed monthly snapshot into the table, oldest first.

    Instances missing from the latest snapshot are retained with ``in_latest_snapshot`` set to
    false. A snapshot that arrives out of order is counted but does not overwrite newer state.

    Returns:
        The months applied by this run. Each is committed together with its rows.
    """
    spark = subscriptions.sparkSession
    applied_months = table.progress().get("months", [])
    unprocessed = with_month(subscriptions).where(
        ~col("month").cast("string").isin(applied_months)
    )
    staging = VersionedTable(
        spark, new_scratch_path(spark, "pending-snapshots"), month="last_month"
    )
    staging.replace(_build_monthly_states(unprocessed))

    for month in staging.months():
        applied_months = sorted([*applied_months, month])
        states = staging.read([month])
        if table.exists():
            states = _merge_states(
                states.unionByName(table.read().drop("in_latest_snapshot"))
            )
        is_latest = col("last_month") == date.fromisoformat(applied_months[-1])
        table.replace(
            states.withColumn("in_latest_snapshot", is_latest), months=applied_months
        )
    if not table.exists():
        table.replace(staging.read().withColumn("in_latest_snapshot", lit(False)))
    return staging.months()


def merge_subscription_snapshots(spark: SparkSession, sources: Sources) -> DataFrame:
    """Merge all snapshots in order and return one row per product instance ever seen."""
    table = VersionedTable(spark, new_scratch_path(spark, "subscription-state"))
    merge_snapshots(read_source(spark, sources, "subscriptions"), table)
    return table.read()


def _build_monthly_states(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate by instance and month, and convert each row to a single-month state record."""
    sort_order = [
        col("is_closing_base").eqNullSafe(1).desc(),
        desc("view_month"),
        *map(asc_nulls_last, (SIM_NAME, "status", ACCOUNT)),
    ]
    valid_subscriptions = subscriptions.where(isnotnull("instance_id"))
    return top_n_per_key(
        valid_subscriptions, ["instance_id", "month"], sort_order
    ).select(
        "instance_id",
        *STATE_COLUMNS,
        col("month").alias("first_month"),
        col("month").alias("last_month"),
        lit(1).cast("long").alias("months_seen"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("instance_id").agg(
        *[max_by(name, "last_month").alias(name) for name in STATE_COLUMNS],
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("months_seen").alias("months_seen"),
    )
