"""Select the SIMs of groups that qualify for the report from monthly subscription snapshots.

Every step includes the snapshot's ``month`` in its keys, so the same code can process a single
month or all months at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc, when

from consort.functions.text import contains_token, parse_sim_id
from consort.settings import ReportSettings
from consort.sources.schemas import ACCOUNT, SIM, SIM_NAME

# SIM rows are counted per combination of these attributes.
COMBINATION_COLUMNS = [
    "product_name",
    "product_cluster",
    "package_group_name",
    "subscription_plan_id",
    "subscription_plan_name",
    "group_id",
    "scap_instance_id",
    "scap_subscription_plan_id",
    "scap_subscription_plan_name",
]


def with_month(subscriptions: DataFrame) -> DataFrame:
    """Drop rows with a null ``view_month`` and add ``month``, the first day of that month."""
    dated = subscriptions.where(isnotnull("view_month"))
    return dated.withColumn("month", trunc("view_month", "month"))


def filter_months(subscriptions: DataFrame, start: date, end: date) -> DataFrame:
    """Keep the snapshots dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    return subscriptions.where((col("view_month") >= start) & (col("view_month") < end))


def is_active(settings: ReportSettings) -> Column:
    """Whether a subscription row has the configured status and is in the closing base."""
    return (col("status") == settings.status) & (col("is_closing_base") == 1)


def is_on_plan(settings: ReportSettings) -> Column:
    """Whether a product row's plan is covered by the report."""
    return contains_token("subscription_plan_name", settings.plan_token)


def is_grouped() -> Column:
    """Whether a snapshot row has a ``group_id`` or a ``scap_instance_id``."""
    return isnotnull("group_id") | isnotnull("scap_instance_id")


def is_installed() -> Column:
    """Whether a subscription row has both a SIM name and an installation time."""
    return isnotnull("installed_at") & isnotnull(SIM_NAME)


def active_rows(
    subscriptions: DataFrame, products: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Join active subscriptions to all product rows of the same instance on a covered plan."""
    active = with_month(subscriptions).where(is_active(settings))
    return active.join(products.where(is_on_plan(settings)), "instance_id")


def counted_active_rows(
    subscriptions: DataFrame, products: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Like :func:`active_rows`, with duplicate product rows aggregated into a ``copies`` count.

    This avoids join fan-out when both sides contain duplicates.
    """
    product_counts = products.groupBy(products.columns).agg(count("*").alias("copies"))
    return active_rows(subscriptions, product_counts, settings)


def sim_row_count() -> Column:
    """Count rows with a SIM name, including duplicates, by summing ``copies``."""
    return F.sum(when(isnotnull(SIM_NAME), col("copies")).otherwise(0))


def combination_sizes(snapshot: DataFrame) -> DataFrame:
    """Count the SIM rows of each month and combination as ``count_imsi``. Nulls group together."""
    grouped = snapshot.where(is_grouped())
    return grouped.groupBy("month", *COMBINATION_COLUMNS).agg(
        sim_row_count().alias("count_imsi")
    )


def combinations_of_size(snapshot: DataFrame, size: int) -> DataFrame:
    """Return the combinations with exactly ``size`` SIM rows, counting rows, not distinct SIMs."""
    return combination_sizes(snapshot).where(col("count_imsi") == size)


def plan_key(group_col: str = "group_id") -> list[str]:
    """Return the join key that matches snapshot rows to a qualifying combination.

    It is a subset of the columns used for counting, so a qualifying group may match more SIMs
    than the group size. Rows with a null in any key column never match.
    """
    return ["month", group_col, "subscription_plan_id"]


def filter_known_accounts(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the rows whose account exists. Duplicate accounts do not duplicate rows."""
    return snapshot.join(accounts, ACCOUNT, "left_semi")


def qualifying_rows(
    snapshot: DataFrame, accounts: DataFrame, size: int, group_col: str = "group_id"
) -> DataFrame:
    """Return the snapshot rows with a known account and a qualifying group and plan."""
    qualifying = snapshot.join(
        combinations_of_size(snapshot, size), plan_key(group_col), "semi"
    )
    return filter_known_accounts(qualifying, accounts)


def installed_sim_names(df: DataFrame) -> DataFrame:
    """Return the distinct ``group_id`` and SIM name of qualifying rows with an installed SIM."""
    return df.where(is_installed()).select("group_id", SIM_NAME).distinct()


def installed_sims(df: DataFrame, keys: Sequence[str] = ("group_id",)) -> DataFrame:
    """Return the distinct ``keys`` and ``accessid`` of installed SIMs whose name parses as an id."""
    sims = df.where(is_installed()).select(*keys, parse_sim_id(SIM_NAME).alias(SIM))
    return sims.dropna().distinct()


def customer_names(accounts: DataFrame) -> DataFrame:
    """Return one row per account, with its lexicographically smallest customer name."""
    return accounts.groupBy(ACCOUNT).agg(F.min("customer_name").alias("customer_name"))
