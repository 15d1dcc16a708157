"""Source table scans, validated, typed and projected to the columns the report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consort.sources.readers import Sources, read_source


def scan_subscriptions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the monthly subscription snapshots."""
    return read_source(spark, sources, "subscriptions")


def scan_products(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the product attributes of every instance."""
    return read_source(spark, sources, "products")


def scan_accounts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the known account ids, including duplicates."""
    return read_source(spark, sources, "accounts")


def scan_positions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the position pings."""
    return read_source(spark, sources, "positions")
