"""Data quality checks for source defects that silently drop, duplicate or corrupt report rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from consort.functions.geo import is_valid, position_from_columns
from consort.sources.readers import Sources, read_loaded_positions, read_source
from consort.sources.schemas import ACCOUNT, SIM, SIM_NAME, TIME


def validate_sources(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return one row per source table and check, with total and failed row counts.

    Raises:
        SchemaError: if a required source column is missing or has an incompatible type.
    """
    subscriptions = read_source(spark, sources, "subscriptions")
    products = read_source(spark, sources, "products")
    accounts = read_source(spark, sources, "accounts")
    positions = read_loaded_positions(spark, sources)
    results = [
        (
            "subscriptions",
            _count_row_violations(
                subscriptions.withColumn("month", trunc("view_month", "month")),
                ["instance_id", "month"],
                bad_sim=isnull(SIM_NAME) | ~col(SIM_NAME).rlike(r"\A[1-9][0-9]*\z"),
            ),
        ),
        (
            "subscriptions",
            _count_orphan_rows(subscriptions, products, "instance_id", "no_product"),
        ),
        (
            "subscriptions",
            _count_orphan_rows(subscriptions, accounts, ACCOUNT, "no_account"),
        ),
        ("products", _count_row_violations(products, ["instance_id"])),
        ("accounts", _count_row_violations(accounts, [ACCOUNT])),
        (
            "positions",
            _count_row_violations(
                positions,
                [SIM, TIME],
                bad_coordinates=~is_valid(position_from_columns()),
                future_time=col(TIME) > col("loaded_at"),
            ),
        ),
    ]
    return reduce(
        DataFrame.unionByName, [_unpivot_checks(*result) for result in results]
    )


def _count_row_violations(
    df: DataFrame, key_columns: list[str], **checks: Column
) -> DataFrame:
    """Count null keys, duplicate keys and rows matching each failure condition in one pass."""
    key_counts = df.groupBy(key_columns).agg(
        count("*").alias("count"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    key_not_null = reduce(lambda a, b: a & b, map(isnotnull, key_columns))
    return key_counts.agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(~key_not_null, col("count"))).alias("null_key"),
        F.sum(when(key_not_null, col("count") - 1)).alias("repeated_key"),
        *[F.sum(name).alias(name) for name in checks],
    )


def _count_orphan_rows(
    df: DataFrame, parent_df: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count the rows whose ``key`` is null or has no match in ``parent_df``."""
    parent_keys = parent_df.select(key, lit(True).alias("known")).distinct()
    return (
        df.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(isnull("known"), col("count"))).alias(check_name),
        )
    )


def _unpivot_checks(table: str, counts: DataFrame) -> DataFrame:
    checks = counts.fillna(0).unpivot("total_rows", None, "check_name", "failed_rows")
    return checks.select(
        lit(table).alias("source_table"), "check_name", "total_rows", "failed_rows"
    )
