"""Joins against lookup tables that grow with the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from consort.llm.columns import unique_column_name
from consort.operators.lookups import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from consort.operators.skew import find_hot_keys

_BYTES_PER_ENTRY = 48


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    spread_by: Column | str,
) -> DataFrame:
    """Left-join ``df`` to a lookup table, broadcasting the table if its estimated size is small.

    Larger tables use a shuffle join, with the hot keys of ``df`` salted to reduce skew.

    Args:
        key: Join key expression for ``df``. Null keys never match.
        lookup_df: One row per value of its ``key`` column. Read twice, so it should be persisted.
        build_columns: Maps the matched lookup row (a struct, null if unmatched) to columns to add.
        spread_by: Value to derive the salt from. Should vary among rows with one key, e.g. an id.
    """
    entry_col, key_col, salt_col = (
        unique_column_name(df, name) for name in ("entry", "key", "salt")
    )
    left = df.withColumn(key_col, key)
    right = lookup_df.select(col("key").alias(key_col), struct("*").alias(entry_col))
    estimated_bytes = right.agg(
        F.sum(octet_length(to_json(entry_col)) + _BYTES_PER_ENTRY)
    ).first()[0]

    join_keys = [key_col]
    if (estimated_bytes or 0) <= get_broadcast_threshold(df.sparkSession):
        right = broadcast(right)
    elif hot_keys := find_hot_keys(
        left.select(key_col, F.hash(spread_by).alias(salt_col)), join_keys, salt_col
    ):
        left = left.withColumn(salt_col, pmod(F.hash(spread_by), hot_keys.salts))
        right = right.withColumn(
            salt_col, explode(sequence(lit(0), hot_keys.salts - 1))
        )
        join_keys = [key_col, salt_col]
    return (
        left.join(right, join_keys, "left")
        .withColumns(build_columns(col(entry_col)))
        .drop(entry_col, *join_keys)
    )
