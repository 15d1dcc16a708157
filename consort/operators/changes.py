"""Detect changes between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when


def compare_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in either version, with non-key columns in ``old``/``new`` structs.

    ``change_type`` is 'inserted', 'deleted', 'updated' if any of ``compare_cols`` differs, or
    'kept'. The comparison is null-safe and NaN equals NaN. Keys must be unique and non-null.
    """
    values = struct(*[name for name in new.columns if name not in keys])
    before = old.select(*keys, values.alias("old"))
    after = new.select(*keys, values.alias("new"))
    old_values, new_values = (
        struct(*[f"{side}.{name}" for name in compare_cols]) for side in ("old", "new")
    )
    return before.join(after, list(keys), "full").withColumn(
        "change_type",
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(old_values == new_values, "kept")
        .otherwise("updated"),
    )
