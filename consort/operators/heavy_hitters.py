"""Find heavy hitters: items that account for a large share of a key's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from consort.sources.scratch import checkpointed


def heavy_hitters(
    df: DataFrame, key_col: str, item_col: str, share: float
) -> DataFrame:
    """Return items with at least ``share`` of a key's rows, with ``count`` and the key's ``total``.

    Counts are aggregated map-side, so a frequent item shuffles only one row per task.

    Args:
        key_col: A non-null, low-cardinality column.
        item_col: A non-null column of any cardinality.
    """
    counts = checkpointed(df.groupBy(key_col, item_col).count())
    totals = counts.groupBy(key_col).agg(F.sum("count").alias("total"))
    return counts.join(totals, key_col).where(col("count") / col("total") >= share)
