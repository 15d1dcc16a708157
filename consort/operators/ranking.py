"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each key in the given sort order.

    Spark plans this as a window group limit, which prunes each input partition before the
    shuffle. A hot key therefore sends at most ``count`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(col("_place") <= count).drop("_place")
    )
