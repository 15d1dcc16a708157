"""Reduce the number of shuffled rows by packing each shard's values into one binary value."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col


def pack_columns(
    name: str, shard_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    """Pack values into one row per distinct shard ID, serializing each column as bytes.

    Args:
        name: The name of the output column that holds the shard ID.
        shard_ids: The non-negative target shard of each value. Order within a shard is preserved.
        columns: Numeric NumPy arrays, or Arrow string arrays without line feeds.
    """
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    bounds = np.append(starts, shard_ids.size)

    def pack_column(values: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(values, pa.Array):
            lines = pa.LargeListArray.from_arrays(bounds, values.take(order))
            return pc.binary_join(lines, pa.scalar("\n", values.type)).cast(pa.binary())
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), unique_ids.size, buffers)

    packed_columns = {column: pack_column(values) for column, values in columns.items()}
    return {name: pa.array(unique_ids.astype(np.int32)), **packed_columns}


def unpack_numbers(packed_column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat numeric array, preserving row order."""
    return np.frombuffer(b"".join(packed_column.to_numpy()), dtype)


def unpack_lines(packed_column: pa.ChunkedArray) -> tuple[pa.Array, pa.Array]:
    """Unpack a binary column into byte strings and the source row index of each."""
    lines = pc.split_pattern(
        packed_column.cast(pa.large_binary()).combine_chunks(), "\n"
    )
    return lines.flatten(), lines.value_parent_indices()


def group_by_shard(df: DataFrame, shard_col: str, num_shards: int) -> GroupedData:
    """Group by ``shard_col``, distributing the shards evenly across partitions.

    A task holds one shard in memory at a time. There may be many more shards than tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use at least two partitions: Spark would reshuffle a single partition before a cogroup.
    return df.repartitionById(
        max(min(num_shards, num_partitions), 2), col(shard_col)
    ).groupBy(shard_col)


def choose_num_shards(spark: SparkSession, required_shards: float) -> int:
    """Choose enough shards for each to fit in memory and, unless data is small, to use all cores."""
    parallelism = min(spark.sparkContext.defaultParallelism, int(32 * required_shards))
    return max(math.ceil(required_shards), parallelism, 1)
