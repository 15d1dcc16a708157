"""Apply NumPy kernels to a text column in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from consort.llm.columns import text_or_empty, with_derived_columns

CHUNK_BYTES = 1 << 20

# Approximate number of bytes of partial counts that a task buffers before aggregating them.
_MAX_AGGREGATION_BYTES = 32 << 20

# A kernel takes non-null texts and returns one value per text for each output field.
Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``chunk_bytes`` by less than its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, block_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Group each batch by a non-null ``key`` column and yield ``(key value, rows)`` pairs.

    Each group is split into chunks holding about ``block_bytes`` of ``text``.
    """
    for batch in batches:
        encoded_keys = batch[key].dictionary_encode()
        key_ids = encoded_keys.indices.to_numpy()
        groups = np.split(
            np.argsort(key_ids, kind="stable"), np.cumsum(np.bincount(key_ids))
        )
        for key_value, row_indices in zip(encoded_keys.dictionary, groups):
            rows = batch.take(row_indices)
            for chunk in chunks(rows["text"], block_bytes):
                yield key_value, rows[chunk]


def sum_counts_per_task(partial_counts: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Sum the last column grouped by all other columns, flushing partial sums to bound memory."""

    def aggregate_counts(tables: list[pa.Table]) -> pa.Table:
        *key_cols, count_col = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(key_cols, use_threads=False)
        return groups.aggregate([(count_col, "sum")]).rename_columns(
            [*key_cols, count_col]
        )

    buffer, buffer_bytes = [], 0
    for table in partial_counts:
        buffer = [*buffer, table]
        buffer_bytes = buffer_bytes + table.nbytes
        if buffer_bytes > _MAX_AGGREGATION_BYTES:
            buffer = [aggregate_counts(buffer)]
            buffer_bytes = buffer[0].nbytes
            if buffer_bytes > _MAX_AGGREGATION_BYTES // 2:
                yield buffer.pop()
                buffer_bytes = 0
    if buffer:
        yield aggregate_counts(buffer)


def apply_kernel(text: Column | str, kernel: Kernel, schema_ddl: str) -> Column:
    """Return the kernel's output as a struct matching ``schema_ddl``. Null text is read as empty."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(kernel(texts[chunk]), arrow_schema)
            for chunk in chunks(texts)
        ]
        return pa.concat_arrays([chunk.to_struct_array() for chunk in results])

    # The UDF is deterministic. The flag only stops a filter on its result from running it twice.
    return arrow_udf(run_kernel, schema).asNondeterministic()(text_or_empty(text))


def apply_kernel_per_task(
    text: Column | str, kernel_factory: Callable[[], Kernel], schema_ddl: str
) -> Column:
    """Like ``apply_kernel``, but for kernels that need per-task setup or produce large results."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for chunk in chunks(texts):
                yield pa.record_batch(
                    kernel(texts[chunk]), arrow_schema
                ).to_struct_array()

    return arrow_udf(run_kernel, schema).asNondeterministic()(text_or_empty(text))


def with_kernel_columns(
    df: DataFrame, text: Column | str, kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Add the kernel's output fields as columns without a shuffle. Only the text leaves the JVM."""
    names = StructType.fromDDL(schema_ddl).names
    result = apply_kernel(text, kernel, schema_ddl)
    return with_derived_columns(
        df, result, lambda struct: {name: struct[name] for name in names}
    )
