"""Helpers for comparing results with each other and with their reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from consort.plain_sql import plain_sql
from consort.sources.schemas import COLUMN_TYPES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the source tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in COLUMN_TYPES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(f"CREATE TABLE {table} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-7, err_msg=name
            )
        elif actual_col != expected_col:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the named reference SQL query run on the same tables."""
    assert_same_rows(result, run_sql(plain_sql(query_name), data_dir))


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = table.select(sorted(table.column_names))
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
