"""Helpers for order-insensitive result comparison and for running reference SQL on DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtide.queries.sql import with_shared_ctes
from roadtide.sources.tables import REQUIRED_COLUMNS


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement on DuckDB against the input tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in REQUIRED_COLUMNS:
            path = Path(tables_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def select(sql: str, tables_dir: str) -> list[tuple]:
    """Run a SELECT that may reference the shared CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(sql), tables_dir).to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC to match :func:`select`."""
    return [tuple(row.values()) for row in _to_sorted_table(df).to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared to nine digits."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not left.equals(right):
            mismatch_index = next(i for i in range(len(left)) if left[i] != right[i])
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    for index, field in enumerate(table.schema):
        # Arrow can't sort list columns, so compare them as strings.
        if pa.types.is_list(field.type):
            table = table.set_column(
                index,
                field.name,
                pa.array(map(repr, table[index].to_pylist()), pa.string()),
            )
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        normalized_fields, key=lambda field: pa.types.is_floating(field[1])
    )
    return table.cast(pa.schema(normalized_fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
