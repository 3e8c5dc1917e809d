"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quayside.queries import prepend_shared_ctes

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_expected_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference shared CTEs such as `curated_orders`."""
    return connect_duckdb(data_dir).sql(prepend_shared_ctes(query)).fetchall()


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (math.isnan(value), value == value and value)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(actual_df: DataFrame, expected: Iterable) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance for rounding in sums."""
    actual = _sort_rows(actual_df.collect())
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    schema_rows = connection.sql(f"DESCRIBE {query}").fetchall()
    actual_columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes]
    expected_columns = [column[:2] for column in schema_rows]
    assert (
        actual_columns == expected_columns
    ), f"got {actual_columns}, expected {expected_columns}"
    assert_rows(actual_df, connection.sql(query).fetchall())
