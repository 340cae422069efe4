"""Helpers for comparing DataFrames with DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.dataset import SCHEMAS
from tillhouse.specs import with_derived_tables


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load the dataset tables from ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may use derived tables such as ``sales``."""
    return connect(data_dir).sql(with_derived_tables(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, _ApproxFloat)
    ]
    return (
        *exact_keys,
        *(value.order for value in row if isinstance(value, _ApproxFloat)),
    )


class _ApproxFloat:
    """A nullable double whose equality tolerates rounding error caused by summation order."""

    def __init__(self, value: float | None) -> None:
        self.value = value
        self.order = (
            (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)
        )

    def __eq__(self, other: _ApproxFloat) -> bool:
        same_kind = self.order[0] == other.order[0]
        return same_kind and math.isclose(self.order[1], other.order[1], abs_tol=1e-12)

    def __repr__(self) -> str:
        return repr(self.value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            map(_ApproxFloat, column.to_pylist())
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns (names, order, types) and rows (any order, including duplicates)."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row, (actual_row, expected_row)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal according to ``assert_same_tables``."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, query: str) -> None:
    """Compare a DataFrame with a query's result on ``data_dir`` using ``assert_same_tables``."""
    assert_same_tables(actual.toArrow(), connect(data_dir).sql(query).to_arrow_table())
