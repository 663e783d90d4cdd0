"""Helpers for order-insensitive row comparison and for running the queries' DuckDB SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlake.sources.export import TABLE_SCHEMAS


def run_sql(statement: str, export_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `export_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(_normalize_value, result), key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs are equal as multisets of rows, with a tolerance for floats."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, left, right)) and len(left) == len(
            right
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right and type(left) is type(right)
