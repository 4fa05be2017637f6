"""Assertions that compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lanewise.queries.dataset import TABLES


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing fields by position. Accepts a DataFrame, Rows, tuples or dicts."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_type_name(field.type)}' for field in data_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    if isinstance(value, dict | list | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error rarely affects the order."""
    exact_values, floats, queue = [], [], list(row)
    for value in queue:
        if isinstance(value, tuple):
            queue += value
        elif isinstance(value, float):
            floats.append(round(value, 7))
        else:
            exact_values.append(repr(value))
    return exact_values, floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return both_floats and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
