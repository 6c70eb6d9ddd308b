"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _is_floating_type(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {dtype.value_type}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[dict[str, Any]]:
    sort_keys = [
        field.name
        for field in table.schema
        if not _is_floating_type(field.type) and not pa.types.is_list(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and actual
        and isinstance(actual[0], float)
    ):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=1e-9, atol=1e-9
        )
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same schema and rows, ignoring row order and within floating-point tolerance."""
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} != {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        assert_same_rows(df.toArrow(), connection.sql(sql).to_arrow_table())


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` against the tables in ``data_dir`` and return the rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()
