"""Helpers for comparing results against DuckDB and each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.functions.times import epoch_micros
from wickline.sources.inputs import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries. Converting through Arrow keeps timestamps in UTC."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _normalize_rows(data: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    rows = (
        (record.values() for record in records(data))
        if isinstance(data, DataFrame | pa.Table)
        else data
    )
    normalized = (
        tuple(epoch_micros(v) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(normalized, key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both sides have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(data_dir, sql)

    def get_schema(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_schema(actual_table) == get_schema(expected_table), (
        get_schema(actual_table),
        get_schema(expected_table),
    )
    assert_same_rows(actual_table, expected_table)


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_file_scans(df: DataFrame) -> list[str]:
    """Return the description of each file scan in the physical plan."""
    return [node for node in physical_plan(df).split("\n\n") if "ReadSchema" in node]
