"""Helpers for running the reference SQL definitions and comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.definitions import load_sql_definition
from tallyline.schemas import input_columns
from tallyline.settings import DEFAULTS


def run_sql(input_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``input_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for table_name in input_columns(DEFAULTS):
            path = Path(input_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def run_reference_query(input_dir: str | Path, name: str) -> pa.Table:
    """Return the expected rows of a job or view by running its SQL definition."""
    return run_sql(input_dir, load_sql_definition(name))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a small tolerance for floating-point values."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
