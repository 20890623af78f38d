"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.sources.tables import SCHEMAS

# Computed columns that may differ due to floating-point rounding. All other numbers must match exactly.
_APPROX_COLUMNS = {
    "charged_sum",
    "elasticity",
    "fitted_price",
    "history_sum",
    "intercept",
    "link_ratio",
    "mean_price",
    "mean_ratio",
    "off_menu_effect",
    "price_effect",
    "price_index",
    "price_sum",
    "range_effect",
    "takings_change",
    "volume_effect",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    database = duckdb.connect()
    for name in SCHEMAS:
        database.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return database


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    if actual_rows == expected_rows:
        return
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, actual.column_names, row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual.column_names}: found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_rows_equal(actual, to_sorted_rows(expected))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(column: str, value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        is_close = column in _APPROX_COLUMNS and math.isclose(
            value, wanted, rel_tol=1e-9, abs_tol=1e-7
        )
        return is_close or value == wanted or (math.isnan(value) and math.isnan(wanted))
    return value == wanted
