"""Helpers for comparing Spark results with expected rows from DuckDB or pure Python."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.rows import INPUT_TABLES


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data folder and return its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.collect())


def collect_by_key(table: DataFrame | Iterable[dict], key: str = "player") -> dict:
    """Collect rows into a dictionary indexed by `key`, asserting that the key is unique."""
    rows = collect_dicts(table) if isinstance(table, DataFrame) else list(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row), f"{list(row)} != {list(expected_row)}"
        assert all(
            _close(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-7,
            abs_tol=1e-12 if 0 in (actual, expected) else 0,
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    exact_values = [
        v.timestamp() if hasattr(v, "tzinfo") else v
        for v in row.values()
        if type(v) is not float
    ]
    return repr(exact_values), [v for v in row.values() if type(v) is float]
