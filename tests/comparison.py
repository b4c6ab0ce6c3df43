"""Helpers for comparing Spark results with their SQL definitions, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from duecourse.definitions import definition


def run_sql(source: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a source folder's tables and return the column names and rows."""
    connection = duckdb.connect()
    for file in Path(source).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def get_definition_rows(source: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dictionaries."""
    columns, rows = run_sql(source, definition(name))
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(result: DataFrame, source: str, statement: str) -> None:
    """Assert that ``result`` matches the SQL output. Column order matters; row order does not."""
    columns, rows = run_sql(source, statement)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def assert_matches_definition(result: DataFrame, source: str, name: str) -> None:
    """Run :func:`assert_matches_sql` against one of the library's named SQL definitions."""
    assert_matches_sql(result, source, definition(name))


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, comparing floats with a tolerance and all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | None)]
    null_mask = [value is None for value in row]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return null_mask, exact_values, rounded_floats


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
