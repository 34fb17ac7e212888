"""Helpers for comparing a Spark result with a reference SQL query run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = connection.sql(query).to_arrow_table()
    return result.column_names, result.to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    actual = df.toArrow().to_pylist()
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    sort_columns = [name for name, dtype in df.dtypes if "double" not in dtype]

    def sort_key(row: dict) -> list[tuple]:
        return [(row[name] is not None, row[name]) for name in sort_columns]

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [
        (left, right) for left, right in pairs if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[0]}"
