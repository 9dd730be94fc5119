"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from jobatlas.queries.definitions import expand_query_references

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, statement: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a statement against the tables in `data_dir` and return its column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        column_types = {
            name: SPARK_TYPES.get(str(dtype), str(dtype))
            for name, dtype in zip(result.columns, result.types)
        }
        return column_types, result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows, expanding any `{{name}}` references to query definitions."""
    return run_sql(data_dir, expand_query_references(statement))[1]


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result, ignoring order."""
    expected_types, expected_rows = run_sql(data_dir, statement)
    assert (
        dict(result_df.dtypes) == expected_types
    ), f"{result_df.dtypes} instead of {expected_types}"
    assert_same_rows(result_df.select(*expected_types).collect(), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
