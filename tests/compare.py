"""Helpers for comparing Spark results with expected rows and reference SQL, ignoring row order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from lotledger.schemas import INPUT_TABLES
from lotledger.sql_files import load_sql

SQL_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting `timestamp` columns to naive UTC datetimes."""
    timestamp_flags = [dtype == "timestamp" for _, dtype in df.dtypes]

    def normalize_value(value: object, is_timestamp: bool) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if is_timestamp and isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize_value, row, timestamp_flags)) for row in df.collect()]


def _order(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(df), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB against a data directory and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [
            (name, str(dtype).lower())
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that `df` matches the statement's columns, types and rows, and return the row count."""
    expected_columns, expected_rows = run_sql(statement, data_dir)
    actual_columns = [(name, SQL_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes]
    assert (
        actual_columns == expected_columns
    ), f"found columns {actual_columns}, expected {expected_columns}"
    assert_rows_equal(df, expected_rows)
    return len(expected_rows)


def assert_records_equal(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Like `assert_rows_equal`, but for expected rows keyed by column name. Extra keys are ignored."""
    columns = df.columns
    assert_rows_equal(df, [[row[name] for name in columns] for row in expected])


def fetch_sql_records(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(load_sql(name), data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]
