"""Assertion helpers for comparing Spark results with DuckDB queries or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shirestats.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    result = connect(data_dir).execute(sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
    ]
    expected = result.fetchall()
    assert (
        expected
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (float(f"{v:.8g}") if isinstance(v, float) else v for v in row)
        return [(v is not None, v) for v in rounded]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
