"""Helpers for comparing results, ignoring row order and tolerating floating-point rounding."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from floodgauge.statements import build_statement

TABLES = ("capture_lines", "flow_records", "live_lines", "port_lines")

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Each argument is a DataFrame or a list of rows."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_query(input_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an input directory with DuckDB and return the (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob)).create_view(table)
        result = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def run_sql_as_dicts(input_dir: str, statement_name: str) -> list[dict]:
    columns, rows = run_query(input_dir, build_statement(statement_name))
    return [dict(zip(dict(columns), row, strict=True)) for row in rows]


def assert_matches_sql(
    result_df: DataFrame, input_dir: str, statement_name: str
) -> None:
    columns, rows = run_query(input_dir, build_statement(statement_name))
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df, rows)
