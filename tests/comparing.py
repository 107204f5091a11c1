"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tarmac import crosscheck
from tarmac.sources.feed_tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the feed tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(
    folder: Path | str, query_name: str, select_sql: str = "SELECT * FROM result"
) -> list[tuple]:
    """Register the named reference query as the view `result` and return the rows of `select_sql`."""
    with connect(folder) as connection:
        connection.sql(crosscheck.statement(query_name)).create_view("result")
        return connection.sql(select_sql).fetchall()


def collect_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and floats used only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        cells = [(value is None, 0 if value is None else value) for value in row]
        exact_cells = [
            (False, 0) if isinstance(cell[1], float) else cell for cell in cells
        ]
        return exact_cells, cells

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    result: DataFrame, folder: Path | str, query_name: str
):
    """Assert that `result` has the same columns, types and rows as the named reference query."""
    with connect(folder) as connection:
        expected = connection.sql(crosscheck.statement(query_name))
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())
