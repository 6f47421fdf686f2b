"""Helpers for comparing Spark and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order, with a tolerance of 1e-9 for doubles."""
    assert sorted(actual.columns) == sorted(expected.column_names)
    # Sort by double columns last so that rounding differences don't determine row order.
    columns = [
        name
        for name, dtype in sorted(
            actual.dtypes, key=lambda column: "double" in column[1]
        )
    ]
    actual_rows, expected_rows = (
        _sorted_rows(table, columns) for table in (actual.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"{columns}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    collected = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, collected), key=_sort_key)


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)


def _sort_key(row: tuple | list) -> list:
    return [
        (value is not None, _sort_key(value) if isinstance(value, list) else value)
        for value in row
    ]


def _close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_close, left, right))
    return False
