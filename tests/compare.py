"""Helpers for order-insensitive row comparison, with DuckDB as the reference engine."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from barwright.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
    return connection


def run_duckdb_query(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run a query against the tables in ``data_dir`` and return a pandas DataFrame."""
    result = connect_duckdb(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the columns and rows match the DuckDB query result, which must be non-empty."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    expected_rows = expected.fetchall()
    assert (
        expected_rows
    ), "The statement gives no rows, so the comparison would prove nothing"
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides have the same multiset of rows, within floating-point tolerance."""
    left, right = (_sort_rows(side) for side in (actual, expected))
    for left_row, right_row in zip(left, right, strict=False):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the relative paths of the Parquet files visible to readers of ``table_dir``."""
    relative_paths = (
        path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")
    )
    return {
        path
        for path in relative_paths
        if not any(part.startswith("_") for part in path.parts)
    }


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
