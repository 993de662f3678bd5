"""Helpers for order-insensitive row comparison with a small floating-point tolerance."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from heatboard.sources.store import VersionedOutput
from heatboard.statements import load_statement


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts of plain Python values."""
    return df.toArrow().to_pylist()


def read_stored_rows(spark: SparkSession, path: Path) -> list[dict]:
    """Read the current committed rows of a job's output table."""
    return collect_rows(
        spark.read.parquet(*VersionedOutput(spark, str(path)).live_paths())
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by `DataFrame.explain`."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_statement(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's named SQL statements and return its rows."""
    return run_sql(load_statement(name), data_dir)


def is_close(actual, expected) -> bool:
    """Compare nested values recursively, allowing a small tolerance for floats."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            [*actual.values()], [*expected.values()]
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order. The non-float, non-list columns must form a unique key."""
    approx_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def get_row_key(row: dict) -> str:
        return repr(
            [value for name, value in row.items() if name not in approx_columns]
        )

    actual_by_key, expected_by_key = (
        {get_row_key(row): row for row in rows} for rows in (actual, expected)
    )
    mismatches = [
        (actual_by_key.get(key), expected_by_key.get(key))
        for key in sorted(actual_by_key.keys() | expected_by_key.keys())
        if not is_close(actual_by_key.get(key), expected_by_key.get(key))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_by_key)} rows differ; (found, wanted): {mismatches[:2]}"
    assert len(actual) == len(actual_by_key) == len(expected), "rows are repeated"
