"""Helpers for comparing job output with reference SQL run on the same tables."""

import math
import os
from collections import Counter
from contextlib import suppress
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lanewright.plain_sql import render_sql


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_query(folder: str, sql: str) -> list[tuple]:
    """Run a query and return its rows. It may reference the library's queries as ``${name}``."""
    with connect(folder) as connection:
        return connection.sql(render_sql(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_row_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point columns."""
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:5]}, lost: {list(missing)[:5]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        float_pairs = [
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(b, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> int:
    """Assert that the columns and rows match a fully rendered query, and return the row count."""
    with connect(folder) as connection:
        reference = connection.sql(sql)
        assert result_df.columns == reference.columns
        expected = reference.fetchall()
    assert_same_rows(collect_sorted_rows(result_df), expected)
    return len(expected)


def configure_shuffle_folder(run_folder: Path) -> str:
    """Set one shuffle directory for the test run, regardless of which fixture starts Spark."""
    # This variable overrides spark.local.dir, and Spark only reads it at JVM startup.
    folder = os.environ["SPARK_LOCAL_DIRS"] = str(run_folder / "shuffle")
    return folder


def get_shuffle_bytes(spark: SparkSession, since: float) -> int:
    """Return the total size of shuffle files still on disk and written at or after ``since``."""
    total_bytes = 0
    for file in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"):
        with suppress(FileNotFoundError):
            file_stat = file.stat()
            total_bytes += file_stat.st_size * (file_stat.st_mtime >= since)
    return total_bytes


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _row_sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]
