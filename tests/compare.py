"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetsift.sources.schemas import FEED_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER": "int",
}


def connect_duckdb(feeds_path: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(feeds_path, f"{feed}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(feed)
    return connection


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, frame.select(*columns or "*").collect()), key=_sort_key)


def values(frame: DataFrame, column: str) -> list:
    return [value for (value,) in rows(frame, column)]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"extra rows {extra[:3]}, missing rows {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(map(_values_match, left, right)), f"got {left}, expected {right}"


def assert_matches_sql(frame: DataFrame, sql: str, feeds_path: str) -> None:
    with connect_duckdb(feeds_path) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert frame.dtypes == list(zip(expected.columns, types))
        assert_same_rows(list(map(tuple, frame.collect())), expected.fetchall())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    """Sort nulls, then NaN, then values. Floats only break ties, as they may differ by rounding."""
    field_keys = [(0,) if v is None else (1,) if v != v else (2, v) for v in row]
    return [
        (2,) if isinstance(v, float) else key for v, key in zip(row, field_keys)
    ] + field_keys
