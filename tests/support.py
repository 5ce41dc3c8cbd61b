"""Helpers for comparing Spark results with DuckDB relations and plain Python rows."""

import inspect
import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from footfall.queries import (
    customers,
    funnel,
    jobs,
    measures,
    products,
    quality,
    sql,
    statistics,
    tables,
)

QUERIES = {
    name: function
    for module in (
        jobs,
        tables,
        quality,
        funnel,
        customers,
        products,
        measures,
        statistics,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Result = DataFrame | duckdb.DuckDBPyRelation | pa.Table

INPUT_TABLES = (
    "raw_events",
    "late_events",
    "tracker_hits",
    "tracker_hit_lines",
    "visitor_profiles",
    "product_catalog",
    "report_filters",
    "experiment_backlog",
)


def exhaustive(value: object):
    """Mark a test parameter as exhaustive, excluding it from the default run to save time."""
    return pytest.param(value, marks=pytest.mark.exhaustive)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


class Expected:
    """Cached DuckDB results of the library's SQL queries for one data directory."""

    def __init__(self, data_dir: str):
        self.connection = connect(data_dir)

    def __getitem__(self, name: str) -> duckdb.DuckDBPyRelation:
        for table in (*sql.resolve_dependencies(sql.text(name)), name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS\n{sql.text(table)}"
            )
        return self.connection.table(name)

    def rows(self, name: str) -> list[dict]:
        return collect_rows(self[name])


def collect_rows(result: Result) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return _to_arrow(result).to_pylist()


def index_by_key(result: Result, *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    by_key = {
        (row[key[0]] if len(key) == 1 else tuple(row[k] for k in key)): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: Result, expected: Result | Sequence[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a relative tolerance."""
    actual = _to_arrow(actual)
    if isinstance(expected, Sequence):
        assert all(
            list(row) == actual.column_names for row in expected
        ), actual.column_names
    else:
        expected = _to_arrow(expected)
        assert _column_types(actual) == _column_types(expected), (
            _column_types(actual),
            _column_types(expected),
        )
        expected = expected.to_pylist()
    actual_rows, expected_rows = (
        sorted(map(_plain, rows), key=_order)
        for rows in (collect_rows(actual), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            differences = {
                name: (actual_value, expected_value)
                for name, actual_value, expected_value in zip(
                    actual.column_names, actual_row, expected_row, strict=True
                )
                if not _is_close(actual_value, expected_value, tolerance)
            }
            assert not differences, f"(actual, expected) {differences} in {actual_row}"


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def snapshot_files(directory: Path | str) -> dict[Path, tuple[int, int]]:
    """Map each file's relative path to its size and mtime, skipping dotfiles such as checksums."""
    files = (path for path in Path(directory).rglob("[!.]*") if path.is_file())
    return {
        f.relative_to(directory): (f.stat().st_size, f.stat().st_mtime_ns)
        for f in files
    }


def find_changed_folders(snapshot: dict, directory: Path | str) -> set[str]:
    """Return top-level subdirectories with files added, removed or modified since ``snapshot``."""
    differences = snapshot.items() ^ snapshot_files(directory).items()
    return {path.parts[0] for path, _ in differences if len(path.parts) > 1}


def assert_row_contains(row: dict, **expected: object) -> None:
    assert {name: row[name] for name in expected} == expected


def _to_arrow(result: Result) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    return result if isinstance(result, pa.Table) else result.to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _plain(row: dict) -> tuple:
    return tuple(
        v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row.values()
    )


def _order(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=tolerance,
            abs_tol=0 if actual and expected else 1e-12,
        )
    return actual == expected and type(actual) is type(expected)
