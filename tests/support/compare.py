"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swathkit.plans.sql import load_statements
from swathkit.sources.tables import SCHEMAS, table_path


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Expected doubles must be floats, or the two sides may sort differently."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def read_visible_files(directory: Path) -> dict[str, bytes]:
    """Recursively read file contents, keyed by relative path, skipping the hidden files that Spark's readers ignore."""
    paths = (
        file.relative_to(directory) for file in directory.rglob("*") if file.is_file()
    )
    return {
        str(path): (directory / path).read_bytes()
        for path in paths
        if not any(part[0] in "._" for part in path.parts)
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))


def run_plan_sql(data_dir: str, plan_name: str) -> pa.Table:
    return run_sql(data_dir, load_statements()[plan_name])


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)
