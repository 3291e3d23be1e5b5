"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.catalogue import Job

TABLES = ("order_lines", "order_changes", "export_lines", "report_filters")


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling `sql` module, or None if there is none."""
    module_name = job.__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"create view {table} as from read_parquet('{files}')")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_agree, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted and isinstance(got, float) == isinstance(wanted, float)
