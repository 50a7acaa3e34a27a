"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ticksentry.plans import sql

TABLES = (
    "raw_ticks",
    "feed_marks",
    "raw_lines",
    "clean_lines",
    "master_lines",
    "instruments",
    "baselines",
    "holidays",
)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as naive UTC datetimes."""
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str | Path, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_named_sql(data_dir: str | Path, name: str) -> list[dict]:
    """Run the library's SQL statement ``name`` in DuckDB and return the rows."""
    return run_sql(data_dir, sql.load_sql_statement(name))


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error does not reorder rows."""
    exact_values = [None if isinstance(value, float) else (value,) for value in row]
    return [repr(exact_values), [value for value in row if isinstance(value, float)]]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, within a float tolerance."""
    actual_rows, expected_rows = (
        collect_records(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
    if not actual_rows:
        return
    columns = list(actual_rows[0])
    assert sorted(columns) == sorted(
        expected_rows[0]
    ), f"found {columns}, wanted {list(expected_rows[0])}"
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"{columns}\nfound  {left}\nwanted {right}"
