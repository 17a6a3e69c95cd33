"""Helpers for comparing results with each other and with DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from feedscope.queries.experiments_sql import USER_CTR
from feedscope.queries.shared_sql import LIKES, LOGS_CTE, VIEWS
from tests.tables import COLUMNS

Result = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    normalized_rows = (
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in result
    )
    return sorted(
        normalized_rows, key=lambda row: [(cell is not None, cell) for cell in row]
    )


def index_by_arm(result: DataFrame) -> dict[tuple, Row]:
    """Collect rows into a dict keyed by experiment ID and group."""
    return {(row.experiment_id, row.exp_group): row for row in result.collect()}


def assert_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with a relative `tolerance`."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the query's output, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_rows(actual, expected)
    # These values can be far below any absolute tolerance, so compare by relative error only.
    for name in {"p_value", "density"}.intersection(actual.column_names):
        actual_values, expected_values = (
            np.sort(table[name].drop_null()) for table in (actual, expected)
        )
        np.testing.assert_allclose(actual_values, expected_values, rtol=1e-8, atol=0)
    return actual.num_rows


def list_data_files(table_dir: Path) -> set[Path]:
    """List a table's Parquet files. Names are unique per write, so equal sets imply no rewrite."""
    return set(table_dir.rglob("*.parquet"))


def query_user_metrics(data_dir: str) -> pd.DataFrame:
    """Compute per-user likes, views and CTR for every experiment using DuckDB."""
    return run_sql(USER_CTR, data_dir).to_pandas()


def query_weekly_user_metrics(
    data_dir: str, week: tuple[date, date], group: int
) -> pd.DataFrame:
    """Compute per-user likes, views and CTR for one group and week using DuckDB."""
    sql = f"""
        WITH {LOGS_CTE} SELECT {LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr
        FROM feed WHERE exp_group = {group} AND date BETWEEN '{week[0]}' AND '{week[1]}'
        GROUP BY user_id"""
    return run_sql(sql, data_dir).to_pandas()


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]
