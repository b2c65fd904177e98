"""Helpers for running reference SQL in DuckDB and comparing the results with Spark job output."""

import math
import re
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from drawlake.checksql import prepend_ctes

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "blob": "binary"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query against the Parquet tables in a directory and return its schema and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a query that may use the library's reference queries as CTEs."""
    return run_sql(data_dir, prepend_ctes(sql))[1]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order, with timestamps converted to UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sort_rows(tuple(map(to_naive_utc, row)) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding floats in the sort key to ignore floating-point noise."""
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a query result."""
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    actual = collect_sorted(df)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        differences = {
            name: (a, b)
            for name, a, b in zip(df.columns, actual_row, expected_row)
            if a != b
            and not (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
            )
        }
        assert not differences, f"{differences} in {actual_row[:3]}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its physical plan, omitting the initial plans that AQE replaced."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in re.split(
        r"\n(?=[ :+])", df._jdf.queryExecution().executedPlan().toString()
    ):
        depth = len(line) - len(line.lstrip(" :"))
        if skip_depth is None or depth <= skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)
