"""Test helpers for reading tables as tuples and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import SCHEMAS

EDGE_SCHEMA = "uid bigint, src bigint, dst bigint, weight double"


@cache
def rows_of(tables: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{tables}/{name}.parquet", columns=list(SCHEMAS[name]))
    return list(zip(*table.to_pydict().values()))


def create_edge_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Create an edge DataFrame from ``(src, dst, weight)`` tuples, with sequential uids from 0."""
    return spark.createDataFrame(
        [(uid, *edge) for uid, edge in enumerate(edges)], EDGE_SCHEMA
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, tables: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(x) and math.isnan(y)
        )
    return x == y


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
