"""Brute-force Python reference implementations of the queries, independent of the library."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.brute_force import (
    adjacency,
    bounds,
    changes,
    clusters,
    forests,
    open_columns,
    trees,
)
from tests.support import assert_rows_equal


def check_query_result(name: str, result: DataFrame, tables: str) -> None:
    """Validate a query result using the check or reference implementation called ``name``."""
    rows = [tuple(row) for row in result.collect()]
    for check_module in (bounds, open_columns):
        if hasattr(check_module, name):
            return getattr(check_module, name)(rows, tables)
    for reference_module in (adjacency, changes, clusters, forests, trees):
        if hasattr(reference_module, name):
            return assert_rows_equal(rows, getattr(reference_module, name)(tables))
    raise LookupError(f"nothing states the result of {name}")
