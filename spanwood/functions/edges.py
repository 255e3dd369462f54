"""Column expressions for edge rows and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A total order on edges that is independent of direction. It makes the minimum spanning forest
# unique and prevents tied weights from creating a cycle.
EDGE_ORDER = ("weight", "lo", "hi", "uid")


def is_usable() -> Column:
    """Return true if an edge connects two distinct vertices and its weight is not null or NaN."""
    return F.expr("src != dst") & is_number("weight")


def is_number(col_name: str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return F.expr(f"{col_name} IS NOT NULL AND NOT isnan({col_name})")


def is_finite(col_name: str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.expr(f"abs({col_name}) < double('Infinity')")


def finite_sum(col_name: str) -> Column:
    """Sum a column's finite values, returning 0.0 if there are none."""
    return F.coalesce(F.sum(F.when(is_finite(col_name), F.col(col_name))), F.lit(0.0))


def rejection_reason() -> Column:
    """Return the reason to quarantine a row, or null if it is valid. Self-loops are valid."""
    return F.expr("""CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
                WHEN weight IS NULL THEN 'null_weight'
                WHEN isnan(weight) THEN 'nan_weight' END""")


def canonical_endpoints() -> list[Column]:
    """Return an edge's endpoints as ``lo`` and ``hi``, independent of its direction."""
    return [F.expr("least(src, dst) AS lo"), F.expr("greatest(src, dst) AS hi")]
