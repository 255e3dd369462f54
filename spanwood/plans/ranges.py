"""Range joins implemented as equi-joins using dyadic interval decomposition.

A *points* table has a ``position`` within a ``line``; a *ranges* table has a ``line`` and inclusive
bounds ``first`` and ``last``. Both are mapped to aligned cells of 1, 2, 4, ... positions. At each
level, a range uses at most two cells and a point falls in exactly one, so the work is logarithmic
in the range length. Partial aggregates are only ever merged, never subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.plans.joins import lookup_join
from spanwood.plans.scratch import materialize

CELL_KEY_COLUMNS = ("line", "level", "cell")
# Co-locate nearby points so that their cells are partially aggregated before the next shuffle.
NEIGHBOURHOOD_BITS = 12


def aggregate_ranges(
    ranges: DataFrame, points: DataFrame, group_cols: list[str], **aggregates: str
) -> DataFrame:
    """Aggregate the points within each group's ranges, e.g. ``cost="sum"``.

    Each point also needs ``span``, an upper bound on the length of any range that contains it.
    Aggregates must be ``sum``, ``min`` or ``max``. Groups with no points are omitted.
    """
    agg_exprs = _build_agg_exprs(aggregates)
    partitioned_points = points.repartition(
        "line", F.shiftright("position", NEIGHBOURHOOD_BITS)
    )
    cells = materialize(
        _get_enclosing_cells(partitioned_points)
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(*agg_exprs)
    )
    range_cells = _decompose_ranges(ranges).select(
        *dict.fromkeys([*group_cols, *CELL_KEY_COLUMNS])
    )
    return (
        lookup_join(range_cells, cells.df, CELL_KEY_COLUMNS, cells.rows)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def aggregate_covering(
    points: DataFrame, ranges: DataFrame, group_cols: list[str], **aggregates: str
) -> DataFrame:
    """Aggregate the ranges that cover each group's points.

    See ``aggregate_ranges`` for input requirements. Groups with no covering range are omitted.
    """
    agg_exprs = _build_agg_exprs(aggregates)
    cells = materialize(
        _decompose_ranges(ranges).groupBy(*CELL_KEY_COLUMNS).agg(*agg_exprs)
    )
    point_cells = _get_enclosing_cells(points).select(*group_cols, *CELL_KEY_COLUMNS)
    return (
        lookup_join(point_cells, cells.df, CELL_KEY_COLUMNS, cells.rows)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def _build_agg_exprs(aggregates: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]


def _explode_levels_expr(length: str) -> str:
    return f"explode(sequence(0, length(bin({length})) - 1)) AS level"


def _get_enclosing_cells(points: DataFrame) -> DataFrame:
    levels = points.selectExpr("*", _explode_levels_expr("span"))
    return levels.selectExpr("*", "shiftright(position, level) AS cell")


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Split each range into maximal cells: those whose sibling is not fully inside the range."""
    levels = ranges.filter("first <= last").selectExpr(
        "*", _explode_levels_expr("last - first + 1")
    )
    cell_bounds = levels.selectExpr(
        "*",
        "shiftright(first - 1, level) + 1 AS _from",
        "shiftright(last + 1, level) - 1 AS _to",
    )
    boundary_cells = cell_bounds.filter("_from <= _to").selectExpr(
        "*", "stack(2, _from, 1, _to, 0) AS (cell, _parity)"
    )
    return boundary_cells.filter("(cell & 1) = _parity")
