"""Edge direction operators: match reciprocal edges, audit symmetry, break 2-cycles, symmetrize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.graph import EDGE_COLUMNS
from spanwood.operators.edges import links, get_valid_edges, with_edge_ids
from spanwood.plans.joins import lookup_join, tiled_join
from spanwood.plans.scratch import materialize


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pair each valid ``src < dst`` edge with each of its reverse edges.

    ``uid_to_delete`` is the heavier edge's uid, or the forward edge's on a tie. Parallel edges
    produce one row per combination.
    """
    valid = get_valid_edges(edges)
    endpoints = "lo AS src", "hi AS dst"
    forward = valid.filter("src < dst").selectExpr(
        *endpoints, "uid AS uid1", "weight AS weight1"
    )
    reverse = valid.filter("src > dst").selectExpr(
        *endpoints, "uid AS uid2", "weight AS weight2"
    )
    pairs = tiled_join(forward, reverse, ["src", "dst"])
    return pairs.selectExpr("*", "if(weight1 < weight2, uid2, uid1) AS uid_to_delete")


def direction_weights(edges: DataFrame) -> DataFrame:
    """Return each link's minimum ``weight_up`` (from ``lo``) and ``weight_down``; null if none."""
    min_forward = F.expr("min(if(src < dst, weight, NULL)) AS weight_up")
    min_reverse = F.expr("min(if(src > dst, weight, NULL)) AS weight_down")
    return get_valid_edges(edges).groupBy("lo", "hi").agg(min_forward, min_reverse)


def break_two_cycles(edges: DataFrame) -> DataFrame:
    """Return the valid edges that are not the ``uid_to_delete`` of any reciprocal pair.

    Comparing each edge with its lightest reverse edge is equivalent, so the pairs are never built.
    """
    weights = direction_weights(edges)
    reciprocal = materialize(
        weights.filter("weight_up IS NOT NULL AND weight_down IS NOT NULL")
    )
    joined = lookup_join(
        get_valid_edges(edges), reciprocal.df, ("lo", "hi"), reciprocal.rows, "left"
    )
    keep_condition = (
        "coalesce(if(src < dst, weight < weight_down, weight <= weight_up), true)"
    )
    return joined.filter(keep_condition).select(*EDGE_COLUMNS)


def asymmetric_links(edges: DataFrame) -> DataFrame:
    """Return the asymmetric links, with ``problem`` set to ``one_way`` or ``unequal`` (weights)."""
    problem = """CASE WHEN weight_up IS NULL OR weight_down IS NULL THEN 'one_way'
                      WHEN weight_up != weight_down THEN 'unequal' END AS problem"""
    return (
        direction_weights(edges).selectExpr("*", problem).filter("problem IS NOT NULL")
    )


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Return one edge in each direction per link, with its minimum weight and new uids."""
    bidirectional = links(edges).selectExpr(
        "stack(2, lo, hi, hi, lo) AS (src, dst)", "weight"
    )
    return with_edge_ids(bidirectional)
