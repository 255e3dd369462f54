"""Cleaning, deduplicating and selecting edge rows.

An *edge row* is ``(uid, src, dst, weight)`` as stored. It is *valid* if its endpoints differ and
its weight is neither null nor NaN. A *link* is an unordered pair ``lo < hi`` with a valid edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import (
    EDGE_ORDER,
    is_usable,
    rejection_reason,
    canonical_endpoints,
)
from spanwood.plans.ordering import with_row_number, with_rank

WEIGHT_TOTALS = ("count(1) AS n_edges", "coalesce(sum(weight), 0D) AS total_weight")


def argmin(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the minimum ``order_cols`` tuple per group, plus the extra aggregates in ``also``.

    Map-side partial aggregation means even a skewed group shuffles only one row per partition.
    """
    grouped = df.groupBy(*group_cols).agg(
        F.min(F.struct(*order_cols)).alias("_first"), *also
    )
    return grouped.select(
        *group_cols, "_first.*", *grouped.columns[len(group_cols) + 1 :]
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter("src != dst")


def forward_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges with ``src < dst``. Links stored only in the reverse direction are lost."""
    return edges.filter("src < dst")


def clean_edges(edges: DataFrame) -> DataFrame:
    """Drop the edges that ``get_rejected_edges`` returns."""
    return edges.filter(rejection_reason().isNull())


def get_rejected_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with a null endpoint or a null or NaN weight, each with its ``reason``."""
    return edges.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def get_valid_edges(edges: DataFrame) -> DataFrame:
    """Return the valid edges with their canonical endpoints ``lo`` and ``hi`` added."""
    return edges.filter(is_usable()).select("*", *canonical_endpoints())


def links(edges: DataFrame) -> DataFrame:
    """Return one ``(lo, hi, weight)`` row per link, with its minimum weight."""
    return (
        get_valid_edges(edges).groupBy("lo", "hi").agg(F.min("weight").alias("weight"))
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return one row per link with ``n_rows`` and its lightest edge's ``weight`` and ``uid``."""
    n_rows = F.count("*").alias("n_rows")
    return argmin(
        get_valid_edges(edges), ("lo", "hi"), ("weight", "uid"), also=[n_rows]
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate valid edges on ``(lo, hi, weight)``, keeping the minimum ``uid``.

    ``n_rows`` counts the rows in each group. This halves a graph stored in both directions. Unlike
    ``canonicalize_edges`` it needs only a hash aggregate, and it preserves ``src`` and ``dst``.
    """
    deduplicated = (
        get_valid_edges(edges)
        .groupBy("lo", "hi", F.col("weight").alias("_weight"))
        .agg(
            F.expr("min(uid) AS uid"),
            F.expr("min_by(src, uid) AS src"),
            F.expr("min_by(weight, uid) AS weight"),
            F.expr("count(*) AS n_rows"),
        )
    )
    dst = "if(src = lo, hi, lo) AS dst"
    return deduplicated.selectExpr("uid", "lo", "hi", "weight", "src", dst, "n_rows")


def with_edge_ids(edges: DataFrame) -> DataFrame:
    """Add a unique ``uid``. The result is materialized eagerly, so ids are stable across reads."""
    return with_rank(edges, name="uid").df


def rank_edges(edges: DataFrame) -> DataFrame:
    """Return the valid edges with ``edge_rank``, their 1-based position in the edge order."""
    valid = get_valid_edges(edges).select("uid", "lo", "hi", "weight")
    return with_row_number(valid, EDGE_ORDER, "edge_rank", start=1).df


def get_lightest_out_edges(edges: DataFrame) -> DataFrame:
    """Return the first valid edge for each ``src``, ordered by ``(weight, dst, uid)``."""
    lightest = argmin(edges.filter(is_usable()), ["src"], ("weight", "dst", "uid"))
    return lightest.select("src", "dst", "weight", "uid")


def exclude_edges_by_uid(edges: DataFrame, uids: DataFrame) -> DataFrame:
    """Drop edges whose ``uid`` is in ``uids``, which may hold nulls, duplicates and unknown ids."""
    return edges.join(uids.select("uid").distinct(), "uid", "left_anti")


def lookup_edges_by_uid(edges: DataFrame, uids: DataFrame) -> DataFrame:
    """Inner join the distinct rows of ``uids`` to ``edges`` on ``uid``."""
    return uids.distinct().join(edges, "uid")


def total_weight(edges: DataFrame) -> DataFrame:
    """Return one row with ``n_edges`` and ``total_weight``, which is 0.0 for empty input."""
    return edges.selectExpr(*WEIGHT_TOTALS)
