"""Exact profiling statistics for a graph and its vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import finite_sum, is_finite, is_usable
from spanwood.graph import Graph, endpoint_ids
from spanwood.operators.edges import get_valid_edges
from spanwood.plans.joins import lookup_join
from spanwood.plans.scratch import materialize


def get_vertex_roles(graph: Graph) -> DataFrame:
    """Return ``listed`` (in the vertex table), ``is_src`` and ``is_dst`` flags for each ``id``."""
    listed = graph.vertices.selectExpr("id", "'listed' AS role")
    endpoints = graph.edges.selectExpr(
        "stack(2, src, 'is_src', dst, 'is_dst') AS (id, role)"
    )
    flags = [
        F.expr(f"any(role = '{role}') AS {role}")
        for role in ("listed", "is_src", "is_dst")
    ]
    return listed.union(endpoints).filter("id IS NOT NULL").groupBy("id").agg(*flags)


def compute_vertex_degrees(graph: Graph) -> DataFrame:
    """Compute ``n_out``, ``n_in`` and ``n_neighbours`` for each vertex ``id`` over valid edges."""
    direction_counts = F.expr("count_if(src < dst) AS up"), F.expr(
        "count_if(src > dst) AS down"
    )
    per_link = get_valid_edges(graph.edges).groupBy("lo", "hi").agg(*direction_counts)
    per_endpoint = per_link.selectExpr(
        "stack(2, lo, up, down, hi, down, up) AS (id, n_out, n_in)",
        "1L AS n_neighbours",
    )
    zero_degrees = graph.loose_ids().selectExpr("id", "0L", "0L", "0L")
    sums = [F.sum(name).alias(name) for name in per_endpoint.columns[1:]]
    return per_endpoint.union(zero_degrees).groupBy("id").agg(*sums)


def with_edge_counts(graph: Graph, output_col: str) -> DataFrame:
    """Add ``output_col`` to every vertex row, counting the edge endpoints that match its ``id``."""
    counts = materialize(
        endpoint_ids(graph.edges).groupBy("id").agg(F.count("*").alias(output_col))
    )
    return lookup_join(graph.vertices, counts.df, "id", counts.rows, "left").fillna(
        0, output_col
    )


def profile_graph(graph: Graph) -> DataFrame:
    """Return one row of vertex, edge and link counts, with the sum and range of finite weights.

    Edge row statistics use a separate scan, which keeps them out of the link shuffle.
    """
    finite_weight = F.when(is_finite("weight"), F.col("weight"))
    edge_stats = graph.edges.agg(
        F.expr("count(*) AS n_edge_rows"),
        F.expr("count_if(src = dst) AS n_self_loops"),
        F.count_if(is_usable()).alias("n_usable"),
        F.expr("count_if(abs(weight) = double('Infinity')) AS n_infinite"),
        finite_sum("weight").alias("total_weight"),
        F.min(finite_weight).alias("min_weight"),
        F.max(finite_weight).alias("max_weight"),
    )
    stats = edge_stats.unionByName(
        _count_vertices_and_links(graph), allowMissingColumns=True
    )
    count_cols = (
        "n_vertices",
        "n_edge_rows",
        "n_self_loops",
        "n_usable",
        "n_links",
        "n_infinite",
    )
    weight_cols = "total_weight", "min_weight", "max_weight"
    return stats.agg(*(F.max(name).alias(name) for name in count_cols + weight_cols))


def _count_vertices_and_links(graph: Graph) -> DataFrame:
    """Compute ``n_vertices`` and ``n_links`` in one scan, counting links at the smaller endpoint."""
    endpoint_cols = F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias(
        "hi"
    )
    pairs = graph.edges.groupBy(*endpoint_cols).agg(
        F.bool_or(is_usable()).alias("is_link")
    )
    per_endpoint = pairs.selectExpr("stack(2, lo, is_link, hi, false) AS (id, is_link)")
    per_id = per_endpoint.union(graph.vertices.selectExpr("id", "false")).groupBy("id")
    return per_id.agg(F.count_if("is_link").alias("n_links")).selectExpr(
        "count(id) AS n_vertices", "coalesce(sum(n_links), 0) AS n_links"
    )
