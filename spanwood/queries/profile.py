"""Exact and approximate statistics for profiling a graph before a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import estimates, profile
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import LINKS_CTE, VALID_EDGES_CTE, VERTICES_CTE
from spanwood.sources.tables import read_edge_table, read_graph_tables


@query
def graph_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return vertex, edge row and link counts, and the sum and range of the finite weights."""
    return profile.profile_graph(read_graph_tables(spark, tables))


GRAPH_PROFILE_SQL = f"""
WITH {LINKS_CTE}, {VERTICES_CTE}
SELECT (SELECT count(*) FROM vertices) AS n_vertices,
       count(*) AS n_edge_rows,
       count(*) FILTER (src = dst) AS n_self_loops,
       (SELECT count(*) FROM usable) AS n_usable,
       (SELECT count(*) FROM links) AS n_links,
       count(*) FILTER (isinf(weight)) AS n_infinite,
       coalesce(sum(weight) FILTER (isfinite(weight)), 0) AS total_weight,
       min(weight) FILTER (isfinite(weight)) AS min_weight,
       max(weight) FILTER (isfinite(weight)) AS max_weight
FROM graph_edges
"""


@query
def complete_vertex_set(spark: SparkSession, tables: str) -> DataFrame:
    """Flag where each vertex occurs, to find unlisted endpoints and unused vertices."""
    return profile.get_vertex_roles(read_graph_tables(spark, tables))


COMPLETE_VERTEX_SET_SQL = f"""
WITH {VERTICES_CTE}
SELECT id,
       EXISTS (FROM graph_vertices listed WHERE listed.id = vertices.id) AS listed,
       EXISTS (FROM graph_edges WHERE src = id) AS is_src,
       EXISTS (FROM graph_edges WHERE dst = id) AS is_dst
FROM vertices
"""


@query
def vertex_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Return in/out degrees and distinct neighbour counts, to find hubs and isolated vertices."""
    return profile.compute_vertex_degrees(read_graph_tables(spark, tables))


VERTEX_DEGREES_SQL = f"""
WITH {VALID_EDGES_CTE}, {VERTICES_CTE},
ends AS (
    SELECT src AS id, dst AS other, true AS outgoing FROM usable
    UNION ALL SELECT dst, src, false FROM usable
)
SELECT id, count(*) FILTER (outgoing) AS n_out, count(*) FILTER (NOT outgoing) AS n_in,
       count(DISTINCT other) AS n_neighbours
FROM vertices LEFT JOIN ends USING (id) GROUP BY id
"""


@query
def approx_graph_size(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid edges and estimate their distinct endpoints and links in a single scan."""
    return estimates.estimate_size(read_edge_table(spark, tables))


@query
def approx_weight_quantiles(
    spark: SparkSession,
    tables: str,
    percent_points: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate weight quantiles of the valid edges, for choosing cluster thresholds or buckets."""
    return estimates.estimate_weight_quantiles(
        read_edge_table(spark, tables), percent_points
    )


@query
def approx_hub_vertices(
    spark: SparkSession, tables: str, share: float = 0.002
) -> DataFrame:
    """Find the vertices that are an endpoint of at least ``share`` of the valid edges."""
    return estimates.find_hub_vertices(read_edge_table(spark, tables), share)


@query
def approx_component_count(
    spark: SparkSession, tables: str, tolerance: float = 0.01
) -> DataFrame:
    """Estimate the connected component count to within ``tolerance`` times the vertex count."""
    return estimates.estimate_component_count(
        read_graph_tables(spark, tables), tolerance
    )


@query
def approx_forest_weight(
    spark: SparkSession, tables: str, tolerance: float = 0.05
) -> DataFrame:
    """Estimate the minimum spanning forest weight of the finite edges to within ``tolerance``."""
    return estimates.estimate_forest_weight(read_edge_table(spark, tables), tolerance)
