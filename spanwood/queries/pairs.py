"""Queries over the pairs in ``vertex_pairs``: connectivity, forest paths and edge load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import changes, components, paths
from spanwood.operators.edges import links
from spanwood.operators.forest import (
    LINK_ORDER,
    minimum_spanning_forest,
    spanning_forest,
)
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import (
    VALID_EDGES_CTE,
    VERTICES_CTE,
    build_components_cte,
)
from spanwood.sources.tables import read_edge_table, read_graph_tables, read_table


def _read_vertex_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vertex_pairs").select("pair_id", "src", "dst")


@query
def pair_connectivity(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each pair is connected before and after removing the retired edges."""
    graph = read_graph_tables(spark, tables)
    retired_edges = read_table(spark, tables, "retired_edges")
    connectivity = components.connectivity_before_and_after_removal(
        graph, retired_edges, _read_vertex_pairs(spark, tables)
    )
    return connectivity.drop("src", "dst")


PAIR_CONNECTIVITY_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {VERTICES_CTE},
remaining AS (SELECT * FROM usable ANTI JOIN retired_edges USING (uid)),
{build_components_cte("usable", "vertices", "earlier")},
{build_components_cte("remaining", "vertices", "later")},
labels AS (
    SELECT id, earlier.component AS earlier, later.component AS later
    FROM earlier JOIN later USING (id)
)
SELECT pair_id, a.earlier = b.earlier AS connected_before, a.later = b.later AS connected_after
FROM vertex_pairs LEFT JOIN labels a ON a.id = src LEFT JOIN labels b ON b.id = dst
"""


@query
def pair_bottlenecks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's bottleneck: the lowest edge weight limit that keeps it connected."""
    forest = spanning_forest(links(read_edge_table(spark, tables)), LINK_ORDER)
    bottlenecks = paths.with_bottleneck(
        _read_vertex_pairs(spark, tables), forest, bottleneck="weight"
    )
    return bottlenecks.drop("src", "dst")


@query
def pair_forest_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the length and cost of each pair's path in the minimum spanning forest."""
    return paths.compute_pair_paths(
        read_graph_tables(spark, tables), _read_vertex_pairs(spark, tables)
    )


@query
def forest_edge_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pairs routed over each forest edge, for backbone capacity planning."""
    forest = minimum_spanning_forest(read_edge_table(spark, tables))
    return paths.compute_edge_loads(forest, _read_vertex_pairs(spark, tables))


@query
def pair_first_connected(spark: SparkSession, tables: str) -> DataFrame:
    """Return the time each pair was first connected by links upserted in the change feed."""
    change_feed = read_table(spark, tables, "edge_changes")
    return changes.with_first_connected_time(
        change_feed, _read_vertex_pairs(spark, tables)
    ).drop("src", "dst")
