"""Queries on minimum spanning forest structure and graph resilience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import paths, resilience, trees
from spanwood.operators.components import isolated_vertices
from spanwood.operators.edges import links
from spanwood.operators.forest import LINK_ORDER, spanning_forest
from spanwood.plans.scratch import SizedTable
from spanwood.queries.catalog import query
from spanwood.sources.tables import read_edge_table, read_graph_tables


def _build_rooted_forest(
    edges: DataFrame, neighbours_by_id: bool = False
) -> SizedTable:
    return trees.root_forest(
        spanning_forest(links(edges), LINK_ORDER), neighbours_by_id
    )


@query
def rooted_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vertex's root, parent, depth and subtree size in the rooted forest."""
    graph = read_graph_tables(spark, tables)
    forest = _build_rooted_forest(graph.edges)
    hierarchy = trees.with_depth(forest).select(
        "id", "root", "parent", "depth", "subtree_size"
    )
    return hierarchy.union(
        isolated_vertices(graph, forest).selectExpr("id", "id", "NULL", "0", "1")
    )


@query
def forest_tour(spark: SparkSession, tables: str) -> DataFrame:
    """Return a preorder tour of each tree, which keeps nearby vertices together."""
    graph = read_graph_tables(spark, tables)
    forest = _build_rooted_forest(graph.edges, neighbours_by_id=True)
    isolated = isolated_vertices(graph, forest).selectExpr("id", "id", "0", "id")
    return trees.preorder_tour(forest).union(isolated)


@query
def tree_diameters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the diameter and centre vertex of each tree."""
    diameters = trees.compute_diameters(
        _build_rooted_forest(read_edge_table(spark, tables))
    )
    return diameters.withColumnRenamed("root", "component")


@query
def replacement_edges(spark: SparkSession, tables: str) -> DataFrame:
    """For each forest edge, find the cheapest edge that restores connectivity if its link fails."""
    return resilience.find_replacement_edges(read_edge_table(spark, tables))


@query
def non_forest_slack(spark: SparkSession, tables: str) -> DataFrame:
    """For each non-forest link, return the edge and weight it must undercut to enter the forest."""
    slack = resilience.compute_non_forest_slack(read_edge_table(spark, tables))
    return slack.select("lo", "hi", "weight", "displaced_uid", "displaced_weight")


@query
def optimal_links(spark: SparkSession, tables: str) -> DataFrame:
    """Find the links in some or all minimum forests, showing where valid results can differ."""
    return resilience.find_optimal_links(read_edge_table(spark, tables))


@query
def link_detours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the length and cost of the forest path between each non-forest link's endpoints."""
    return paths.compute_link_detours(read_edge_table(spark, tables))


@query
def bridge_free_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 2-edge-connected components, which stay connected if any single link fails."""
    return resilience.find_two_edge_connected_components(
        read_graph_tables(spark, tables)
    )


@query
def bridge_links(spark: SparkSession, tables: str) -> DataFrame:
    """Find the bridges (links in every spanning forest) and the vertex count on each side."""
    return resilience.find_bridges(read_edge_table(spark, tables))


@query
def cut_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Find the cut vertices (articulation points), whose removal disconnects their component."""
    return resilience.find_cut_vertices(read_edge_table(spark, tables))
