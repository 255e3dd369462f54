"""Connected component summaries and subgraph extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import is_usable
from spanwood.graph import Graph
from spanwood.operators.components import label_ends, isolated_vertices
from spanwood.operators.edges import links, get_valid_edges
from spanwood.operators.forest import LINK_ORDER, spanning_forest
from spanwood.plans.joins import lookup_endpoints, with_join_hint
from spanwood.plans.ordering import with_row_number


def summarize_components(graph: Graph) -> DataFrame:
    """Return each component's vertex and link counts and its total and maximum tree edge weight."""
    forest = spanning_forest(links(graph.edges), LINK_ORDER)
    components = forest.components
    forest_ranks = forest.contraction.forest_ranks().withColumn("chosen", F.lit(True))
    flagged_edges = forest.ranked.df.join(
        with_join_hint(forest_ranks, components.rows), "rank", "left"
    )
    # Pre-aggregate per vertex so the join key is unique and hubs cannot skew the join.
    vertex_stats = flagged_edges.groupBy(F.col("lo").alias("id")).agg(
        F.expr("count(*) AS links"),
        F.expr("sum(if(chosen, weight, NULL)) AS total"),
        F.expr("max(if(chosen, weight, NULL)) AS heaviest"),
    )
    members = components.df.join(vertex_stats, "id", "left")
    summary = members.groupBy("component").agg(
        F.expr("count(*) AS n_vertices"),
        F.expr("sum(links) AS n_links"),
        F.expr("sum(total) AS tree_weight"),
        F.expr("max(heaviest) AS max_tree_weight"),
    )
    return summary.union(
        isolated_vertices(graph, components).selectExpr("id", "1", "0", "0D", "NULL")
    )


def largest_component(edges: DataFrame) -> tuple[Graph, DataFrame]:
    """Return the component with the most vertices and its ``(id, original_id)`` mapping.

    Vertices are renumbered from 0 in id order. Ties go to the component with the smallest id.
    """
    labels = label_ends(get_valid_edges(edges)).df
    largest = (
        labels.groupBy("component")
        .count()
        .orderBy(F.desc("count"), "component")
        .first()
    )
    members = labels.filter(F.col("component") == (largest and largest["component"]))
    numbered_ids = with_row_number(members.select("id"), ["id"], "number")
    renumbered = lookup_endpoints(
        edges.filter(is_usable()), numbered_ids.df, ("src", "dst"), numbered_ids.rows
    )
    renumbered = renumbered.selectExpr(
        "uid", "src_number AS src", "dst_number AS dst", "weight"
    )
    id_mapping = numbered_ids.df.selectExpr("number AS id", "id AS original_id")
    return Graph(id_mapping.select("id"), renumbered), id_mapping
