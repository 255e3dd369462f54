"""Vertex clustering: connected components, contraction fragments and single-linkage clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import (
    clusters,
    components,
    density,
    fragments,
    sizeable,
    summaries,
)
from spanwood.operators.forest import minimum_spanning_forest
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import (
    VALID_EDGES_CTE,
    VERTICES_CTE,
    build_components_cte,
)
from spanwood.sources.tables import read_edge_table, read_graph_tables

CLUSTER_THRESHOLD = 0.25
SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.5, 1.0)


@query
def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Label each vertex with the minimum vertex ID in its connected component."""
    return components.connected_components(read_graph_tables(spark, tables))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {VERTICES_CTE}, {build_components_cte("usable", "vertices")}
SELECT id, component FROM components
"""


@query
def component_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each component's size, link count, spanning tree cost and heaviest tree edge."""
    return summaries.summarize_components(read_graph_tables(spark, tables))


@query
def lightest_edge_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vertex's nearest neighbour and the mutual nearest pair that ends its chain."""
    return fragments.find_lightest_edge_roots(read_graph_tables(spark, tables))


@query
def fragment_hierarchy(spark: SparkSession, tables: str) -> DataFrame:
    """Build a hierarchical clustering of all vertices from the contraction rounds."""
    return fragments.build_fragment_hierarchy(read_graph_tables(spark, tables))


@query
def threshold_clusters(
    spark: SparkSession, tables: str, threshold: float = CLUSTER_THRESHOLD
) -> DataFrame:
    """Cluster vertices connected by paths whose edge weights are all at most ``threshold``."""
    return clusters.threshold_clusters(read_graph_tables(spark, tables), threshold)


THRESHOLD_CLUSTERS_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {VERTICES_CTE},
light AS (SELECT * FROM usable WHERE weight <= {CLUSTER_THRESHOLD}),
{build_components_cte("light", "vertices")}
SELECT id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM components
"""


@query
def threshold_sweep(
    spark: SparkSession, tables: str, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Summarize the clusters at each threshold to show where a giant cluster forms."""
    return clusters.threshold_sweep(read_graph_tables(spark, tables), thresholds)


@query
def split_into_clusters(
    spark: SparkSession, tables: str, mean_size: int = 5
) -> DataFrame:
    """Cut the forest's heaviest edges to produce one cluster per ``mean_size`` vertices."""
    return clusters.split_into_clusters(read_graph_tables(spark, tables), mean_size)


@query
def single_linkage_dendrogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full single-linkage dendrogram, which can be cut at any threshold."""
    merges = clusters.dendrogram(
        minimum_spanning_forest(read_edge_table(spark, tables))
    )
    return merges.select("merge_no", "uid", "weight", "cluster_size", "parent_merge_no")


@query
def density_clusters(
    spark: SparkSession, tables: str, neighbours: int = 3, min_size: int = 10
) -> DataFrame:
    """Find the most stable clusters of at least ``min_size`` across all densities, plus noise."""
    return density.density_clusters(
        read_graph_tables(spark, tables), neighbours, min_size
    )


@query
def min_size_districts(
    spark: SparkSession, tables: str, min_size: int = 10
) -> DataFrame:
    """Build low-cost clusters of at least ``min_size`` vertices; smaller components stay whole."""
    return sizeable.cluster_with_min_size(read_graph_tables(spark, tables), min_size)


@query
def vertex_outlier_scores(
    spark: SparkSession, tables: str, min_size: int = 10
) -> DataFrame:
    """Score and rank vertices by the weight threshold where their cluster reaches ``min_size``."""
    return sizeable.compute_outlier_scores(read_graph_tables(spark, tables), min_size)
