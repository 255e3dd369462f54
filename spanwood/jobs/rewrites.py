"""Jobs that write a new version of a stored graph. None of them touches its input."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanwood.graph import EDGE_COLUMNS, Graph
from spanwood.operators import directions, fragments, summaries
from spanwood.operators.edges import (
    clean_edges,
    forward_edges,
    get_rejected_edges,
    exclude_edges_by_uid,
)
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import scratch_scope
from spanwood.sources import files
from spanwood.sources.graph_folder import read_graph, read_folder_table, write_graph

log = logging.getLogger(__name__)


def validate(graph: Graph, output: str, replace: bool = False) -> dict[str, int]:
    """Write every vertex once, the clean ``edges`` and a ``quarantine``; count that by reason."""
    clean = Graph(graph.vertex_ids(), clean_edges(graph.edges))
    write_graph(clean, output, replace, quarantine=get_rejected_edges(graph.edges))
    quarantine = graph.edges.sparkSession.read.parquet(f"{output}/quarantine")
    counts = dict(sorted(quarantine.groupBy("reason").count().collect()))
    log.info("quarantined edge rows by reason: %s", counts)
    return counts


def symmetrize(graph: Graph, output: str, replace: bool = False) -> None:
    """Write the graph with every link once in each direction."""
    files.check_overwrite_allowed(graph.edges.sparkSession, output, replace)
    with scratch_scope():
        symmetric = Graph(graph.vertex_ids(), directions.symmetric_edges(graph.edges))
        write_graph(symmetric, output, replace)


@dataclass(frozen=True)
class HalvingReport:
    """The rows of a halved graph, and the links that it keeps, loses or makes heavier."""

    n_vertex_rows: int
    n_edge_rows: int
    n_dropped: int
    n_links: int
    n_links_lost: int
    n_links_heavier: int


def halve(
    spark: SparkSession, path: str, output: str, replace: bool = False
) -> HalvingReport:
    """Copy the graph folder at ``path`` with only its edge rows from a smaller id to a larger.

    All columns stay under their names. No link is lost or gets heavier if both directions of each
    are stored with equal weights.
    """
    graph = read_graph(spark, path)
    rows = graph.edges.selectExpr("count_if(src < dst) AS n_kept", "count(*) - n_kept")
    links = directions.direction_weights(graph.edges.select(*EDGE_COLUMNS)).selectExpr(
        "count(weight_up)",
        "count_if(weight_up IS NULL)",
        "count_if(weight_up > weight_down)",
    )
    halved = forward_edges(read_folder_table(spark, path, "edges"))
    with files.publishing(spark, output, replace) as draft:
        n_vertex_rows, of_rows, of_links, *_ = run_concurrently(
            spark,
            graph.vertices.count,
            rows.first,
            links.first,
            lambda: graph.vertices.write.parquet(f"{draft}/vertices"),
            lambda: halved.write.parquet(f"{draft}/edges"),
        )
    return HalvingReport(n_vertex_rows, *of_rows, *of_links)


def coarsen(graph: Graph, output: str, replace: bool = False) -> None:
    """Write the graph after one contraction round, with the tables ``fragments`` and ``picked``."""
    files.check_overwrite_allowed(graph.edges.sparkSession, output, replace)
    with scratch_scope():
        coarse = fragments.coarsen(graph)
        write_graph(
            coarse.graph,
            output,
            replace,
            fragments=coarse.fragments,
            picked=coarse.picked,
        )


def extract_largest_component(
    edges: DataFrame, output: str, replace: bool = False
) -> None:
    """Write the largest component as a renumbered graph, with the table ``original_ids``."""
    files.check_overwrite_allowed(edges.sparkSession, output, replace)
    with scratch_scope():
        component, original_ids = summaries.largest_component(edges)
        write_graph(component, output, replace, original_ids=original_ids)


def retire_edges(
    edges: DataFrame, retired: DataFrame, output: str, replace: bool = False
) -> None:
    """Write the edge table without the rows whose ``uid`` is retired."""
    with files.publishing(edges.sparkSession, output, replace) as draft:
        exclude_edges_by_uid(edges, retired).write.parquet(draft)
