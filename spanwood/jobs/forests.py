"""Jobs that compute, report and repair the minimum spanning forest of a stored graph."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.edges import rejection_reason
from spanwood.graph import Graph
from spanwood.operators.edges import (
    WEIGHT_TOTALS,
    get_rejected_edges,
    total_weight,
    exclude_edges_by_uid,
)
from spanwood.operators.forest import (
    FOREST_SCHEMA,
    build_forest_from_edge_rows,
    minimum_spanning_forest,
)
from spanwood.operators.variants import find_reconnecting_edges
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import materialize, scratch_scope
from spanwood.sources import files
from spanwood.sources.graph_folder import read_graph
from spanwood.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestReport:
    """Row counts of a stored graph, its forest's size and weight, and stage and round timings."""

    n_edges: int
    n_vertices: int
    n_rejected: int
    n_forest_edges: int
    total_weight: float
    seconds: dict[str, float]
    round_seconds: list[float]


@dataclass(frozen=True)
class WrittenForest:
    """Edge count, total weight and round timings of a written forest."""

    n_forest_edges: int
    total_weight: float
    round_seconds: list[float]


def write_forest(graph: Graph, output: str, replace: bool = False) -> WrittenForest:
    """Write the forest as a graph folder, with rejected edges in a ``quarantine`` table.

    All vertex rows and columns are preserved, and endpoints missing from them are added.
    """
    spark = graph.edges.sparkSession
    with files.publishing(spark, output, replace) as staging_dir, scratch_scope():
        forest, _, _ = run_concurrently(
            spark,
            lambda: build_forest_from_edge_rows(graph.edges),
            lambda: graph.completed_vertices().write.parquet(f"{staging_dir}/vertices"),
            lambda: get_rejected_edges(graph.edges).write.parquet(
                f"{staging_dir}/quarantine"
            ),
        )
        totals = Observation()
        observed_edges = forest.edges.drop("rank").observe(
            totals, *map(F.expr, WEIGHT_TOTALS)
        )
        observed_edges.write.parquet(f"{staging_dir}/edges")
    summary = WrittenForest(
        totals.get["n_edges"], totals.get["total_weight"], forest.round_seconds
    )
    log.info("wrote %s to %s", summary, output)
    return summary


def write_stored_forest(
    spark: SparkSession, path: str, output: str, replace: bool = False
) -> WrittenForest:
    """Run ``write_forest`` on the graph folder at ``path``."""
    return write_forest(read_graph(spark, path), output, replace)


def report_forest(spark: SparkSession, path: str) -> ForestReport:
    """Report the row counts and minimum spanning forest weight of the graph folder at ``path``."""
    seconds: dict[str, float] = {}
    with _timed(seconds, "reading"):
        graph = read_graph(spark, path)
    with _timed(seconds, "counting"):
        counts = graph.edges.agg(F.count("*"), F.count(rejection_reason()))
        (n_edges, n_rejected), n_vertices = run_concurrently(
            spark, counts.first, graph.vertices.count
        )
    with _timed(seconds, "running"), scratch_scope():
        forest = minimum_spanning_forest(graph.edges)
        totals = total_weight(forest.edges).first()
    return ForestReport(
        n_edges, n_vertices, n_rejected, *totals, seconds, forest.round_seconds
    )


def forest_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table at ``path`` that stores a forest's edges across repairs."""
    return VersionedTable(spark, path, FOREST_SCHEMA)


def store_forest(edges: DataFrame, table: VersionedTable) -> None:
    """Commit the minimum spanning forest of ``edges`` as the table's next version."""
    with scratch_scope():
        table.replace(minimum_spanning_forest(edges).edges, table.latest() + 1)


def repair_forest(
    table: VersionedTable, edges: DataFrame, retired: DataFrame
) -> DataFrame:
    """Remove retired edges from a stored forest of ``edges`` and add replacement edges.

    ``retired`` must contain every uid retired so far. Returns the changed rows, with
    ``change_kind`` set to 'removed' or 'added'.
    """
    version = table.latest()
    before = table.read(version)
    with scratch_scope():
        remaining_edges = materialize(exclude_edges_by_uid(before, retired)).df
        added_edges = find_reconnecting_edges(edges, remaining_edges, retired)
        table.replace(remaining_edges.unionByName(added_edges), version + 1)
    after = table.read(version + 1)
    removed_edges = exclude_edges_by_uid(before, after).withColumn(
        "change_kind", F.lit("removed")
    )
    return removed_edges.union(
        exclude_edges_by_uid(after, before).withColumn("change_kind", F.lit("added"))
    )


@contextmanager
def _timed(seconds: dict[str, float], stage: str) -> Iterator[None]:
    start_time = time.perf_counter()
    yield
    seconds[stage] = time.perf_counter() - start_time
    log.info("%s took %.3f s", stage, seconds[stage])
