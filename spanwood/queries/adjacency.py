"""Queries that read or write graphs in adjacency-list text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.jobs import conversion
from spanwood.operators import adjacency, audits
from spanwood.plans.scratch import new_output_folder
from spanwood.queries.catalog import query
from spanwood.sources.tables import read_graph_tables, read_table


def _read_adjacency_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "adjacency_lines").select(
        "line_id", "graph_name", "line_text"
    )


@query
def adjacency_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return malformed lines with their rejection reasons."""
    return adjacency.rejected_lines(_read_adjacency_lines(spark, tables))


@query
def adjacency_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines and entries per vertex in each graph, including neighbour-only vertices."""
    return adjacency.vertex_line_counts(_read_adjacency_lines(spark, tables))


@query
def adjacency_forests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse each graph's adjacency text and write its minimum spanning forest to ``output``."""
    output = output or new_output_folder(spark, "adjacency-forests")
    return conversion.write_adjacency_forests(
        _read_adjacency_lines(spark, tables), output
    )


@query
def claimed_totals_check(
    spark: SparkSession, tables: str, tolerance: float = 0.00005
) -> DataFrame:
    """Reconcile each graph's forest weight with its claimed total, to four decimals by default."""
    totals = adjacency.forest_totals(_read_adjacency_lines(spark, tables))
    return audits.reconcile_totals(
        totals, read_table(spark, tables, "claimed_totals"), tolerance
    )


@query
def export_adjacency_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the main graph to ``output`` as adjacency text that the converter can read back."""
    output = output or new_output_folder(spark, "adjacency-text")
    return conversion.export_adjacency(read_graph_tables(spark, tables), output)
