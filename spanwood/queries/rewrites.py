"""Queries that write a transformed copy of the graph.

Each query writes to ``output``, by default a new folder under ``spark.checkpoint.dir``, then reads
back and returns its main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.jobs import rewrites
from spanwood.plans.scratch import new_output_folder
from spanwood.queries.catalog import query
from spanwood.sources.tables import read_edge_table, read_graph_tables, read_table


@query
def validate_graph(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the validated graph and return the quarantined rows with their rejection reasons."""
    output = output or new_output_folder(spark, "validated")
    rewrites.validate(read_graph_tables(spark, tables), output)
    return spark.read.parquet(f"{output}/quarantine")


QUARANTINED_EDGES_SQL = """
SELECT uid, src, dst, weight,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
            WHEN weight IS NULL THEN 'null_weight'
            WHEN isnan(weight) THEN 'nan_weight' END AS reason
FROM graph_edges WHERE reason IS NOT NULL
"""


@query
def remove_retired_edges(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the edge table with the retired edges removed."""
    output = output or new_output_folder(spark, "remaining-edges")
    retired_edges = read_table(spark, tables, "retired_edges")
    rewrites.retire_edges(read_edge_table(spark, tables), retired_edges, output)
    return spark.read.parquet(output)


REMAINING_EDGES_SQL = """
SELECT uid, src, dst, weight FROM graph_edges ANTI JOIN retired_edges USING (uid)
"""


@query
def symmetrize_graph(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the graph with one edge per link in each direction, assigning new uids."""
    output = output or new_output_folder(spark, "symmetric")
    rewrites.symmetrize(read_graph_tables(spark, tables), output)
    return spark.read.parquet(f"{output}/edges")


@query
def contraction_round(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Contract each vertex's minimum-weight edge and write the coarsened graph."""
    output = output or new_output_folder(spark, "coarsened")
    rewrites.coarsen(read_graph_tables(spark, tables), output)
    return spark.read.parquet(f"{output}/edges").selectExpr(
        "src AS lo_fragment", "dst AS hi_fragment", "uid", "weight", "n_edges"
    )


@query
def largest_component_graph(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the largest connected component as a separate graph, renumbering vertices from 0."""
    output = output or new_output_folder(spark, "largest-component")
    rewrites.extract_largest_component(read_edge_table(spark, tables), output)
    edges = spark.read.parquet(f"{output}/edges")
    return edges.selectExpr("uid", "src AS new_src", "dst AS new_dst", "weight")
