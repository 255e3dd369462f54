"""Readers for the query input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.graph import EDGE_COLUMNS, Graph, check_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name without validating its schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_edge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``graph_edges`` table and validate its schema."""
    edges = read_table(spark, folder, "graph_edges")
    check_columns(edges, EDGE_COLUMNS, "graph_edges")
    return edges.select(*EDGE_COLUMNS)


def read_graph_tables(spark: SparkSession, folder: str) -> Graph:
    """Read a graph from the ``graph_vertices`` and ``graph_edges`` tables."""
    return Graph(
        read_table(spark, folder, "graph_vertices"), read_edge_table(spark, folder)
    )
