"""Read and write graph folders, which contain the Parquet tables ``vertices`` and ``edges``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spanwood.functions.paths import path_segment
from spanwood.graph import EDGE_COLUMNS, Graph, GraphFormatError, to_ddl
from spanwood.plans.overlap import run_concurrently
from spanwood.sources import files

# Edge tables from other tools may use this column name for the edge id.
EDGE_ID_ALIAS = "UniqueID"


def read_graph(spark: SparkSession, path: str) -> Graph:
    """Read a graph folder. Raises ``GraphFormatError`` for a missing table or invalid schema."""
    vertices, edges = (
        read_folder_table(spark, path, name) for name in ("vertices", "edges")
    )
    if "uid" not in edges.columns:
        edges = edges.withColumnRenamed(EDGE_ID_ALIAS, "uid")
    try:
        return Graph(vertices, edges)
    except GraphFormatError as error:
        raise GraphFormatError(f"{path}/{error}") from None


def read_multi_graph_edges(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read the edges of all ``folder/<name>`` graphs in one scan, adding ``graph_name``."""
    paths = [f"{folder}/{files.escape_glob(name)}/edges" for name in names]
    edges = spark.read.schema(to_ddl(EDGE_COLUMNS)).parquet(*paths)
    return edges.select(path_segment(-3).alias("graph_name"), *EDGE_COLUMNS)


def write_graph(
    graph: Graph, path: str, replace: bool = False, **extra_tables: DataFrame
) -> None:
    """Write a graph folder with any ``extra_tables``. It becomes visible only once complete."""
    write_tables(
        path, replace, vertices=graph.vertices, edges=graph.edges, **extra_tables
    )


def write_tables(path: str, replace: bool = False, **tables: DataFrame) -> None:
    """Publish a folder containing one Parquet table per keyword argument."""
    spark = next(iter(tables.values())).sparkSession
    with files.publishing(spark, path, replace) as staging_path:
        writes = [
            partial(df.write.parquet, f"{staging_path}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *writes)


def read_folder_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one table from a graph folder, exactly as stored."""
    if not files.list_children(spark, f"{path}/{table_name}"):
        raise GraphFormatError(
            f"{path} is no graph folder: '{table_name}' is missing or empty"
        )
    return spark.read.parquet(f"{path}/{table_name}")
