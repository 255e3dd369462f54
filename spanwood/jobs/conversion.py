"""Jobs that convert between adjacency text and stored graphs."""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators import adjacency
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import materialize, scratch_scope
from spanwood.sources import adjacency_text, files

log = logging.getLogger(__name__)

QUARANTINE_DIR = "_quarantine"
RENAMING_THREADS = 16


def convert_adjacency(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> list[str]:
    """Convert each graph at ``source`` to the graph folder ``target/<name>``; return the names.

    Malformed lines and their source files are recorded in a new table under ``target/_quarantine``.
    If a graph folder already exists, nothing is written unless ``replace`` is set. All graphs are
    parsed and written together, so the number of Spark jobs is independent of the graph count.
    """
    names = adjacency_text.list_graph_names(spark, source)
    for name in names:
        files.check_overwrite_allowed(spark, f"{target}/{name}", replace)
    lines = adjacency_text.read_lines(spark, source)
    staging = files.ManagedFolder(spark, target, "_drafts")
    try:
        rejected, _ = run_concurrently(
            spark,
            lambda: materialize(
                adjacency.rejected_lines(lines), keep_in=f"{target}/{QUARANTINE_DIR}"
            ),
            lambda: _write_staging_tables(lines, staging.path),
        )
        with ThreadPoolExecutor(RENAMING_THREADS) as pool:
            list(
                pool.map(
                    partial(_publish_graph, spark, staging.path, target, replace), names
                )
            )
    finally:
        staging.delete()
    log.info("quarantined %d lines in %s", rejected.rows, rejected.folder.path)
    return names


def _write_staging_tables(lines: DataFrame, folder: str) -> None:
    """Write the edge and vertex tables partitioned by graph, plus an empty copy of each."""
    spark = lines.sparkSession
    # Hash the graph names because Spark escapes some characters in partition directory names.
    edges = adjacency.parse_edges(
        lines.withColumn("graph_name", F.sha2("graph_name", 256))
    )
    edges = edges.withColumn("uid", F.monotonically_increasing_id())
    edges.write.partitionBy("graph_name").parquet(f"{folder}/edges")
    vertices = adjacency.extract_vertices(
        spark.read.schema(edges.schema).parquet(f"{folder}/edges")
    )
    vertices.write.partitionBy("graph_name").parquet(f"{folder}/vertices")
    for table_name, df in (("edges", edges), ("vertices", vertices)):
        df.drop("graph_name").limit(0).write.parquet(f"{folder}/empty/{table_name}")


def _publish_graph(
    spark: SparkSession, folder: str, target: str, replace: bool, name: str
) -> None:
    """Publish one graph's staged partitions as a graph folder without running a Spark job."""
    digest = hashlib.sha256(name.encode()).hexdigest()
    staging_dir = f"{folder}/graph-{digest}"
    for table_name in ("edges", "vertices"):
        if files.exists(
            spark, partition_dir := f"{folder}/{table_name}/graph_name={digest}"
        ):
            files.move(spark, partition_dir, f"{staging_dir}/{table_name}")
        else:
            files.copy(
                spark, f"{folder}/empty/{table_name}", f"{staging_dir}/{table_name}"
            )
    files.publish(spark, staging_dir, f"{target}/{name}", replace)


def write_adjacency_forests(
    lines: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write each graph's forest to ``output/forests/graph=<name>`` and read the result back.

    Names are URL-encoded in the path. Malformed lines are written to ``output/quarantine``.
    """
    spark = lines.sparkSession
    with files.publishing(spark, output, replace) as staging_dir, scratch_scope():
        forests, _ = run_concurrently(
            spark,
            lambda: adjacency.compute_forests_from_lines(lines),
            lambda: adjacency.rejected_lines(lines).write.parquet(
                f"{staging_dir}/quarantine"
            ),
        )
        keyed_forests = forests.withColumn("graph", F.url_encode("graph_name"))
        keyed_forests.write.partitionBy("graph").parquet(f"{staging_dir}/forests")
    return (
        spark.read.schema(keyed_forests.schema)
        .parquet(f"{output}/forests")
        .drop("graph")
    )


def export_adjacency(
    graph: Graph, output: str, replace: bool = False, entries_per_line: int = 1000
) -> DataFrame:
    """Write a graph as a folder of adjacency text files, and return its lines."""
    files.check_overwrite_allowed(graph.edges.sparkSession, output, replace)
    lines = materialize(adjacency.format_lines(graph, entries_per_line)).df
    adjacency_text.write_lines(lines, output, replace)
    return lines
