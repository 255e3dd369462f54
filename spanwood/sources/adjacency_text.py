"""Adjacency-list text I/O. Spark splits files by line, so they do not need to fit in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.functions.paths import path_segment
from spanwood.graph import GraphFormatError
from spanwood.sources import files


def list_graph_names(spark: SparkSession, source: str) -> list[str]:
    """List the graphs at ``source``: the file itself, or one per child file or folder.

    Rejects hidden files (names starting with '_' or '.'), which Spark would silently skip.
    """
    if files.exists(spark, source) and (
        hidden_paths := files.list_hidden_paths(spark, source)
    ):
        examples = ", ".join(hidden_paths[:5])
        raise GraphFormatError(
            f"Spark cannot read {len(hidden_paths)} hidden files; rename {examples}"
        )
    names = files.list_children(spark, source)
    if not names:
        raise GraphFormatError(f"{source} is missing or holds no adjacency files")
    return names


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read all lines at ``source`` in one scan as ``graph_name``, ``line_text`` and ``file``."""
    list_graph_names(spark, source)
    lines = spark.read.option("recursiveFileLookup", "true").text(source)
    depth = files.absolute(spark, source).rstrip("/").count("/") + files.is_folder(
        spark, source
    )
    lines_with_source = lines.select(
        path_segment(depth), "value", "_metadata.file_path"
    )
    return lines_with_source.toDF("graph_name", "line_text", "file")


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Publish one graph's ``line_text`` column as a folder of text files."""
    with files.publishing(lines.sparkSession, path, replace) as staging_path:
        lines.select("line_text").write.text(staging_path)
