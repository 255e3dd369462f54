"""Convert between adjacency list text rows, ``(graph_name, line_text)``, and edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions import adjacency as text
from spanwood.functions.edges import is_usable
from spanwood.graph import Graph
from spanwood.operators.edges import get_valid_edges
from spanwood.operators.forest import build_forests_per_graph
from spanwood.plans.joins import lookup_join
from spanwood.plans.ordering import with_row_number
from spanwood.plans.scratch import materialize


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed, non-blank lines, each with a rejection ``reason``."""
    line = F.col("line_text")
    malformed = lines.filter(~text.is_valid(line) & ~text.is_blank(line))
    return malformed.withColumn("reason", text.parse_error_reason(line))


def _explode_entries(lines: DataFrame) -> DataFrame:
    """Explode valid lines into one row per entry, with its position in ``place``.

    A line with no entries yields one row with a null ``dst``.
    """
    line, piece = F.col("line_text"), F.col("piece")
    split_lines = lines.filter(text.is_valid(line)).select(
        "graph_name",
        text.line_vertex(line).alias("src"),
        text.split_line(line).alias("pieces"),
    )
    # With an inner explode, Spark would split each line twice more to check for a non-empty array.
    exploded = split_lines.selectExpr(
        "graph_name", "src", "posexplode_outer(pieces) AS (place, piece)"
    )
    return exploded.filter(text.is_entry(piece) | (F.col("place") == 0)).select(
        "graph_name",
        "src",
        text.entry_vertex(piece).alias("dst"),
        text.entry_weight(piece).alias("weight"),
        "place",
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse each entry into a ``(graph_name, src, dst, weight)`` row.

    A line with no entries yields a placeholder self-loop.
    """
    return _explode_entries(lines).select(
        "graph_name",
        "src",
        F.coalesce("dst", "src").alias("dst"),
        F.coalesce("weight", F.lit(text.ISOLATED_VERTEX_WEIGHT)).alias("weight"),
    )


def extract_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(graph_name, id)`` endpoints of the parsed edges."""
    return edges.selectExpr("graph_name", "explode(array(src, dst)) AS id").distinct()


def vertex_line_counts(lines: DataFrame) -> DataFrame:
    """Count the valid lines and entries that have each ``(graph_name, id)`` as their source.

    Vertices that appear only as destinations get zero counts.
    """
    occurrences = _explode_entries(lines).selectExpr(
        "graph_name",
        "stack(2, src, place = 0, dst IS NOT NULL, dst, false, false) AS (id, line, entry)",
    )
    counts = F.expr("count_if(line) AS n_lines"), F.expr("count_if(entry) AS n_entries")
    return occurrences.filter("id IS NOT NULL").groupBy("graph_name", "id").agg(*counts)


def compute_forests_from_lines(lines: DataFrame) -> DataFrame:
    """Return each graph's minimum spanning forest as ``(graph_name, lo, hi, weight)`` rows."""
    by_endpoints = get_valid_edges(parse_edges(lines)).groupBy("graph_name", "lo", "hi")
    return build_forests_per_graph(
        by_endpoints.agg(F.min("weight").alias("weight")), "graph_name"
    )


def forest_totals(lines: DataFrame) -> DataFrame:
    """Return the minimum spanning forest's ``total_weight`` for every input ``graph_name``."""
    weights = compute_forests_from_lines(lines).select("graph_name", "weight")
    weights = weights.union(lines.selectExpr("graph_name", "0D"))
    return weights.groupBy("graph_name").agg(F.sum("weight").alias("total_weight"))


def format_lines(graph: Graph, entries_per_line: int) -> DataFrame:
    """Format valid edges as adjacency list lines, sorted by ``(dst, weight)`` within each vertex.

    A vertex's entries span as many lines as needed, numbered by ``line_no``; a vertex with none
    gets one line without entries. Only vertices with more than one line go through a global sort.
    """
    edges = graph.edges.filter(is_usable()).selectExpr(
        "src AS id", "dst", "weight", "uid"
    )
    degrees = edges.groupBy("id").count()
    hubs = materialize(degrees.filter(F.col("count") > entries_per_line).select("id"))
    non_hub_entries = lookup_join(
        edges, hubs.df, "id", hubs.rows, "left_anti"
    ).withColumn("line_no", F.lit(1))

    hub_edges = lookup_join(edges, hubs.df, "id", hubs.rows, "left_semi")
    hub_entries = with_row_number(hub_edges, edges.columns, "place").df
    starts = hub_entries.groupBy("id").agg(F.min("place").alias("start"))
    hub_entries = lookup_join(hub_entries, starts, "id", hubs.rows).selectExpr(
        *edges.columns, f"int((place - start) DIV {entries_per_line}) + 1 AS line_no"
    )

    first_lines = graph.vertex_ids().withColumn("line_no", F.lit(1))
    entries = non_hub_entries.unionByName(hub_entries).unionByName(
        first_lines, allowMissingColumns=True
    )
    return entries.groupBy("id", "line_no").agg(
        F.expr("int(count(dst)) AS n_entries"),
        F.expr("min(dst) AS first_dst"),
        text.format_line(
            F.col("id"),
            F.expr("sort_array(collect_list(nvl2(dst, struct(dst, weight), NULL)))"),
        ).alias("line_text"),
    )
