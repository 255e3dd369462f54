"""Streaming ingestion of adjacency-list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators import adjacency
from spanwood.plans.joins import with_join_hint
from spanwood.plans.ordering import with_row_number
from spanwood.plans.overlap import run_concurrently
from spanwood.streaming.base import StreamJob


class AdjacencyIngest(StreamJob):
    """Ingests lines from multiple graphs into ``edges``, ``vertices`` and ``quarantine`` tables."""

    input_schema = "line_id bigint, graph_name string, line_text string"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        edge_schema = (
            "graph_name string, src bigint, dst bigint, weight double, uid bigint"
        )
        self.edges = self.table("edges", edge_schema)
        self.vertices = self.table("vertices", "graph_name string, id bigint")
        self.quarantine = self.table(
            "quarantine", f"{self.input_schema}, reason string"
        )
        self.line_counts = self.table("line_counts", "graph_name string, count bigint")

    def apply(self, batch: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._grow_graphs(batch, version),
            lambda: self.quarantine.append(adjacency.rejected_lines(batch), version),
            lambda: self.line_counts.append(
                batch.groupBy("graph_name").count(), version
            ),
        )

    def result(self) -> DataFrame:
        """Return per-graph counts of input lines, rejected lines, edges and vertices."""
        tables = {
            "n_rejected": self.quarantine,
            "n_edges": self.edges,
            "n_vertices": self.vertices,
        }
        version = min(table.latest() for table in (self.line_counts, *tables.values()))
        counts = self.line_counts.read(version).toDF("graph_name", "n_lines")
        for metric, table in tables.items():
            increments = table.read(version).selectExpr("graph_name", f"1L AS {metric}")
            counts = counts.unionByName(increments, allowMissingColumns=True)
        sum_exprs = [F.sum(metric).alias(metric) for metric in counts.columns[1:]]
        return counts.groupBy("graph_name").agg(*sum_exprs).fillna(0)

    def _grow_graphs(self, batch: DataFrame, version: int) -> None:
        first_uid = self.edges.rows_written(version - 1)
        edges = with_row_number(
            adjacency.parse_edges(batch), (), "uid", start=first_uid
        )

        # Filter the stored vertices to the batch's ids first to avoid shuffling the whole table.
        batch_ids = adjacency.extract_vertices(edges.df)
        max_rows = 2 * edges.rows
        existing_ids = self.vertices.read(version - 1).join(
            with_join_hint(batch_ids, max_rows), batch_ids.columns, "left_semi"
        )
        new_ids = batch_ids.join(
            with_join_hint(existing_ids, max_rows), batch_ids.columns, "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.append(edges.df, version),
            lambda: self.vertices.append(new_ids, version),
        )
