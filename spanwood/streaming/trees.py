"""A persisted forest labelled with tree ids, so each batch recomputes only the affected trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators.forest import SpanningForest, spanning_forest
from spanwood.plans.joins import materialize_if_large, lookup_join, with_join_hint
from spanwood.plans.scratch import SizedTable, materialize
from spanwood.sources.versioned import VersionedTable

# Above this ratio of batch size to forest size, an incremental update costs more than a rebuild.
LARGE_BATCH_FRACTION = 0.1


class TreeTable:
    """Forest edges keyed by ``lo`` and ``hi``, with a ``tree`` id taken from a vertex of the tree.

    Only inserted, deleted or updated edges are written. When trees merge, the largest keeps its
    id, so merging a small tree into a large one rewrites only the small one. Large batches change
    too many rows to benefit from incremental updates and should use ``rebuild`` instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str]
    ):
        self.table = VersionedTable(
            spark, path, f"{schema}, tree bigint", ("lo", "hi"), live="tree IS NOT NULL"
        )
        self._order = order

    def edges(self, version: int | None = None) -> DataFrame:
        """Return the forest edges at ``version``, defaulting to the latest."""
        return self.table.read(version).drop("tree")

    def is_large_batch(self, n_links: int, version: int) -> bool:
        """Return whether a batch of ``n_links`` is large relative to the forest at ``version``."""
        return n_links > LARGE_BATCH_FRACTION * self.table.rows_written(version)

    def touched_by(self, links: SizedTable, version: int) -> SizedTable:
        """Return the edges and ``tree`` ids of trees at ``version`` containing a link endpoint."""
        forest = self.table.read(version)
        endpoints = explode_endpoints(links.df).distinct()
        matched = lookup_join(
            explode_endpoints(forest, "tree"),
            endpoints,
            "id",
            2 * links.rows,
            "left_semi",
        )
        tree_ids = materialize_if_large(
            matched.select("tree").distinct(), 2 * links.rows
        )
        return materialize(
            lookup_join(forest, tree_ids.df, "tree", tree_ids.rows, "left_semi")
        )

    def solve(
        self, affected_edges: SizedTable, candidates: DataFrame, version: int
    ) -> None:
        """Commit a version replacing the affected trees with the forest of ``candidates``."""
        new_edges = _assign_tree_ids(
            spanning_forest(candidates, self._order), affected_edges
        )
        self.table.upsert(_diff_edges(affected_edges.df, new_edges), version)

    def rebuild(self, candidates: DataFrame, version: int) -> None:
        """Commit the forest of ``candidates`` as a full snapshot, unless ``version`` exists."""
        if not self.table.has(version):
            forest = spanning_forest(candidates, self._order)
            empty_table = SizedTable(forest.spark.range(0).toDF("tree"), 0)
            self.table.replace(_assign_tree_ids(forest, empty_table), version)


def explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Return one row per edge endpoint, with the endpoint as ``id`` and the given columns."""
    return edges.selectExpr("explode(array(lo, hi)) AS id", *columns)


def _diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return inserted and updated edges, plus tombstones (null non-key columns) for deletes."""
    values = F.struct(*old_edges.drop("lo", "hi").columns)
    old_values = old_edges.select("lo", "hi", values.alias("old"))
    joined = new_edges.select("lo", "hi", values.alias("new")).join(
        old_values, ["lo", "hi"], "full"
    )
    return joined.filter("NOT old <=> new").select("lo", "hi", "new.*")


def _assign_tree_ids(forest: SpanningForest, old_edges: SizedTable) -> DataFrame:
    """Label each tree with its vertex that identified the largest old tree, else its minimum id.

    Only vertices outside the largest tree are looked up, as all unmatched edges must belong to it.
    """
    roots = materialize(forest.contraction.roots())
    old_sizes = materialize_if_large(
        old_edges.df.groupBy(F.col("tree").alias("id")).count(), old_edges.rows
    )
    candidate_ids = roots.df.join(
        with_join_hint(old_sizes.df, old_sizes.rows), "id", "left"
    )
    tree_ids = candidate_ids.groupBy("root").agg(
        F.expr("min(struct(-coalesce(count, 0), id)).id AS tree"),
        F.expr("count(*) AS size"),
    )
    tree_ids = materialize(
        tree_ids, largest="max_by(tree, size)", most="coalesce(max(size), 0)"
    )
    largest_tree = F.lit(tree_ids.totals["largest"]).cast("bigint")
    other_vertices = lookup_join(
        roots.df,
        tree_ids.df.filter(F.col("tree") != largest_tree),
        "root",
        tree_ids.rows,
    )
    lookup = other_vertices.selectExpr("id AS lo", "tree")
    n_lookup_rows = roots.rows - tree_ids.totals["most"]
    labelled_edges = lookup_join(
        forest.edges.drop("rank"), lookup, "lo", n_lookup_rows, "left"
    )
    return labelled_edges.withColumn("tree", F.coalesce("tree", largest_tree))
