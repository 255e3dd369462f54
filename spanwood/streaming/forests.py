"""Streaming jobs that maintain a minimum spanning forest as the graph changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spanwood.functions.edges import EDGE_ORDER
from spanwood.graph import EDGE_COLUMNS, to_ddl
from spanwood.jobs.link_store import LinkStore
from spanwood.operators.changes import CHANGE_SCHEMA, active_links
from spanwood.operators.components import label_ends, label_ids
from spanwood.operators.edges import deduplicate_edges, get_rejected_edges
from spanwood.operators.forest import FOREST_COLUMNS, FOREST_SCHEMA, LINK_ORDER
from spanwood.plans.joins import lookup_join, lookup_endpoints, with_join_hint
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize, scratch_scope
from spanwood.streaming.base import StreamJob
from spanwood.streaming.trees import TreeTable, explode_endpoints


class GrowingForest(StreamJob):
    """Maintains the minimum spanning ``forest`` of all edges so far, and a ``quarantine`` table.

    An excluded edge can never re-enter the forest, so the stored forest is the only state needed
    from earlier batches.
    """

    input_schema = to_ddl(EDGE_COLUMNS)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.forest = TreeTable(spark, f"{output}/trees", FOREST_SCHEMA, EDGE_ORDER)
        self.quarantine = self.table(
            "quarantine", f"{self.input_schema}, reason string"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        n_rows, _ = run_concurrently(
            self.spark,
            batch.count,
            lambda: self.quarantine.append(get_rejected_edges(batch), version),
        )
        deduplicated = deduplicate_edges(batch).select(*FOREST_COLUMNS)
        if self.forest.is_large_batch(n_rows, version - 1):
            self.forest.rebuild(
                deduplicated.unionByName(self.forest.edges(version - 1)), version
            )
            return
        new_edges = materialize(deduplicated)
        affected = self.forest.touched_by(new_edges, version - 1)
        self.forest.solve(
            affected, new_edges.df.unionByName(affected.df.drop("tree")), version
        )

    def result(self) -> DataFrame:
        return self.forest.edges()


class MaintainedForest(StreamJob):
    """Merges upserts and deletes into a ``LinkStore`` and keeps ``forest`` in sync with it."""

    input_schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.store = LinkStore(spark, output)
        schema = "lo bigint, hi bigint, weight double"
        self.forest = TreeTable(spark, f"{output}/trees", schema, LINK_ORDER)

    def begin_with(self, edges: DataFrame) -> None:
        """Write the initial graph and its forest, unless an earlier run already did."""
        self.store.start(edges)
        with scratch_scope():
            self.forest.rebuild(self.store.links(0).select(*LINK_ORDER), 0)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Recompute the affected trees from their candidate links.

        An unchanged non-forest link stays excluded while the forest path between its endpoints is
        intact, meaning no link on it was deleted or increased in weight. A large batch leaves few
        paths intact, so it triggers a full rebuild from the stored links.
        """
        changes = materialize(self.store.merge(batch, version))
        if self.forest.is_large_batch(changes.rows, version - 1):
            self.forest.rebuild(self.store.links(version).select(*LINK_ORDER), version)
            return
        affected = self.forest.touched_by(changes, version - 1)
        new_weights = changes.df.selectExpr(
            "lo", "hi", "weight AS new_weight", "true AS changed"
        )
        flagged_edges = affected.df.join(
            with_join_hint(new_weights, changes.rows), ["lo", "hi"], "left"
        ).selectExpr(
            *affected.df.columns,
            "changed IS NULL OR (new_weight <= weight) <=> true AS intact",
        )
        flagged_edges = materialize(flagged_edges, n_broken="count_if(NOT intact)")

        sources = [flagged_edges.df.filter("intact"), active_links(changes.df)]
        if flagged_edges.totals["n_broken"]:
            sources.append(
                _get_reconnection_candidates(self.store.links(version), flagged_edges)
            )
        candidates = reduce(
            DataFrame.union, (links.select(*LINK_ORDER) for links in sources)
        )
        min_weight_links = (
            candidates.groupBy("lo", "hi").min("weight").toDF("lo", "hi", "weight")
        )
        self.forest.solve(affected, min_weight_links, version)

    def result(self) -> DataFrame:
        return self.forest.edges()


def _get_reconnection_candidates(links: DataFrame, edges: SizedTable) -> DataFrame:
    """Return the links between the fragments of trees split by edges that are not ``intact``."""
    split_trees = edges.df.filter("NOT intact").select("tree").distinct()
    tree_edges = lookup_join(
        edges.df, split_trees, "tree", edges.totals["n_broken"], "left_semi"
    )
    intact_labels = label_ends(tree_edges.filter("intact"))
    fragments = materialize(
        label_ids(explode_endpoints(tree_edges).distinct(), intact_labels)
    )
    labelled_links = lookup_endpoints(links, fragments.df, ("lo", "hi"), fragments.rows)
    return labelled_links.filter("lo_component != hi_component")
