"""Incremental connected components of an append-only graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators.changes import CHANGE_SCHEMA, upserted_links
from spanwood.operators.components import label_ends
from spanwood.plans.joins import lookup_join, semi_join, with_join_hint
from spanwood.plans.scratch import materialize
from spanwood.streaming.base import StreamJob


class GrowingComponents(StreamJob):
    """Maintains ``labels``: the minimum id in each vertex's component, given all upserts so far.

    Components are computed on the batch plus one link from each of its existing vertices to that
    vertex's label. The search therefore scales with the batch, and only changed labels are written.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.labels = self.table("labels", "id bigint, component bigint", "id")

    def apply(self, batch: DataFrame, version: int) -> None:
        labels = self.labels.read(version - 1).toDF("id", "label")
        links = materialize(upserted_links(batch).select("lo", "hi"))
        endpoints = links.df.selectExpr("explode(array(lo, hi)) AS id")
        existing = materialize(semi_join(labels, endpoints, 2 * links.rows))
        merged = label_ends(links.df.union(existing.df))

        label_mapping = merged.df.filter("id != component").toDF("label", "component")
        updates = lookup_join(labels, label_mapping, "label", merged.rows).drop("label")
        stored_ids = existing.df.selectExpr(
            "explode(array(id, label)) AS id"
        ).distinct()
        inserts = merged.df.join(
            with_join_hint(stored_ids, 2 * existing.rows), "id", "left_anti"
        )
        self.labels.upsert(updates.unionByName(inserts), version)

    def result(self) -> DataFrame:
        return self.labels.read()
