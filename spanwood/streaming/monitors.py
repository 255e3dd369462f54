"""Streaming aggregations over a link change feed, upserted to output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions import kernels
from spanwood.operators.changes import CHANGE_SCHEMA, upserted_links
from spanwood.operators.edges import argmin
from spanwood.streaming.base import StreamJob

HOURLY_COUNT_CONDITIONS = {
    "n_upserts": "op <=> 'upsert'",
    "n_deletes": "op <=> 'delete'",
    "n_other": "NOT (op <=> 'upsert' OR op <=> 'delete')",
    "n_late": "logged_at > changed_at + INTERVAL 1 HOUR",
}


class HourlyChanges(StreamJob):
    """Maintains the ``hours`` table: operation and late-arrival counts per event-time hour.

    Redelivered changes are deduplicated. There is no watermark, so late data always updates its
    window, at the cost of retaining every change id in the state store.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        count_fields = ", ".join(f"{name} bigint" for name in HOURLY_COUNT_CONDITIONS)
        self.hours = self.table(
            "hours", f"window_start timestamp_ntz, {count_fields}", "window_start"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter("changed_at IS NOT NULL").drop(
            "src", "dst", "weight"
        )
        # Duplicates are identical in all columns, so any one can be kept. Streaming dropDuplicates
        # shuffles every row, so drop nearby duplicates map-side first to reduce the shuffle.
        dedup_locally = partial(kernels.drop_nearby_copies, key="change_id")
        locally_deduped = timestamped.mapInArrow(dedup_locally, timestamped.schema)
        by_hour = locally_deduped.dropDuplicates(["change_id"]).groupBy(
            F.window("changed_at", "1 hour")
        )
        counts = [
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in HOURLY_COUNT_CONDITIONS.items()
        ]
        return by_hour.agg(*counts).selectExpr(
            "window.start AS window_start", *HOURLY_COUNT_CONDITIONS
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.hours.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class LightestOffers(StreamJob):
    """Maintains the ``offers`` table: the minimum-weight link ever upserted for each vertex."""

    input_schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "id bigint, neighbour bigint, weight double, change_id bigint"
        self.offers = self.table("offers", schema, "id")

    def transform(self, stream: DataFrame) -> DataFrame:
        incident_links = upserted_links(stream).selectExpr(
            "stack(2, lo, hi, hi, lo) AS (id, neighbour)", "weight", "change_id"
        )
        return argmin(incident_links, ["id"], ("weight", "neighbour", "change_id"))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.offers.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.offers.read()
