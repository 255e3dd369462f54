"""Validate externally supplied spanning forests and their total weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import finite_sum, is_number
from spanwood.operators.edges import links, get_valid_edges
from spanwood.operators.forest import (
    LINK_ORDER,
    graph_scoped_endpoints,
    spanning_forest,
)
from spanwood.plans.ordering import prefilter_with_bitmap
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize


def audit_plans(edges: DataFrame, plans: DataFrame) -> DataFrame:
    """Validate each plan, given as ``(plan_name, uid)`` rows, as a spanning forest of ``edges``.

    ``n_invalid`` counts uids that match no valid edge, ``n_surplus`` redundant edges that form
    cycles, and ``n_missing`` edges still needed to span the graph. ``is_minimum`` is true for any
    minimum spanning forest regardless of tie-breaking: all have the same edge count per weight.
    """
    named_plans = plans.filter("plan_name IS NOT NULL").select("plan_name", "uid")
    valid_edges = get_valid_edges(edges).select("uid", "lo", "hi", "weight")
    if (
        named_plans.select("uid").dtypes
        == valid_edges.select("uid").dtypes
        == [("uid", "bigint")]
    ):
        valid_edges = prefilter_with_bitmap(
            valid_edges, SizedTable(named_plans.select("uid"), named_plans.count())
        )
    entries = materialize(named_plans.distinct().join(valid_edges, "uid", "left")).df
    valid_entries = entries.filter("lo IS NOT NULL")
    plan_totals = entries.groupBy("plan_name").agg(
        F.expr("count(lo) AS n_edges"),
        F.expr("count(uid) - count(lo) AS n_invalid"),
        finite_sum("weight").alias("plan_weight"),
    )

    plan_forests, min_forest = run_concurrently(
        edges.sparkSession,
        lambda: spanning_forest(
            valid_entries.drop("uid", "weight"), (), graph_scoped_endpoints("plan_name")
        ),
        lambda: spanning_forest(links(edges), LINK_ORDER).stored_edges,
    )
    spanning_counts = plan_forests.edges.groupBy("plan_name").agg(
        F.expr("count(*) AS n_spanning")
    )

    expected_counts = min_forest.df.groupBy("weight").count()
    matched_weights = (
        valid_entries.groupBy("plan_name", "weight")
        .count()
        .join(expected_counts, ["weight", "count"])
    )
    match_counts = matched_weights.groupBy("plan_name").agg(
        F.expr("sum(count) AS n_matching")
    )

    metrics = plan_totals.join(spanning_counts, "plan_name", "left").join(
        match_counts, "plan_name", "left"
    )
    return metrics.fillna(0, ["n_spanning", "n_matching"]).selectExpr(
        "plan_name",
        "n_edges",
        "n_invalid",
        "n_edges - n_spanning AS n_surplus",
        f"{min_forest.rows} - n_spanning AS n_missing",
        "plan_weight",
        "n_invalid + n_surplus + n_missing = 0 AND n_matching = n_edges AS is_minimum",
    )


def reconcile_totals(
    totals: DataFrame, claims: DataFrame, tolerance: float
) -> DataFrame:
    """Compare each graph's ``total_weight`` with the minimum ``claimed_total`` reported for it."""
    valid_claim = F.when(is_number("claimed_total"), F.col("claimed_total"))
    claims_by_graph = claims.filter("graph_name IS NOT NULL").groupBy("graph_name")
    joined = totals.join(
        claims_by_graph.agg(F.min(valid_claim).alias("claimed_total")),
        "graph_name",
        "full",
    )
    total = F.col("total_weight")
    claimed = F.col("claimed_total")
    status = (
        F.when(total.isNull(), "no_graph")
        .when(claimed.isNull(), "unclaimed")
        .when((total == claimed) | (F.abs(total - claimed) <= tolerance), "match")
        .otherwise("mismatch")
    )
    return joined.withColumn("status", status)
