"""Constrained minimum spanning forests, computed by reordering or relabelling the input graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.edges import EDGE_ORDER, is_number
from spanwood.operators.components import label_ends
from spanwood.operators.contraction import contract
from spanwood.operators.edges import (
    deduplicate_edges,
    links,
    get_valid_edges,
    lookup_edges_by_uid,
    exclude_edges_by_uid,
)
from spanwood.operators.forest import (
    FOREST_COLUMNS,
    LINK_ORDER,
    SpanningForest,
    to_contraction_input,
    spanning_forest,
)
from spanwood.plans.joins import lookup_endpoints, with_join_hint
from spanwood.plans.ordering import flag_ranks, with_row_number
from spanwood.plans.scratch import materialize


def build_forest_with_pinned_edges(
    edges: DataFrame, pinned_uids: DataFrame
) -> DataFrame:
    """Return all valid ``pinned`` edges plus the minimum-weight edges needed to span the graph."""
    matched = lookup_edges_by_uid(get_valid_edges(edges), pinned_uids.select("uid"))
    pinned = materialize(matched.selectExpr(*FOREST_COLUMNS, "true AS pinned")).df
    # Pinned edges sort first, so their unpinned duplicates here are never selected.
    candidates = deduplicate_edges(edges).selectExpr(*FOREST_COLUMNS, "false AS pinned")
    forest = spanning_forest(pinned.union(candidates), (F.desc("pinned"), *EDGE_ORDER))
    return pinned.union(forest.edges.filter("NOT pinned").select(*pinned.columns))


def build_layered_forests(edges: DataFrame, n_layers: int) -> DataFrame:
    """Build successive minimum spanning forests, each ``layer`` excluding earlier layers' links.

    Their union preserves the connectivity of the full graph under any ``n_layers - 1`` link failures.
    """
    forests = [spanning_forest(links(edges), LINK_ORDER)]
    while len(forests) < n_layers:
        remaining_edges = materialize(forests[-1].other_edges)
        forests.append(
            SpanningForest(
                remaining_edges, contract(to_contraction_input(remaining_edges.df))
            )
        )
    layer_dfs = [
        forest.stored_edges.df.selectExpr("lo", "hi", "weight", f"{layer} AS layer")
        for layer, forest in enumerate(forests, start=1)
    ]
    return reduce(DataFrame.union, layer_dfs)


def mutual_reachability_forest(edges: DataFrame, n_neighbours: int) -> SpanningForest:
    """Build the forest by ``reach``, the maximum of link weight and endpoint core distances.

    A vertex's core distance is its ``n_neighbours``-th smallest link weight, or its largest if it
    has fewer links. This increases the distance from vertices in sparse regions to all others.
    """
    numbered_links = with_row_number(links(edges), (), "rank").df
    endpoints = numbered_links.selectExpr(
        "explode(array(lo, hi)) AS id", "weight", "rank"
    )
    # Spark also applies this limit before the shuffle, so a hub shuffles few rows per partition.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("weight"))
    nearest = endpoints.withColumn("nth", row_number).filter(
        F.col("nth") <= n_neighbours
    )
    core_distances = nearest.withColumn(
        "core", F.max("weight").over(Window.partitionBy("id"))
    )
    # Only the few links with a weight below a core distance need adjusting, so join only those.
    adjustments = materialize(
        core_distances.filter("weight < core").select("rank", "core")
    )
    reach_by_rank = adjustments.df.groupBy("rank").agg(F.max("core").alias("reach"))
    flagged = flag_ranks(numbered_links, adjustments, "raised")
    adjusted = flagged.filter("raised").join(
        with_join_hint(reach_by_rank, adjustments.rows), "rank"
    )
    unchanged = flagged.filter("NOT raised").withColumn("reach", F.col("weight"))
    reachability_links = unchanged.unionByName(adjusted).select(
        "lo", "hi", "weight", "reach"
    )
    return spanning_forest(reachability_links, ("reach", "lo", "hi"))


def bipartite_forest(facts: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Return the bipartite minimum spanning forest, using each key pair's minimum ``weight``.

    Values of ``left_key`` and ``right_key`` are distinct vertices even when they are equal.
    """
    valid_facts = facts.dropna(subset=[left_key, right_key]).filter(is_number("weight"))
    pairs = valid_facts.groupBy(left_key, right_key).agg(
        F.min("weight").alias("weight")
    )
    endpoint_exprs = (
        f"struct(0 AS side, {left_key} AS id)",
        f"struct(1 AS side, {right_key} AS id)",
    )
    return spanning_forest(
        pairs, ("weight", left_key, right_key), endpoint_exprs
    ).edges.drop("rank")


def get_inter_component_edges(
    candidates: DataFrame, forest_edges: DataFrame
) -> DataFrame:
    """Return candidates connecting two trees (``lo_piece``, ``hi_piece``) of ``forest_edges``."""
    labels = label_ends(forest_edges)
    labelled = lookup_endpoints(
        candidates, labels.df, ("lo", "hi"), labels.rows, "left"
    ).selectExpr(
        *candidates.columns,
        "coalesce(lo_component, lo) AS lo_piece",
        "coalesce(hi_component, hi) AS hi_piece",
    )
    return labelled.filter("lo_piece != hi_piece")


def find_reconnecting_edges(
    edges: DataFrame, forest_edges: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Return the ``edges`` that extend the remaining ``forest_edges`` to a minimum spanning forest.

    Deleting edges from a graph never removes other edges from its forest. The remaining trees are
    therefore contracted, and only the edges between them are searched, excluding ``retired`` uids.
    """
    crossing_edges = get_inter_component_edges(
        get_valid_edges(edges).select(*FOREST_COLUMNS), forest_edges
    )
    if retired is not None:
        crossing_edges = exclude_edges_by_uid(materialize(crossing_edges).df, retired)
    forest = spanning_forest(
        materialize(crossing_edges).df, EDGE_ORDER, ("lo_piece", "hi_piece")
    )
    return forest.edges.select(*FOREST_COLUMNS)
