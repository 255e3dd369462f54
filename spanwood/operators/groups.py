"""Operators over user-supplied vertex groups, given as ``(id, group_id)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import EDGE_ORDER, is_usable
from spanwood.operators.edges import argmin, deduplicate_edges, drop_self_loops
from spanwood.operators.forest import FOREST_COLUMNS, spanning_forest
from spanwood.plans.joins import lookup_endpoints
from spanwood.plans.scratch import SizedTable, materialize


def build_group_map(assignments: DataFrame) -> SizedTable:
    """Map each vertex ``id`` to its smallest assigned ``group``, ignoring nulls."""
    valid_assignments = assignments.filter("id IS NOT NULL AND group_id IS NOT NULL")
    return materialize(
        valid_assignments.groupBy("id").agg(F.min("group_id").alias("group"))
    )


def get_inter_group_edges(edges: DataFrame, groups: SizedTable) -> DataFrame:
    """Return the edges between different groups, with ``src_group`` and ``dst_group`` added."""
    relabelled = lookup_endpoints(
        drop_self_loops(edges), groups.df, ("src", "dst"), groups.rows
    )
    return relabelled.filter("src_group != dst_group")


def get_lightest_outgoing_edges(edges: DataFrame, groups: SizedTable) -> DataFrame:
    """Return each group's ``n_members`` and lightest valid outgoing edge.

    Ties are broken by ``(other_group, uid)``.
    """
    outgoing_edges = get_inter_group_edges(
        edges.filter(is_usable()), groups
    ).selectExpr(
        "stack(2, src_group, dst_group, dst_group, src_group) AS (group_id, other_group)",
        "weight",
        "uid",
    )
    lightest = argmin(outgoing_edges, ["group_id"], ("weight", "other_group", "uid"))
    sizes = groups.df.groupBy(F.col("group").alias("group_id")).agg(
        F.count("*").alias("n_members")
    )
    joined = sizes.join(lightest, "group_id", "left")
    return joined.select("group_id", "n_members", "other_group", "weight", "uid")


def build_backbone_forest(edges: DataFrame, groups: SizedTable) -> DataFrame:
    """Return the minimum spanning forest edges with each group contracted to a single vertex."""
    inter_group_edges = get_inter_group_edges(
        edges.filter(is_usable()), groups
    ).selectExpr(
        "*",
        "least(src_group, dst_group) AS lo_group",
        "greatest(src_group, dst_group) AS hi_group",
    )
    endpoint_cols = "lo_group", "hi_group"
    lightest = argmin(inter_group_edges, endpoint_cols, ("weight", "uid", "src", "dst"))
    forest = spanning_forest(lightest, ("weight", *endpoint_cols), endpoint_cols)
    return forest.edges.select("uid", *endpoint_cols, "src", "dst", "weight")


def build_intra_group_forests(edges: DataFrame, groups: SizedTable) -> DataFrame:
    """Return the minimum spanning forest edges within each group, with their ``group_id``.

    Groups are disjoint, so one forest over all intra-group edges avoids collecting any group.
    """
    deduplicated = deduplicate_edges(edges).select(*FOREST_COLUMNS)
    intra_group_edges = lookup_endpoints(
        deduplicated, groups.df, ("lo", "hi"), groups.rows
    ).filter("lo_group = hi_group")
    intra_group_edges = intra_group_edges.selectExpr(
        "lo_group AS group_id", *FOREST_COLUMNS
    )
    return spanning_forest(intra_group_edges, EDGE_ORDER).edges.drop("rank")
