"""Single-linkage clustering and outlier scoring with a minimum cluster size.

Both are derived from the merge tree, which avoids replaying merges sequentially.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from spanwood.graph import Graph
from spanwood.operators.clusters import merge_tree
from spanwood.operators.components import label_ends, isolated_vertices, label_by_min_id
from spanwood.operators.edges import links
from spanwood.operators.forest import LINK_ORDER, SpanningForest, spanning_forest
from spanwood.plans.joins import lookup_join, lookup_endpoints, with_join_hint
from spanwood.plans.ordering import flag_ranks, with_running_totals
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize


def cluster_with_min_size(graph: Graph, min_size: int) -> DataFrame:
    """Label each vertex with the minimum id and size of its cluster (*district*).

    Edges merge clusters in ascending weight order, unless both already have ``min_size`` vertices.
    A smaller cluster has never rejected an edge, so it is a complete single-linkage cluster. The
    edges to cut are therefore exactly the merges of two clusters of at least that size.
    """
    _validate_min_size(min_size)
    forest = spanning_forest(links(graph.edges), LINK_ORDER)
    merges = merge_tree(forest, columns=())
    large_child_counts = (
        merges.df.filter(f"cluster_size >= {min_size}").groupBy("parent").count()
    )
    cut_ranks = large_child_counts.filter("count = 2").selectExpr("parent AS rank")
    members = _components_after_cuts(
        forest, SizedTable(cut_ranks, forest.contraction.n_vertices // min_size)
    )
    isolated = isolated_vertices(graph, members).selectExpr("id", "id", "1L")
    clusters = label_by_min_id(members, "component").df.union(isolated)
    return clusters.toDF("id", "district_id", "district_size")


def _components_after_cuts(forest: SpanningForest, cut_ranks: SizedTable) -> SizedTable:
    """Label each vertex ``id`` with its forest ``component`` after removing ``cut_ranks``.

    A vertex is a singleton until its lightest edge is merged, so that edge is never cut. The
    first-round fragments therefore stay intact, and only the edges between them are searched.
    """
    first_level, *later_levels = forest.contraction.levels
    fragments = first_level.df.select("id", "fragment")
    if not later_levels:
        return SizedTable(fragments.toDF("id", "component"), first_level.rows)
    inter_fragment_ranks = replace(
        forest.contraction, levels=tuple(later_levels)
    ).forest_ranks()
    uncut_ranks = inter_fragment_ranks.join(
        with_join_hint(cut_ranks.df, cut_ranks.rows), "rank", "left_anti"
    )
    flagged_edges = flag_ranks(forest.ranked.df, materialize(uncut_ranks), "kept")
    fragment_edges = lookup_endpoints(
        flagged_edges.filter("kept").select("lo", "hi"),
        fragments,
        ("lo", "hi"),
        first_level.rows,
    )
    labels = label_ends(
        materialize(
            fragment_edges.selectExpr("lo_fragment AS lo", "hi_fragment AS hi")
        ).df
    )
    component_lookup = labels.df.toDF("fragment", "component")
    members = lookup_join(fragments, component_lookup, "fragment", labels.rows, "left")
    return materialize(
        members.selectExpr("id", "coalesce(component, fragment) AS component")
    )


def compute_outlier_scores(graph: Graph, min_size: int) -> DataFrame:
    """Score each vertex by the minimum weight threshold at which its cluster reaches ``min_size``.

    ``score_rank`` is one more than the number of vertices with a greater ``outlier_score``. Both
    are null for components with fewer than ``min_size`` vertices.
    """
    _validate_min_size(min_size)
    forest = spanning_forest(links(graph.edges), LINK_ORDER)
    merges = merge_tree(forest)
    next_expr = f"if(cluster_size < {min_size}, coalesce(parent, -1), rank) AS next"
    target_merges = follow_pointers(
        merges.df.selectExpr("rank AS node", next_expr), merges.rows
    )
    weights = merges.df.selectExpr("rank AS next", "weight AS outlier_score")
    # Fewer than 2 * ``min_size`` vertices first reach that size in any one merge, so no key is hot.
    first_merges = forest.ladders.df.selectExpr("id", "exits[0] AS node")
    vertex_merges = first_merges.join(
        with_join_hint(target_merges.df, merges.rows), "node"
    )
    scored = vertex_merges.join(with_join_hint(weights, merges.rows), "next", "left")
    scored = materialize(scored.select("id", "outlier_score"))

    counts = scored.df.dropna().groupBy("outlier_score").count()
    cumulative_counts = with_running_totals(
        counts, [counts.outlier_score.desc()], n_as_high="count"
    )
    rank_lookup = cumulative_counts.df.selectExpr(
        "outlier_score", "n_as_high - count + 1 AS score_rank"
    )
    ranked = lookup_join(
        scored.df, rank_lookup, "outlier_score", cumulative_counts.rows, "left"
    )
    isolated = isolated_vertices(graph, scored).selectExpr("id", "NULL", "NULL")
    return ranked.select("id", "outlier_score", "score_rank").union(isolated)


def _validate_min_size(min_size: int) -> None:
    if min_size < 2:
        raise ValueError("a cluster needs at least two vertices")
