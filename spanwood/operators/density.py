"""Density-based clustering with noise (HDBSCAN) over the merge tree of a graph.

This is the method of Campello, Moulavi and Sander, "Density-based clustering based on hierarchical
density estimates", 2013, with links in place of pairwise distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators.clusters import merge_tree
from spanwood.operators.components import isolated_vertices, label_by_min_id
from spanwood.operators.variants import mutual_reachability_forest
from spanwood.plans.joins import materialize_if_large, lookup_join, lookup_endpoints
from spanwood.plans.ordering import flag_ranks, prefilter_with_bitmap
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize


def density_clusters(graph: Graph, neighbours: int, min_size: int) -> DataFrame:
    """Return each vertex's ``cluster_id`` (minimum id) and ``cluster_size``; null if ``is_noise``.

    As the distance threshold decreases, a *branch* of the merge tree loses vertices until it splits
    into two branches of at least ``min_size`` vertices or disappears. Its *stability* is the sum,
    over its vertices, of the density range (1 / distance) in which they belong to it. The clusters
    are the non-nested branches that maximize total stability. Distances are the ``reach`` of
    ``mutual_reachability_forest``; non-positive values are clamped to the smallest positive one.
    """
    if min_size < 2:
        raise ValueError("a cluster needs at least two vertices")
    forest = mutual_reachability_forest(graph.edges, neighbours)
    merges = _assign_branches(merge_tree(forest, ("reach", "chain", "slice")), min_size)
    selected = _select_clusters(_best_stabilities(_branches(merges, min_size)))

    first_merges = forest.ladders.df.selectExpr("id", "exits[0] AS rank")
    members = first_merges.join(merges.df.select("rank", "branch"), "rank")
    members = lookup_join(
        members, selected.df, "branch", selected.rows, "left", costly_rows=True
    )
    members = materialize(members.select("id", "choice"))
    clusters = label_by_min_id(
        SizedTable(members.df.dropna(), members.rows), "choice"
    ).df
    noise = (
        members.df.filter("choice IS NULL")
        .select("id")
        .union(isolated_vertices(graph, members))
    )
    return clusters.unionByName(noise, allowMissingColumns=True).selectExpr(
        "id",
        "component AS cluster_id",
        "size AS cluster_size",
        "component IS NULL AS is_noise",
    )


def _assign_branches(tree: SizedTable, min_size: int) -> SizedTable:
    """Label each merge with the ``branch`` it belongs to or falls out of.

    A branch id is the rank of its last merge. A window maps each merge to its ``stop``, the last
    merge of its branch within its chain slice, so only the stops need to be resolved with joins.
    """
    large_merges = tree.df.filter(f"cluster_size >= {min_size} AND parent IS NOT NULL")
    splits = (
        large_merges.groupBy(F.col("parent").alias("rank"))
        .count()
        .filter("count = 2")
        .drop("count")
    )
    by_parent = tree.df.withColumnsRenamed({"rank": "own"}).withColumn(
        "rank", F.col("parent")
    )
    flagged = flag_ranks(
        by_parent.fillna(-1, "rank"), SizedTable(splits, tree.rows), "split"
    )
    window = Window.partitionBy("chain", "slice").orderBy(F.desc("own"))
    next_split = F.min(F.when(F.col("split"), F.col("own"))).over(window)
    with_stop = flagged.withColumn(
        "stop", F.coalesce(next_split, F.first("own").over(window))
    )
    columns = "parent", "cluster_size", "reach"
    merges = materialize(
        with_stop.selectExpr("own AS rank", *columns, "stop", "split"),
        least_positive="min(if(reach > 0, reach, NULL))",
    )

    unresolved = merges.df.filter("rank = stop AND NOT split AND parent IS NOT NULL")
    parents = merges.df.selectExpr("rank AS parent", "stop AS next")
    parents = prefilter_with_bitmap(
        parents, SizedTable(unresolved.select("parent"), merges.rows)
    )
    pointers = materialize(
        unresolved.join(parents, "parent").selectExpr("rank AS node", "next")
    )
    branch_lookup = follow_pointers(pointers.df, pointers.rows).df.toDF(
        "stop", "branch"
    )
    labelled = lookup_join(
        merges.df, branch_lookup, "stop", pointers.rows, "left"
    ).selectExpr("rank", *columns, "coalesce(branch, stop) AS branch")
    return SizedTable(
        materialize_if_large(labelled, pointers.rows).df, merges.rows, merges.totals
    )


def _branches(merges: SizedTable, min_size: int) -> DataFrame:
    """Return one row per branch ``id``, with its ``stability`` and parent branch (``above``)."""
    min_reach = merges.totals["least_positive"] or 1.0
    large_merges = merges.df.filter(f"cluster_size >= {min_size}")
    large_merges = large_merges.withColumn(
        "density", 1 / F.greatest("reach", F.lit(min_reach))
    )
    parents = large_merges.selectExpr(
        "rank AS parent", "density AS born", "branch AS parent_branch"
    )
    with_parent = large_merges.join(parents, "parent").unionByName(
        large_merges.filter("parent IS NULL"), allowMissingColumns=True
    )
    return with_parent.groupBy(F.col("branch").alias("id")).agg(
        F.expr("sum(cluster_size * (density - coalesce(born, 0))) AS stability"),
        F.expr("max(if(rank = branch, parent_branch, NULL)) AS above"),
    )


def _best_stabilities(branches: DataFrame) -> SizedTable:
    """Add ``best``: the greater of a branch's stability and the sum of its children's ``best``.

    While a branch is unresolved, ``best`` represents ``max(best, base + best(x) + best(y))``.
    Resolved children are added to ``base``, and a branch's only unresolved child is spliced out if
    it also has just one. This is Miller and Reif's tree contraction (rake and compress), which
    takes a logarithmic number of steps on any tree.
    """
    branches = materialize(branches).df
    children = branches.dropna(subset="above").groupBy(F.col("above").alias("id"))
    children = children.agg(F.expr("min(id) AS x"), F.expr("max(id) AS y"))
    initial = branches.join(children, "id", "left").selectExpr(
        "*", "stability AS best", "0D AS base"
    )
    state = materialize(initial, n_open="count(x)")
    while state.totals["n_open"]:
        lookup = state.df.select("id", "best", "base", "x", "y")
        joined = lookup_endpoints(
            state.df.dropna(subset="x"), lookup, ("x", "y"), state.rows, "left"
        )
        updated = _aggregate_children(joined).unionByName(state.df.filter("x IS NULL"))
        previous = state
        state = materialize(updated, n_open="count(x)")
        previous.discard()
    return state


def _aggregate_children(branches: DataFrame) -> DataFrame:
    """Run one contraction step on unresolved branches with child columns ``x_*`` and ``y_*``."""
    aggregated = branches.selectExpr(
        "*",
        "y IS NULL AND x_x IS NOT NULL AND x_y IS NULL AS skips",
        "nvl2(x_x, x, NULL) AS open_x",
        "nvl2(y_x, y, NULL) AS open_y",
        "base + nvl2(x_x, 0, x_best) + nvl2(y_x, 0, coalesce(y_best, 0)) AS known",
    )
    return aggregated.selectExpr(
        "id",
        "stability",
        "above",
        "if(skips, x_x, coalesce(open_x, open_y)) AS x",
        "nvl2(open_x, open_y, NULL) AS y",
        "greatest(best, known + if(skips, x_best, 0)) AS best",
        "known + if(skips, x_base, 0) AS base",
    )


def _select_clusters(branches: SizedTable) -> SizedTable:
    """Map each ``branch`` inside a selected cluster to that cluster, as ``choice``.

    A cluster is the outermost branch whose stability is positive and at least the sum of its
    children's ``best``.
    """
    parent_pointers = branches.df.selectExpr(
        "id AS node",
        "coalesce(above, -1) AS next",
        "above",
        "stability > 0 AND stability >= best AS wins",
        "bigint(wins) AS n_winners",
    )
    clustered = follow_pointers(
        parent_pointers, branches.rows, ["n_winners"]
    ).df.filter("n_winners > 0")
    cluster_pointers = clustered.selectExpr(
        "node", "if(wins AND n_winners = 1, node, above) AS next"
    )
    resolved = follow_pointers(materialize(cluster_pointers).df, branches.rows).df
    return materialize(resolved.toDF("branch", "choice"))
