"""Single-linkage clustering: flat cuts of the minimum spanning forest, and its merge tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.ladders import cluster_at
from spanwood.graph import Graph
from spanwood.operators.components import (
    label_ends,
    label_ids,
    isolated_vertices,
    label_by_min_id,
)
from spanwood.operators.edges import links, get_valid_edges
from spanwood.operators.forest import LINK_ORDER, SpanningForest, spanning_forest
from spanwood.plans.joins import hot_keys, with_join_hint
from spanwood.plans.ordering import SLICE_BITS, with_row_number
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize

CLUSTER_COLUMNS = ("id", "cluster_id", "cluster_size")


def threshold_clusters(graph: Graph, threshold: float) -> DataFrame:
    """Return each vertex's cluster (minimum id) and its size, using weights <= ``threshold``."""
    labels = label_ends(
        get_valid_edges(graph.edges).filter(F.col("weight") <= threshold)
    )
    members = materialize(label_ids(graph.vertex_ids(), labels))
    return label_by_min_id(members, "component").df.toDF(*CLUSTER_COLUMNS)


def forest_up_to(edges: DataFrame, thresholds: Sequence[float]) -> SpanningForest:
    """Build the minimum spanning forest of the edges with weight <= ``max(thresholds)``."""
    return spanning_forest(
        links(edges.filter(F.col("weight") <= max(thresholds))), LINK_ORDER
    )


def cut_ladders(
    ladders: DataFrame, forest: SpanningForest, thresholds: Sequence[float]
) -> DataFrame:
    """Explode each ladder (merge history) into one row per ``threshold``, with its ``cluster``.

    The cluster is null for singletons. A single contraction is reused for all thresholds.
    """
    aggs = [
        F.max(F.when(F.col("weight") <= threshold, F.col("rank")))
        for threshold in thresholds
    ]
    last_ranks = forest.ranked.df.agg(*aggs).first()
    cuts = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.lit(-1 if rank is None else rank).cast("bigint").alias("last_rank"),
        )
        for threshold, rank in zip(thresholds, last_ranks)
    ]
    exploded = ladders.select("*", F.inline(F.array(*cuts)))
    clustered = exploded.withColumn("cluster", cluster_at("last_rank"))
    return clustered.drop("last_rank", "exits", "fragments")


def fill_missing_thresholds(
    counts: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Add a zero-filled row for each ``threshold`` missing from ``counts``."""
    threshold_col = F.explode(F.lit([float(value) for value in thresholds])).alias(
        "threshold"
    )
    all_thresholds = counts.sparkSession.range(1, numPartitions=1).select(threshold_col)
    return all_thresholds.join(counts, "threshold", "left").fillna(0)


def threshold_sweep(graph: Graph, thresholds: Sequence[float]) -> DataFrame:
    """Compute ``n_clusters``, ``n_singletons`` and ``largest_size`` for each threshold."""
    build_forest = partial(forest_up_to, graph.edges, thresholds)
    forest, n_vertices = run_concurrently(
        graph.edges.sparkSession, build_forest, graph.vertex_ids().count
    )
    members = cut_ladders(forest.ladders.df, forest, thresholds)
    sizes = members.groupBy("threshold", "cluster").agg(
        F.count("cluster").alias("size")
    )
    stats = sizes.groupBy("threshold").agg(
        F.expr("count(cluster) AS n_shared"),
        F.expr("sum(size) AS n_sharing"),
        F.expr("max(size) AS largest"),
    )
    return fill_missing_thresholds(stats, thresholds).selectExpr(
        "threshold",
        f"{n_vertices} - n_sharing + n_shared AS n_clusters",
        f"{n_vertices} - n_sharing AS n_singletons",
        f"greatest(largest, {min(n_vertices, 1)}) AS largest_size",
    )


def split_into_clusters(graph: Graph, mean_size: int) -> DataFrame:
    """Cut the heaviest forest edges until there is one cluster per ``mean_size`` vertices.

    If the graph already has more components than that, each component is a cluster.
    """
    forest = spanning_forest(links(graph.edges), LINK_ORDER)
    ladders = forest.ladders
    isolated = materialize(isolated_vertices(graph, ladders))
    n_vertices = ladders.rows + isolated.rows
    n_clusters = (n_vertices + mean_size - 1) // mean_size
    ranks = with_row_number(
        materialize(forest.contraction.forest_ranks()).df, ["rank"], "position"
    )
    retained_ranks = ranks.df.filter(F.col("position") < n_vertices - n_clusters)
    last_rank = retained_ranks.selectExpr("coalesce(max(rank), -1)").first()[0]

    members = ladders.df.select("id", cluster_at(f"{last_rank}L").alias("cluster"))
    clustered = label_by_min_id(replace(ladders, df=members.dropna()), "cluster").df
    singletons = members.filter("cluster IS NULL").select("id").union(isolated.df)
    return clustered.union(singletons.selectExpr("id", "id", "1L")).toDF(
        *CLUSTER_COLUMNS
    )


def merge_tree(
    forest: SpanningForest, columns: Sequence[str] | None = None
) -> SizedTable:
    """Return one merge per forest edge, with its ``cluster_size`` and ``parent`` rank.

    Merges are not replayed sequentially. An edge belongs to the *chain* of the first enclosing
    fragment whose exit edge has a higher rank. A chain is one growing cluster: each merge is the
    parent of the previous one, and the fragment's exit is the parent of the last. An edge adds the
    vertices for which it is a new maximum exit rank, so sizes are running totals. The chain
    decomposition follows Sao, Prokopenko and Lebrun-Grandié, "PANDORA", 2024.

    Each merge also has its ``rank`` and the given ``columns``, which default to the edge columns.
    They may include ``chain`` and ``slice``, a part of a chain that fits in one window partition.
    """
    edge_columns = forest.ranked.df.drop("rank").columns
    columns = edge_columns if columns is None else columns
    if passthrough_cols := [name for name in columns if name in edge_columns]:
        ladders, edges = forest.ladders_and_edges()
        edge_attrs = with_join_hint(
            edges.df.select("rank", *passthrough_cols), edges.rows
        )
        increments = _cluster_size_increments(ladders.df).join(edge_attrs, "rank")
    else:
        increments = _cluster_size_increments(forest.ladders.df)
    merges = _accumulate_along_chains(materialize(increments).df)
    derived_cols = "cluster_size", "coalesce(successor, chain_exit) AS parent"
    return materialize(merges.selectExpr("rank", *columns, *derived_cols))


def _cluster_size_increments(ladders: DataFrame) -> DataFrame:
    """Return the ``count`` of added vertices, ``chain`` and ``chain_exit`` for each edge ``rank``.

    The added vertices are all in the edge's cluster, so any of their ladders identifies its chain.
    """
    is_running_max = "i -> exits[i] = array_max(slice(exits, 1, i + 1))"
    maxima = ladders.selectExpr(
        "*", f"filter(sequence(0, size(exits) - 1), {is_running_max}) heights"
    )
    exploded = maxima.selectExpr("*", "posexplode_outer(heights) AS (nth, height)")
    ranges = exploded.selectExpr(
        "*", "coalesce(get(heights, nth + 1), size(exits)) AS top"
    )
    return ranges.groupBy(F.expr("exits[height] AS rank")).agg(
        F.expr("max(fragments[top - 1]) AS chain"),
        F.expr("max(get(exits, top)) AS chain_exit"),
        F.expr("count(*) AS count"),
    )


def _accumulate_along_chains(merges: DataFrame) -> DataFrame:
    """Add the running total of ``count`` in each chain as ``cluster_size``, and the ``successor``.

    Each window partition holds a short chain or one rank slice of a long chain. A second window
    carries totals and successors across slice boundaries.
    """
    hot_chains = hot_keys(merges, [["chain"]], (1 << SLICE_BITS) // 4)
    flagged = merges.join(
        F.broadcast(hot_chains.df), F.expr("xxhash64(chain) = _hash"), "left"
    )
    sliced = flagged.withColumn(
        "slice", F.expr(f"nvl2(_hash, shiftright(rank, {SLICE_BITS}), 0)")
    )
    chain_window = Window.partitionBy("chain").orderBy("slice")
    boundaries = (
        sliced.filter("_hash IS NOT NULL")
        .groupBy("chain", "slice")
        .agg(
            (F.sum(F.sum("count")).over(chain_window) - F.sum("count")).alias("before"),
            F.lead(F.min("rank")).over(chain_window).alias("onward"),
        )
    )
    slices = materialize(boundaries)
    slice_window = Window.partitionBy("chain", "slice").orderBy("rank")
    return sliced.join(
        with_join_hint(slices.df, slices.rows), ["chain", "slice"], "left"
    ).select(
        "*",
        (F.sum("count").over(slice_window) + F.coalesce("before", F.lit(0))).alias(
            "cluster_size"
        ),
        F.coalesce(F.lead("rank").over(slice_window), "onward").alias("successor"),
    )


def dendrogram(forest: SpanningForest) -> DataFrame:
    """Return the merge tree with 1-based ``merge_no`` and ``parent_merge_no`` in edge order."""
    merges = with_row_number(merge_tree(forest).df, ["rank"], "merge_no", start=1)
    parents = merges.df.selectExpr("rank AS parent", "merge_no AS parent_merge_no")
    children = merges.df.join(with_join_hint(parents, merges.rows), "parent")
    roots = merges.df.filter("parent IS NULL")
    return children.unionByName(roots, allowMissingColumns=True).drop("rank", "parent")
