"""Impact of a single link or vertex failure on a network and its minimum spanning forest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators.components import (
    label_ends,
    label_ids,
    isolated_vertices,
    label_by_min_id,
)
from spanwood.operators.edges import canonicalize_edges, links, get_valid_edges
from spanwood.operators.forest import (
    FOREST_COLUMNS,
    LINK_ORDER,
    SpanningForest,
    spanning_forest,
)
from spanwood.operators.paths import (
    edges_to_points,
    heavy_path_decomposition,
    paths_to_ranges,
    with_bottleneck,
)
from spanwood.operators.trees import EXIT_STEP_EXPR, root_forest
from spanwood.plans.joins import hot_keys, lookup_join, lookup_endpoints, with_join_hint
from spanwood.plans.ordering import prefilter_with_bitmap
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.ranges import aggregate_covering, aggregate_ranges
from spanwood.plans.scratch import SizedTable, materialize, ensure_materialized

# A subtree's parent edge is a bridge if no non-forest link leaves the subtree.
BRIDGE_CONDITION = "low >= enter AND high <= leave"
# Euler tour steps that differ only in their low 8 bits form a *block*, which fits in one array.
BLOCK_BITS = 8


def compute_non_forest_slack(edges: DataFrame) -> DataFrame:
    """For each non-forest link, return the forest edge it would displace if it became lighter."""
    forest = _build_link_forest(edges)
    non_forest_edges = forest.other_edges.select("lo", "hi", "weight")
    return with_bottleneck(
        non_forest_edges,
        forest,
        ("lo", "hi"),
        displaced_uid="uid",
        displaced_weight="weight",
    )


def find_replacement_edges(edges: DataFrame) -> DataFrame:
    """Return the link that would replace each forest edge if it failed, or null if there is none.

    The replacement is the lowest-ranked non-forest link whose forest path covers the edge.
    """
    forest = _build_link_forest(edges)
    heavy_paths = heavy_path_decomposition(root_forest(forest))
    path_ranges = paths_to_ranges(forest.other_edges, heavy_paths, ("lo", "hi"), "rank")
    min_ranks = aggregate_covering(
        edges_to_points(heavy_paths, forest), path_ranges, ["uid"], rank="min"
    )
    edge_lookup = forest.ranked.df.selectExpr(
        "rank", "uid AS replacement_uid", "weight AS replacement_weight"
    )
    replacements = lookup_join(
        min_ranks, edge_lookup, "rank", forest.ranked.rows, costly_rows=True
    ).drop("rank")
    return forest.stored_edges.df.select(*FOREST_COLUMNS).join(
        replacements, "uid", "left"
    )


def find_optimal_links(edges: DataFrame) -> DataFrame:
    """Return the links that belong to at least one minimum spanning forest.

    ``chosen`` flags the forest selected by ``(weight, lo, hi)`` order, and ``required`` flags the
    links in every minimum spanning forest. A non-forest link can replace any edge of equal weight
    on its forest path.
    """
    forest = spanning_forest(links(edges), LINK_ORDER)
    non_forest_edges = forest.other_edges.select(*LINK_ORDER)

    def find_tied_links() -> DataFrame:
        bottlenecks = with_bottleneck(
            non_forest_edges, forest, ("lo", "hi"), bottleneck="weight"
        )
        return materialize(bottlenecks.filter("weight = bottleneck")).df

    tied_links, heavy_paths = run_concurrently(
        forest.spark,
        find_tied_links,
        lambda: heavy_path_decomposition(root_forest(forest)),
    )
    path_ranges = paths_to_ranges(tied_links, heavy_paths, ("lo", "hi"), "bottleneck")
    min_bottlenecks = aggregate_covering(
        edges_to_points(heavy_paths, forest), path_ranges, ["rank"], bottleneck="min"
    )
    forest_edges = forest.stored_edges.df.join(
        with_join_hint(min_bottlenecks, heavy_paths.rows), "rank", "left"
    ).selectExpr(
        "lo", "hi", "weight", "true AS chosen", "NOT weight <=> bottleneck AS required"
    )
    return forest_edges.union(
        tied_links.selectExpr("lo", "hi", "weight", "false", "false")
    )


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return the bridges (links on no cycle) with vertex counts for the ``lo`` and ``hi`` sides."""
    forest = _build_arbitrary_forest(edges)
    tree = root_forest(forest)
    tree_edges = tree.df.selectExpr(
        "id < parent AS lo_below",
        "via AS id",
        "root",
        "tree_size",
        "enter",
        "subtree_size",
    )
    subtrees = _compute_subtree_low_high(
        SizedTable(tree_edges, tree.rows), _get_non_tree_edges(forest, tree)
    )
    side_counts = subtrees.filter(BRIDGE_CONDITION).selectExpr(
        "id AS rank",
        "if(lo_below, subtree_size, tree_size - subtree_size) AS n_lo_side",
        "tree_size - n_lo_side AS n_hi_side",
    )
    bridges = materialize(side_counts)
    candidate_edges = prefilter_with_bitmap(
        forest.stored_edges.df, SizedTable(bridges.df.select("rank"), bridges.rows)
    )
    return candidate_edges.join(with_join_hint(bridges.df, bridges.rows), "rank").drop(
        "rank"
    )


def find_two_edge_connected_components(graph: Graph) -> DataFrame:
    """Label each vertex with the minimum id and size of its 2-edge-connected component (*zone*)."""
    forest = _build_arbitrary_forest(graph.edges)
    tree = root_forest(forest)
    # A component is connected within the tree, so its parent pointers all lead to the same vertex.
    parent_pointers = _compute_subtree_low_high(
        tree, _get_non_tree_edges(forest, tree)
    ).selectExpr("id AS node", f"if({BRIDGE_CONDITION}, id, parent) AS next")
    pointers = materialize(
        parent_pointers.union(tree.df.filter("id = root").select("id", "id"))
    )
    component_roots = ensure_materialized(follow_pointers(pointers.df, pointers.rows))
    components = label_by_min_id(
        replace(component_roots, df=component_roots.df.toDF("id", "top")), "top"
    ).df
    isolated = isolated_vertices(graph, tree).selectExpr("id", "id", "1L")
    return components.union(isolated).toDF("id", "zone_id", "zone_size")


def find_cut_vertices(edges: DataFrame) -> DataFrame:
    """Return the vertices whose removal splits their component into ``n_pieces`` (two or more).

    There is one piece per biconnected component containing the vertex. These are the connected
    components of an auxiliary graph whose nodes are the edges of any spanning forest, identified by
    child vertex. Two edges are connected if they share a cycle (Tarjan and Vishkin, 1985).
    """
    forest = _build_arbitrary_forest(edges)
    tree = root_forest(forest)
    non_tree_edges = materialize(_get_non_tree_edges(forest, tree)).df
    cross_edges = non_tree_edges.filter(
        "lo_leave < hi_enter OR hi_leave < lo_enter"
    ).select("lo", "hi")
    internal_vertices = tree.df.filter("subtree_size > 1")
    parents = internal_vertices.selectExpr(
        "id AS parent", "enter AS parent_enter", "leave AS parent_leave"
    )
    subtree_bounds = _compute_subtree_low_high(tree, non_tree_edges).select(
        "id", "parent", "low", "high"
    )
    subtrees = lookup_join(
        subtree_bounds, parents, "parent", tree.rows, costly_rows=True
    )
    parent_edges = subtrees.filter("low < parent_enter OR high > parent_leave").select(
        "id", "parent"
    )

    tree_edges = label_ids(
        tree.df.filter("id != root"), label_ends(cross_edges.union(parent_edges))
    )
    memberships = tree_edges.selectExpr(
        "explode(array(id, parent)) AS id", "component AS block"
    )
    component_counts = memberships.groupBy("id").agg(
        F.count_distinct("block").alias("n_pieces")
    )
    return component_counts.filter("n_pieces >= 2")


def _build_link_forest(edges: DataFrame) -> SpanningForest:
    """Build the minimum spanning forest on deduplicated edges, so every row is a distinct link."""
    return spanning_forest(
        canonicalize_edges(edges).select(*FOREST_COLUMNS), LINK_ORDER
    )


def _build_arbitrary_forest(edges: DataFrame) -> SpanningForest:
    """Build an arbitrary spanning forest of the links without sorting.

    Links incident to hubs come last. Otherwise the first contraction rounds would build one giant
    fragment around a hub, whose Euler tour could not be traversed within cells.
    """
    hubs = hot_keys(get_valid_edges(edges), [["lo"], ["hi"]])
    links_df = links(edges)
    if hubs.rows:
        for endpoint in ("lo", "hi"):
            hub_hashes = F.broadcast(hubs.df.selectExpr(f"_hash AS {endpoint}_hub"))
            links_df = links_df.join(
                hub_hashes, F.expr(f"xxhash64({endpoint}) = {endpoint}_hub"), "left"
            )
        is_hub_link = F.coalesce("lo_hub", "hi_hub").isNotNull()
        links_df = (
            links_df.filter(~is_hub_link)
            .union(links_df.filter(is_hub_link))
            .drop("lo_hub", "hi_hub")
        )
    return spanning_forest(links_df, order=())


def _get_non_tree_edges(forest: SpanningForest, tree: SizedTable) -> DataFrame:
    """Return the non-forest links with the root and Euler tour interval of each endpoint."""
    tour_positions = tree.df.select("id", "root", "enter", "leave")
    degrees = forest.contraction.levels[0].df.select("id", "degree")
    non_tree_edges = forest.other_edges.select("lo", "hi")
    return lookup_endpoints(
        non_tree_edges, tour_positions, ("lo", "hi"), tree.rows, degrees=degrees
    )


def _compute_subtree_low_high(tree: SizedTable, non_tree_edges: DataFrame) -> DataFrame:
    """Compute the ``low`` and ``high`` tour steps that each non-root subtree contains or links to.

    Most subtrees lie within one block of the tour. The rest combine the partial aggregates from
    their first and last blocks with a range aggregate over the full blocks in between.
    """
    steps_expr = "stack(2, lo_enter, hi_enter, hi_enter, lo_enter) AS (enter, reached)"
    by_endpoint = non_tree_edges.selectExpr("hi_root AS root", steps_expr).groupBy(
        "root", "enter"
    )
    neighbor_bounds = by_endpoint.agg(
        F.min("reached").alias("low"), F.max("reached").alias("high")
    )
    non_roots = tree.df.filter("enter > 0").drop("via", "leave")
    non_roots = non_roots.join(
        with_join_hint(neighbor_bounds, tree.rows), ["root", "enter"], "left"
    )
    partial_bounds = materialize(_compute_block_low_high(non_roots)).df.withColumn(
        "leave", F.expr(EXIT_STEP_EXPR)
    )

    first_block, last_block = (
        f"shiftright({step}, {BLOCK_BITS})" for step in ("enter", "leave")
    )
    blocks = partial_bounds.filter("block_low IS NOT NULL").selectExpr(
        "root AS line",
        f"{first_block} AS position",
        f"shiftright(2 * tree_size, {BLOCK_BITS}) AS span",
        "block_low AS low",
        "block_high AS high",
    )
    vertices = partial_bounds.drop("block_low", "block_high")
    multi_block = vertices.filter(f"{first_block} != {last_block}")
    interior_ranges = multi_block.filter("entering").selectExpr(
        "id", "root AS line", f"{first_block} + 1 AS first", f"{last_block} - 1 AS last"
    )
    interior_bounds = aggregate_ranges(
        interior_ranges, blocks.filter("span > 1"), ["id"], low="min", high="max"
    )
    max_exprs = (
        F.max(name).alias(name)
        for name in (*non_roots.drop("id", "low").columns, "leave")
    )
    all_bounds = multi_block.unionByName(interior_bounds, allowMissingColumns=True)
    merged_bounds = all_bounds.groupBy("id").agg(F.min("low").alias("low"), *max_exprs)
    return (
        vertices.filter(f"{first_block} = {last_block}")
        .drop("entering")
        .unionByName(merged_bounds)
    )


def _compute_block_low_high(vertices: DataFrame) -> DataFrame:
    """Aggregate ``low`` and ``high`` over the part of each subtree in its entry and exit blocks.

    ``entering`` flags the row for the entry block. A block's vertices are collected in entry order,
    so each part is an array slice. The first vertex also gets the bounds of the whole block as
    ``block_low`` and ``block_high``.
    """
    crosses_blocks = f"shiftright(enter ^ ({EXIT_STEP_EXPR}), {BLOCK_BITS}) != 0"
    steps_expr = f"explode(if({crosses_blocks}, array(enter, {EXIT_STEP_EXPR}), array(enter))) AS step"
    is_entry = F.expr("step = enter")
    events = vertices.selectExpr("*", steps_expr).withColumn("entering", is_entry)
    running_window = Window.partitionBy(
        "root", F.shiftright("step", BLOCK_BITS)
    ).orderBy("step")
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_arrays = events.select(
        "*",
        F.count_if("entering").over(running_window).cast("int").alias("nth"),
        F.collect_list(F.when(is_entry, F.least("low", "enter")))
        .over(block_window)
        .alias("lows"),
        F.collect_list(F.when(is_entry, F.greatest("high", "enter")))
        .over(block_window)
        .alias("highs"),
    )
    slice_args = f"if(entering, nth, 1), if(entering, int(least(subtree_size, {1 << BLOCK_BITS})), nth)"
    return block_arrays.selectExpr(
        *vertices.drop("low", "high").columns,
        "entering",
        f"array_min(slice(lows, {slice_args})) AS low",
        f"array_max(slice(highs, {slice_args})) AS high",
        "if(entering AND nth = 1, array_min(lows), NULL) AS block_low",
        "if(entering AND nth = 1, array_max(highs), NULL) AS block_high",
    )
