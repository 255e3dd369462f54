"""Rooted trees: parents, depths, subtree sizes, tours and diameters.

These operators avoid level-by-level traversal, so their cost is independent of tree depth. Each
tree is flattened into an Euler tour, which traverses every edge once in each direction (Tarjan and
Vishkin, "An efficient parallel biconnectivity algorithm", 1985). Subtrees then become contiguous
ranges, and sums along paths from the root become prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions import kernels
from spanwood.operators.forest import SpanningForest
from spanwood.plans.joins import (
    materialize_if_large,
    hot_keys,
    lookup_join,
    with_join_hint,
)
from spanwood.plans.limits import (
    broadcast_rows,
    get_shuffle_partitions,
    get_max_task_rows,
)
from spanwood.plans.ordering import SLICE_BITS, with_rank
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize

# After this many contraction rounds, few edges cross fragments, but nearly all fragments are small.
REGION_ROUNDS = 2
# The tour takes two steps per subtree vertex, so the exit step need not be stored or shuffled.
EXIT_STEP_EXPR = "enter + 2 * subtree_size - 1"


def root_forest(forest: SpanningForest, neighbours_by_id: bool = False) -> SizedTable:
    """Root each tree of ``(lo, hi)`` edges at its minimum vertex id.

    Returns one row per vertex ``id`` with ``root``, ``parent``, ``tree_size``, ``subtree_size``,
    and the Euler tour steps that ``enter`` and ``leave`` its subtree. The tour visits a vertex's
    neighbours in edge order, or in id order if ``neighbours_by_id`` is set, which adds a sort.
    ``via`` is the rank of the parent edge in that order.
    """

    def get_ranked_edges() -> SizedTable:
        if neighbours_by_id:
            return with_rank(forest.edges.select("lo", "hi"), ("lo", "hi"))
        return forest.stored_edges

    early_contraction = replace(
        forest.contraction, levels=forest.contraction.levels[:REGION_ROUNDS]
    )
    edges, regions = run_concurrently(
        forest.spark, get_ranked_edges, lambda: materialize(early_contraction.roots())
    )
    trees, cells = run_concurrently(
        forest.spark,
        lambda: _trees(forest, regions),
        lambda: _partition_vertices(forest, regions),
    )
    downward_arcs = _get_downward_arcs(
        _build_tour_arcs(edges.df, trees, cells, _find_hubs(forest))
    )
    non_roots = lookup_join(
        downward_arcs, trees.df, "tour_end", trees.rows, costly_rows=True
    ).selectExpr(
        "id",
        "root",
        "parent",
        "via",
        "tree_size",
        "2 * tree_size - 1 - to_go AS enter",
        "(until_back + 1) DIV 2 AS subtree_size",
    )
    roots = trees.df.selectExpr(
        "root", "root", "NULL", "NULL", "tree_size", "0", "tree_size"
    )
    vertices = materialize(non_roots.union(roots))
    return replace(vertices, df=vertices.df.withColumn("leave", F.expr(EXIT_STEP_EXPR)))


def _trees(forest: SpanningForest, regions: SizedTable) -> SizedTable:
    """Return each tree's ``root``, ``tree_size`` and ``tour_end``, a negative sentinel arc id."""
    region_stats = regions.df.groupBy("root").agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS size")
    )
    labelled = _with_ancestor_fragment(
        forest, region_stats, forest.contraction.levels[REGION_ROUNDS:]
    )
    by_tree = labelled.groupBy(F.expr("-1 - wider AS tour_end"))
    return materialize(
        by_tree.agg(F.expr("min(id) AS root"), F.expr("sum(size) AS tree_size"))
    )


def _partition_vertices(forest: SpanningForest, regions: SizedTable) -> SizedTable:
    """Assign each vertex (``tail``) to a task-sized ``cell`` with most of its neighbours.

    Cells group fragments from a contraction round late enough that the arcs between them can be
    broadcast. An oversized fragment is hash-partitioned across all cells by its early fragments,
    or by vertex if those are also too large.
    """
    later_levels = forest.contraction.levels[REGION_ROUNDS:]
    large_levels = [
        level for level in later_levels if 4 * level.rows > broadcast_rows(forest.spark)
    ]
    vertices = _with_ancestor_fragment(forest, regions.df, large_levels)
    if large_levels:
        vertices = materialize_if_large(vertices, large_levels[0].rows).df
    keys = ["root", "wider"] if large_levels else ["root"]
    hot_fragments = F.broadcast(hot_keys(vertices, [[key] for key in keys]).df)
    vertices = vertices.withColumn("unit", F.col("id"))
    for key in keys:
        flagged = vertices.join(
            hot_fragments, F.expr(f"xxhash64({key}) = _hash"), "left"
        )
        vertices = flagged.withColumn("unit", F.expr(f"nvl2(_hash, unit, {key})")).drop(
            "_hash"
        )
    n_cells = max(
        get_shuffle_partitions(forest.spark),
        4 * regions.rows // _max_rows_per_cell(forest),
    )
    cell_expr = f"pmod(xxhash64(unit), {n_cells}) AS cell"
    return SizedTable(vertices.selectExpr("id AS tail", cell_expr), regions.rows)


def _with_ancestor_fragment(
    forest: SpanningForest, rows: DataFrame, levels: Sequence[SizedTable]
) -> DataFrame:
    """Add ``wider``, the fragment that contains fragment ``root`` after contracting ``levels``."""
    if not levels:
        return rows.withColumn("wider", F.col("root"))
    ancestors = (
        replace(forest.contraction, levels=tuple(levels)).roots().toDF("root", "wider")
    )
    joined = lookup_join(rows, ancestors, "root", levels[0].rows, "left")
    return joined.withColumn("wider", F.coalesce("wider", "root"))


def _find_hubs(forest: SpanningForest) -> DataFrame:
    """Return the vertices (``tail``) that may have too many arcs for a cell, with a join hint."""
    max_degree = min(_max_rows_per_cell(forest) // 10, 1 << SLICE_BITS)
    hubs = (
        forest.contraction.levels[0]
        .df.filter(f"degree > {max_degree}")
        .selectExpr("id AS tail")
    )
    return with_join_hint(hubs, 2 * forest.ranked.rows // max_degree)


def _max_rows_per_cell(forest: SpanningForest) -> int:
    return max(get_max_task_rows(forest.spark), 10)


def _build_tour_arcs(
    edges: DataFrame, trees: SizedTable, cells: SizedTable, hubs: DataFrame
) -> SizedTable:
    """Build the Euler tour arcs, each with its ``head`` and the ``next`` arc ``to_go`` steps ahead.

    An edge's two arcs are numbered ``2 * rank`` and ``2 * rank + 1``, so flipping the low bit gives
    the reverse arc. The tour leaves a vertex by the arc after the reverse arc, in cyclic order, and
    ends where it would wrap around at the root. Paths are compressed within each cell, so ``next``
    only references arcs flagged as ``entry``.
    """
    arcs = edges.selectExpr("stack(2, lo, 2 * rank, hi, 2 * rank + 1) AS (tail, arc)")
    roots = with_join_hint(trees.df.selectExpr("root AS tail", "tour_end"), trees.rows)
    pointer_exprs = (
        "arc ^ 1 AS node",
        "next",
        "1L AS to_go",
        "tail AS head",
        "true AS entry",
    )
    hub_pointers = _with_next_arc_sliced(
        arcs.join(hubs, "tail", "left_semi"), roots
    ).selectExpr(*pointer_exprs)

    cell_arcs = arcs.join(hubs, "tail", "left_anti").join(
        with_join_hint(cells.df, cells.rows), "tail"
    )
    partitioned = cell_arcs.join(roots, "tail", "left").repartition("cell")
    vertex_window = Window.partitionBy("cell", "tail").orderBy("arc")
    next_arc = F.coalesce(
        F.lead("arc").over(vertex_window),
        "tour_end",
        F.first("arc").over(vertex_window),
    )
    cell_pointers = partitioned.withColumn("next", next_arc).selectExpr(
        "cell", *pointer_exprs
    )
    hub_pointers = hub_pointers.selectExpr(
        "*", "bigint(NULL) AS parent", "bigint(NULL) AS until_back"
    )
    compressed = cell_pointers.groupBy("cell").applyInArrow(
        kernels.follow_tour, hub_pointers.schema
    )
    return materialize(compressed.union(hub_pointers), n_entries="count_if(entry)")


def _with_next_arc_sliced(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``next`` arc around each ``tail``, slicing hubs to bound window partition size."""
    slice_window = Window.partitionBy("tail", F.shiftright("arc", SLICE_BITS)).orderBy(
        "arc"
    )
    sliced = arcs.withColumns(
        {
            "next": F.lead("arc").over(slice_window),
            "first": F.first("arc").over(slice_window),
        }
    )
    vertex_window = Window.partitionBy("tail").orderBy("arc")
    next_arc = F.coalesce(
        F.lead("first").over(vertex_window),
        "tour_end",
        F.first("first").over(vertex_window),
    )
    slice_ends = (
        sliced.filter("next IS NULL")
        .join(roots, "tail", "left")
        .withColumn("next", next_arc)
    )
    return sliced.filter("next IS NOT NULL").unionByName(slice_ends.drop("tour_end"))


def _get_downward_arcs(arcs: SizedTable) -> DataFrame:
    """Return downward arcs with steps to the reverse arc (``until_back``) and end (``to_go``)."""
    n_entries = arcs.totals["n_entries"]
    entries = arcs.df.filter("entry").select("node", "next", "to_go")
    resolved_entries = follow_pointers(entries, n_entries, ["to_go"]).df.toDF(
        "next", "last", "rest"
    )

    def resolve_tour_distance(df: DataFrame) -> DataFrame:
        return lookup_join(df, resolved_entries, "next", n_entries, "left").selectExpr(
            "shiftright(node, 1) AS via",
            "coalesce(last, next) AS tour_end",
            "head AS id",
            "parent",
            "to_go + coalesce(rest, 0) AS to_go",
            "until_back",
        )

    # Of an edge's two arcs, the one further from the end of the tour is the downward arc.
    paired_arcs = (
        resolve_tour_distance(arcs.df.filter("parent IS NULL"))
        .groupBy("via")
        .agg(
            F.expr("min(tour_end) AS tour_end"),
            F.expr("max_by(id, to_go) AS id"),
            F.expr("min_by(id, to_go) AS parent"),
            F.expr("max(to_go) AS to_go"),
            F.expr("max(to_go) - min(to_go) AS until_back"),
        )
    )
    return resolve_tour_distance(arcs.df.filter("parent IS NOT NULL")).union(
        paired_arcs
    )


def sum_from_root(tree: DataFrame, **sum_exprs: str) -> DataFrame:
    """Add sums of integer SQL ``sum_exprs`` over each vertex and its ancestors, except the root."""
    value_exprs = (
        f"bigint(if(enter = 0, 0, {sql})) AS {name}" for name, sql in sum_exprs.items()
    )
    enter_events = tree.selectExpr("*", *value_exprs)
    # A leaf has no descendants to propagate its values to, so it needs no exit event.
    exit_events = enter_events.filter("subtree_size > 1").selectExpr(
        "root",
        "tree_size",
        f"{EXIT_STEP_EXPR} AS enter",
        *(f"-{name} AS {name}" for name in sum_exprs),
    )
    deltas = {name: F.expr(f"if(subtree_size = 1, 0, {name})") for name in sum_exprs}
    events = enter_events.unionByName(exit_events, allowMissingColumns=True)
    events = events.withColumn("_slice", F.shiftright("enter", SLICE_BITS))
    # Every slice has events, so the running total through one slice is the offset of the next.
    tour_window = Window.partitionBy("root").orderBy("_slice")
    long_tours = events.filter(f"2 * tree_size > {1 << SLICE_BITS}")
    offsets = long_tours.groupBy("root", F.expr("_slice + 1 AS _slice")).agg(
        *(F.sum(delta).alias(name) for name, delta in deltas.items())
    )
    offset_cols = (
        F.sum(name).over(tour_window).alias(f"_{name}") for name in sum_exprs
    )
    offsets = materialize(offsets.select("root", "_slice", *offset_cols))

    slice_window = Window.partitionBy("root", "_slice").orderBy("enter")
    preceding_sums = {
        name: F.sum(delta).over(slice_window) - delta for name, delta in deltas.items()
    }
    local_sums = events.withColumns(
        {name: F.col(name) + preceding_sums[name] for name in sum_exprs}
    )
    joined = local_sums.filter("subtree_size IS NOT NULL").join(
        with_join_hint(offsets.df, offsets.rows), ["root", "_slice"], "left"
    )
    total_exprs = (f"{name} + coalesce(_{name}, 0) AS {name}" for name in sum_exprs)
    return joined.selectExpr(*tree.columns, *total_exprs)


def with_depth(tree: SizedTable) -> DataFrame:
    """Add each vertex's ``depth``, the number of edges between it and its root."""
    return sum_from_root(tree.df, depth="1")


def preorder_tour(tree: SizedTable) -> DataFrame:
    """Return each vertex's preorder ``tour_pos`` and ``next_id``, visiting children in id order.

    The forest must have been rooted with ``neighbours_by_id``.
    """
    # The Euler tour also visits children in id order, but starts after the grandparent and wraps
    # around. A vertex's smaller siblings therefore span the cyclic range from the smallest to it.
    columns = "id", "root", "enter", "subtree_size", "tree_size"
    children = _with_sibling_stats(tree.df.filter("id != root")).selectExpr(
        *columns, "pmod((enter - least_enter) DIV 2, n_below) AS n_skipped"
    )
    roots = tree.df.filter("id = root").selectExpr(*columns, "0L")
    preorder = sum_from_root(
        materialize(children.union(roots)).df, tour_pos="n_skipped + 1"
    )
    preorder = materialize(preorder.select("id", "root", "tree_size", "tour_pos")).df

    # Copy the first vertex of each slice to the end of the previous slice, wrapping around.
    sliced = preorder.selectExpr(
        "id", "root", "tour_pos", f"shiftright(tour_pos, {SLICE_BITS}) slice"
    )
    slice_starts = preorder.filter(f"tour_pos % {1 << SLICE_BITS} = 0").selectExpr(
        "id", "root", "if(tour_pos = 0, tree_size, tour_pos) AS tour_pos"
    )
    padded = sliced.union(
        slice_starts.selectExpr("*", f"shiftright(tour_pos - 1, {SLICE_BITS})")
    )
    next_id = F.lead("id").over(Window.partitionBy("root", "slice").orderBy("tour_pos"))
    return (
        padded.withColumn("next_id", next_id)
        .filter("next_id IS NOT NULL")
        .drop("slice")
    )


def _with_sibling_stats(children: DataFrame) -> DataFrame:
    """Add the lowest-id sibling's ``least_enter`` and the parent's descendant count ``n_below``.

    Most parents use a window. The few hot parents are aggregated separately and broadcast.
    """
    aggregates = {
        "least_enter": F.min_by("enter", "id"),
        "n_below": F.sum("subtree_size"),
    }
    hot_parents = F.broadcast(hot_keys(children, [["parent"]]).df)
    non_skewed, skewed = (
        children.join(hot_parents, F.expr("xxhash64(parent) = _hash"), how)
        for how in ("left_anti", "left_semi")
    )
    sibling_window = Window.partitionBy("parent")
    non_skewed = non_skewed.withColumns(
        {name: agg.over(sibling_window) for name, agg in aggregates.items()}
    )
    hot_parent_stats = skewed.groupBy("parent").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return non_skewed.unionByName(skewed.join(F.broadcast(hot_parent_stats), "parent"))


def compute_diameters(tree: SizedTable) -> DataFrame:
    """Return ``n_leaves``, the ``diameter`` in edges and the lowest-id ``centre`` per ``root``.

    The deepest vertex is an endpoint of a longest path, and the centres are its ancestors at the
    midpoint of that path. Each step down from the root reduces the distance to the deepest vertex
    if it leads to one of its ancestors, and increases it otherwise.
    """
    depths = with_depth(tree)
    deepest_expr = F.expr("max(struct(depth, enter)) AS far")
    deepest = materialize_if_large(depths.groupBy("root").agg(deepest_expr), tree.rows)
    flagged = lookup_join(tree.df, deepest.df, "root", deepest.rows).selectExpr(
        "root",
        "tree_size",
        "enter",
        "subtree_size",
        "far.depth AS far_depth",
        f"if(far.enter BETWEEN enter AND {EXIT_STEP_EXPR}, id, NULL) AS ancestor",
    )
    distance_offsets = sum_from_root(
        materialize_if_large(flagged, deepest.rows).df, shift="nvl2(ancestor, -1, 1)"
    )
    # A root is a leaf if one subtree contains all other vertices.
    n_leaves = "int(subtree_size = 1) + int(subtree_size = tree_size - 1) AS n_leaves"
    distances = distance_offsets.selectExpr(
        "root", "ancestor", "far_depth + shift AS distance", n_leaves
    )
    distances = materialize(distances).df

    tree_stats = distances.groupBy("root").agg(
        F.expr("sum(n_leaves) AS n_leaves"), F.expr("max(distance) AS diameter")
    )
    ancestors = distances.filter("ancestor IS NOT NULL").drop("n_leaves")
    centres = lookup_join(ancestors, tree_stats, "root", deepest.rows).filter(
        "abs(2 * distance - diameter) <= 1"
    )
    return centres.groupBy(*tree_stats.columns).agg(F.min("ancestor").alias("centre"))
