"""Batch queries on the forest paths between vertex pairs, without traversing each path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.ladders import max_rank_on_path
from spanwood.graph import Graph
from spanwood.operators.edges import links
from spanwood.operators.forest import LINK_ORDER, SpanningForest, spanning_forest
from spanwood.operators.tours import EulerTour
from spanwood.operators.trees import root_forest
from spanwood.plans.joins import (
    lookup_join,
    lookup_endpoints,
    semi_join,
    with_join_hint,
)
from spanwood.plans.ordering import with_rank
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.ranges import aggregate_covering, aggregate_ranges
from spanwood.plans.scratch import SizedTable, materialize


def with_bottleneck(
    pairs: DataFrame,
    forest: SpanningForest,
    ends: Sequence[str] = ("src", "dst"),
    **columns: str,
) -> DataFrame:
    """Add ``columns`` from the maximum-rank edge on the forest path between ``ends``.

    For example, ``limit="weight"`` adds that edge's weight as ``limit``. The added columns are null
    if the endpoints are null, equal or not connected.
    """
    hierarchy, edges = forest.ladders_and_edges()
    with_fragments = lookup_endpoints(
        pairs, hierarchy.df, ends, hierarchy.totals["rungs"], "left"
    )
    with_max_rank = with_fragments.select(
        *pairs.columns, max_rank_on_path(*ends).alias("_rank")
    )
    select_exprs = [f"{source} AS {name}" for name, source in columns.items()]
    edge_lookup = edges.df.selectExpr("rank AS _rank", *select_exprs)
    return lookup_join(
        with_max_rank, edge_lookup, "_rank", hierarchy.rows, "left", costly_rows=True
    ).drop("_rank")


def compute_pair_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Compute ``n_hops`` and ``path_weight`` in the minimum spanning forest per unique ``pair_id``.

    Both are zero from a vertex to itself, and null if there is no path.
    """
    forest = spanning_forest(links(graph.edges), LINK_ORDER)
    tour = EulerTour.of(root_forest(forest))
    self_pairs = pairs.filter("src = dst").selectExpr("pair_id", "src AS id")

    def compute_paths() -> DataFrame:
        spans = materialize(tour.spans(pairs, ("src", "dst"), ["pair_id"]))
        return tour.weighted(forest.stored_edges).paths(spans, ["pair_id"]).drop("top")

    def find_existing_ids() -> SizedTable:
        query_ids = materialize(self_pairs.select("id").distinct())
        vertices = tour.vertices.df.select("id").union(graph.loose_ids())
        return materialize(
            vertices.join(
                with_join_hint(query_ids.df, query_ids.rows), "id", "left_semi"
            ).distinct()
        )

    paths, existing_ids = run_concurrently(
        forest.spark, compute_paths, find_existing_ids
    )
    self_paths = lookup_join(
        self_pairs, existing_ids.df, "id", existing_ids.rows
    ).selectExpr("pair_id", "0L", "0D")
    return pairs.select("pair_id").join(paths.union(self_paths), "pair_id", "left")


def compute_link_detours(edges: DataFrame) -> DataFrame:
    """Return each non-forest link with ``n_hops`` and ``path_weight`` of its minimum forest path."""
    forest = spanning_forest(links(edges), LINK_ORDER)
    decomposition = heavy_path_decomposition(root_forest(forest))
    detours = _aggregate_path_totals(
        forest.other_edges, ("lo", "hi"), "rank", forest, decomposition
    )
    return forest.other_edges.join(detours, "rank").drop("rank")


def compute_edge_loads(forest: SpanningForest, pairs: DataFrame) -> DataFrame:
    """Return forest edges with ``n_routes``, the number of ``(src, dst)`` pairs routed over each."""
    tour = EulerTour.of(root_forest(forest))
    demands = materialize(pairs.groupBy("src", "dst").agg(F.count("*").alias("amount")))
    spans = with_rank(tour.spans(demands.df, ("src", "dst"), ["amount"]), name="route")
    # A path uses a subtree's parent edge if the subtree contains one of its endpoints but not
    # their lowest common ancestor (LCA).
    endpoint_deltas = spans.df.selectExpr(
        "explode(array(first, last)) AS step", "amount"
    )
    lca_deltas = tour.paths(spans, ["route", "amount"]).selectExpr("top", "-2 * amount")
    loads = tour.subtree_totals(endpoint_deltas.union(lca_deltas)).toDF(
        "rank", "n_routes"
    )
    edges_with_loads = forest.stored_edges.df.join(
        with_join_hint(loads, tour.vertices.rows), "rank", "left"
    )
    return edges_with_loads.fillna(0, "n_routes").drop("rank")


def _aggregate_path_totals(
    pairs: DataFrame,
    ends: Sequence[str],
    key: str,
    forest: SpanningForest,
    decomposition: SizedTable,
) -> DataFrame:
    """Compute ``n_hops`` and ``path_weight`` for each connected pair, by its unique ``key``.

    All but one of a path's ranges start at the head of a heavy path, and there is only one such
    range per vertex. Ranges are therefore deduplicated and summed once for all paths.
    """
    edge_points = edges_to_points(decomposition, forest).selectExpr(
        "*", "weight AS path_weight"
    )
    ranges = materialize(paths_to_ranges(pairs, decomposition, ends, key)).df
    range_cols = ["line", "first", "last"]
    distinct_ranges = materialize(ranges.select(range_cols).distinct())
    totals = aggregate_ranges(
        distinct_ranges.df, edge_points, range_cols, path_weight="sum"
    )
    sums = F.expr("sum(last - first + 1) AS n_hops"), F.expr(
        "sum(path_weight) AS path_weight"
    )
    return (
        lookup_join(ranges, totals, range_cols, distinct_ranges.rows)
        .groupBy(key)
        .agg(*sums)
    )


def heavy_path_decomposition(tree: SizedTable) -> SizedTable:
    """Decompose rooted trees into heavy paths, each following the child with the largest subtree.

    Return one row per vertex ``id``, with its ``parent``, its heavy path ``line`` (identified by
    the head vertex) and its ``position`` on it. The path from the root uses at most log2(vertices)
    heavy paths, listed in ``lines``; ``turns`` holds the position at which it leaves each one. The
    ``rungs`` total is the combined size of the ``lines`` arrays.
    """
    children = tree.df.filter("id != root").groupBy("parent")
    heavy_children = children.agg(F.expr("max(struct(subtree_size, id)).id AS id"))
    heavy_children = with_join_hint(
        heavy_children.selectExpr("id", "true AS heir"), tree.rows
    )
    pointers = tree.df.join(heavy_children, "id", "left").selectExpr(
        "id AS node",
        "if(heir, parent, id) AS next",
        "if(heir, 1L, 0L) AS position",
        "parent",
        "subtree_size",
    )
    resolved = follow_pointers(materialize(pointers).df, tree.rows, ["position"]).df
    positions = materialize(resolved.withColumnsRenamed({"node": "id", "next": "line"}))
    ancestors = _resolve_ancestor_paths(positions)
    decomposition = lookup_join(
        positions.df, ancestors.df, "line", ancestors.totals["rungs"], "left"
    ).selectExpr(
        *positions.df.columns,
        "array_append(coalesce(lines, array()), line) AS lines",
        "array_append(coalesce(turns, array()), position) AS turns",
    )
    return materialize(decomposition, rungs="coalesce(sum(size(lines)), 0)")


def _resolve_ancestor_paths(positions: SizedTable) -> SizedTable:
    """Return the path from the root to each non-root heavy path (``line``).

    Pointer doubling runs only on the few heavy paths that others branch from. The rest are resolved
    from those results in a single join.
    """
    heads = positions.df.filter("id = line AND parent IS NOT NULL").select(
        "line", "parent"
    )
    parents = positions.df.filter("subtree_size > 1").selectExpr(
        "id AS parent", "line AS unread", "position"
    )
    parent_links = materialize(
        lookup_join(heads, parents, "parent", positions.rows).drop("parent")
    )
    initial_paths = parent_links.df.selectExpr(
        "line", "unread", "array(unread) AS lines", "array(position) AS turns"
    )
    totals = {"rungs": "coalesce(sum(size(lines)), 0)", "n_open": "count(unread)"}

    def prepend_ancestors(paths: DataFrame, ancestors: SizedTable) -> SizedTable:
        prefixes = ancestors.df.selectExpr(
            "line AS unread", "struct(unread, lines, turns) AS earlier"
        )
        extended_paths = lookup_join(
            paths, prefixes, "unread", ancestors.totals["rungs"], "left"
        ).selectExpr(
            "line",
            "earlier.unread",
            "concat(coalesce(earlier.lines, array()), lines) AS lines",
            "concat(coalesce(earlier.turns, array()), turns) AS turns",
        )
        return materialize(extended_paths, **totals)

    non_leaf_paths = semi_join(
        initial_paths, initial_paths.selectExpr("unread AS line"), parent_links.rows
    )
    ancestors = materialize(non_leaf_paths, **totals)
    while ancestors.totals["n_open"]:
        previous, ancestors = ancestors, prepend_ancestors(ancestors.df, ancestors)
        previous.discard()
    return prepend_ancestors(initial_paths, ancestors)


def edges_to_points(decomposition: SizedTable, forest: SpanningForest) -> DataFrame:
    """Convert forest edges to points for ``plans.ranges``, each positioned at its child vertex."""
    child_positions = decomposition.df.filter("parent IS NOT NULL").selectExpr(
        "least(id, parent) AS lo",
        "greatest(id, parent) AS hi",
        "line",
        "position",
        "position + subtree_size AS span",
    )
    return forest.stored_edges.df.join(
        with_join_hint(child_positions, decomposition.rows), ["lo", "hi"]
    )


def paths_to_ranges(
    pairs: DataFrame, decomposition: SizedTable, ends: Sequence[str], keep: str
) -> DataFrame:
    """Split each pair's path into ranges over ``edges_to_points``, retaining column ``keep``."""
    src, dst = ends
    path_lookup = decomposition.df.select("id", "lines", "turns")
    with_paths = lookup_endpoints(
        pairs.select(keep, src, dst), path_lookup, ends, decomposition.totals["rungs"]
    )
    connected_pairs = with_paths.filter(
        f"{src}_lines[0] <=> {dst}_lines[0]"
    ).selectExpr("*", f"size(array_intersect({src}_lines, {dst}_lines)) AS shared")

    def slice_below_lca(name: str) -> str:
        return ", ".join(
            f"slice({end}_{name}, shared + 1, size({end}_{name}))" for end in ends
        )

    # Cover the last shared heavy path between the two exit positions, and later ones from the head.
    exit_positions = f"{src}_turns[shared - 1], {dst}_turns[shared - 1]"
    heavy_paths = f"concat(array({src}_lines[shared - 1]), {slice_below_lca('lines')})"
    range_ends = (
        f"concat(array(greatest({exit_positions})), {slice_below_lca('turns')})"
    )
    ranges = (
        f"arrays_zip({heavy_paths}, array(least({exit_positions}) + 1), {range_ends})"
    )
    return connected_pairs.selectExpr(
        keep, f"inline({ranges}) AS (line, first, last)"
    ).fillna(0, "first")
