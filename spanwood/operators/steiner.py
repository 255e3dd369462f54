"""A 2-approximation for minimum-cost Steiner forests.

Based on Mehlhorn, "A faster approximation algorithm for the Steiner problem in graphs", 1988: each
vertex is assigned to its nearest terminal, links between the resulting Voronoi regions represent
paths between terminals, and a minimum spanning forest of those paths is expanded back into links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions import kernels
from spanwood.functions.edges import is_finite
from spanwood.operators.components import label_ends
from spanwood.operators.contraction import contract, count_fragments
from spanwood.operators.edges import argmin, canonicalize_edges
from spanwood.operators.forest import (
    FOREST_COLUMNS,
    to_contraction_input,
    spanning_forest,
)
from spanwood.plans.joins import (
    lookup_join,
    lookup_endpoints,
    semi_join,
    with_join_hint,
)
from spanwood.plans.limits import get_shuffle_partitions
from spanwood.plans.ordering import with_rank
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize

PATH_SCHEMA = "id bigint, distance double, previous bigint, via bigint"
# Target arc count per cell: a graph partition of a few connected regions, relaxed by one task.
ARCS_PER_CELL = 200_000
REGIONS_PER_CELL = 4
MAX_FRONTIERS = 8
PRUNING_BACKOFF = 8


def steiner_forest(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return edges connecting all mutually reachable terminal ``id``s; every leaf is a terminal.

    Only valid edges with finite, non-negative weights are considered.
    """
    valid_edges = canonicalize_edges(
        edges.filter(is_finite("weight") & (F.col("weight") >= 0))
    )
    links = materialize(valid_edges.select(*FOREST_COLUMNS))
    terminals = terminals.select("id").dropna().distinct()
    labeled_links, contracted_links = _contract_chains(links.df, terminals)
    selected_chains = materialize(
        _select_steiner_uids(contracted_links, terminals).toDF("chain")
    )
    return lookup_join(
        labeled_links, selected_chains.df, "chain", selected_chains.rows
    ).select(*FOREST_COLUMNS)


def find_nearest_terminals(links: DataFrame, terminals: DataFrame) -> SizedTable:
    """Compute multi-source shortest paths from the terminals over links ``(uid, lo, hi, weight)``.

    Returns each reachable vertex ``id`` with its ``distance``, its predecessor ``previous`` and its
    incoming link ``via``. Arcs are partitioned into cells once. In each iteration, every cell with
    a newly improved vertex relaxes its arcs for as many hops as it can, and only the *frontier* of
    improved vertices is written. The iteration count therefore depends on the number of regions a
    path crosses, not its number of links. Arcs that cannot shorten any path are pruned after the
    first iteration, then at exponentially increasing intervals.
    """
    arcs = _partition_arcs(links)
    members = _members(arcs)
    iteration = 0
    prune_at = 1
    initial_exprs = "id", "0D AS distance", "id AS previous", "bigint(NULL) AS via"
    frontiers = [materialize(terminals.selectExpr(*initial_exprs))]
    while (latest_frontier := frontiers[-1]).rows:
        if len(frontiers) > MAX_FRONTIERS:
            frontiers = [_merge_frontiers(frontiers[:-1]), latest_frontier]
        if iteration == prune_at:
            arcs = _prune_arcs(arcs, frontiers)
            members = _members(arcs)
            prune_at = prune_at * PRUNING_BACKOFF
        active_tails = lookup_join(
            members.filter("is_tail"),
            latest_frontier.df.select("id"),
            "id",
            latest_frontier.rows,
        )
        active_cells = materialize(active_tails.select("cell").distinct())
        cells = with_join_hint(active_cells.df, active_cells.rows)
        distances = _union_frontiers(frontiers).select("id", "distance")
        n_distances = sum(frontier.rows for frontier in frontiers)
        cell_distances = lookup_join(
            members.join(cells, "cell", "left_semi"), distances, "id", n_distances
        )
        cogrouped = (
            arcs.join(cells, "cell", "left_semi")
            .groupBy("cell")
            .cogroup(cell_distances.groupBy("cell"))
        )
        # Only strictly shorter paths are emitted, so zero weights cannot create a cycle.
        frontiers.append(
            _shortest(cogrouped.applyInArrow(kernels.relax_arcs, PATH_SCHEMA))
        )
        iteration += 1
    return _merge_frontiers(frontiers)


def _members(arcs: DataFrame) -> DataFrame:
    """Return the distinct endpoint ``id``s of each ``cell``, flagging arc tails as ``is_tail``."""
    endpoints = arcs.selectExpr(
        "cell", "stack(2, tail, true, head, false) AS (id, is_tail)"
    )
    return materialize(
        endpoints.groupBy("cell", "id").agg(F.max("is_tail").alias("is_tail"))
    ).df


def _prune_arcs(arcs: DataFrame, frontiers: list[SizedTable]) -> DataFrame:
    """Drop the arcs that can no longer reduce the distance to their head.

    The minimum distance in the latest frontier is a lower bound for all later paths.
    """
    min_distance = frontiers[-1].df.agg(F.min("distance")).first()[0]
    best_distances = (
        _union_frontiers(frontiers).groupBy("id").min("distance").toDF("head", "best")
    )
    arcs_with_best = lookup_join(
        arcs,
        best_distances,
        "head",
        sum(frontier.rows for frontier in frontiers),
        "left",
    )
    candidate_arcs = arcs_with_best.filter(
        F.col("best").isNull() | (F.col("weight") + min_distance < F.col("best"))
    )
    return materialize(candidate_arcs.select(*arcs.columns)).df


def _partition_arcs(links: DataFrame) -> DataFrame:
    """Expand each link into two arcs and assign each a ``cell`` by the region of its ``tail``.

    Regions are the fragments of a contraction that stops once few enough remain. A region with too
    many arcs, such as one around a hub, is salted across several cells.
    """
    ranked = with_rank(links, ("weight", F.xxhash64("uid"), "uid"))
    n_cells = max(
        get_shuffle_partitions(links.sparkSession), 2 * ranked.rows // ARCS_PER_CELL
    )
    regions = contract(
        to_contraction_input(ranked.df),
        until=lambda contraction: count_fragments(contraction.levels[-1])
        <= REGIONS_PER_CELL**2 * n_cells,
    )
    arcs = links.selectExpr(
        "stack(2, lo, hi, hi, lo) AS (tail, head)", "weight", "uid AS via"
    )
    region_arcs = lookup_join(
        arcs, regions.roots().toDF("tail", "region"), "tail", regions.n_vertices
    )
    region_arcs = materialize(region_arcs).df
    n_parts = F.ceil(F.count("*") * REGIONS_PER_CELL / ARCS_PER_CELL).alias("n_parts")
    skewed_regions = materialize(
        region_arcs.groupBy("region").agg(n_parts).filter("n_parts > 1")
    )
    cell_expr = (
        f"pmod(xxhash64(region, pmod(xxhash64(via), n_parts)), {n_cells}) AS cell"
    )
    arcs_with_part_counts = lookup_join(
        region_arcs, skewed_regions.df, "region", skewed_regions.rows, "left"
    )
    return arcs_with_part_counts.selectExpr(*arcs.columns, cell_expr)


def _shortest(paths: DataFrame) -> SizedTable:
    return materialize(argmin(paths, ["id"], ("distance", "previous", "via")))


def _union_frontiers(frontiers: list[SizedTable]) -> DataFrame:
    return reduce(DataFrame.union, (frontier.df for frontier in frontiers))


def _merge_frontiers(frontiers: list[SizedTable]) -> SizedTable:
    merged = _shortest(_union_frontiers(frontiers))
    for frontier in frontiers:
        frontier.discard()
    return merged


def _select_steiner_uids(links: DataFrame, terminals: DataFrame) -> DataFrame:
    paths = find_nearest_terminals(links, terminals)
    pointers = paths.df.selectExpr("id AS node", "previous AS next", "distance")
    regions = follow_pointers(pointers, paths.rows).df.toDF(
        "id", "terminal", "distance"
    )
    boundary_links = lookup_endpoints(
        links, materialize(regions).df, ("lo", "hi"), paths.rows
    )
    boundary_links = boundary_links.filter(
        "NOT lo_terminal <=> hi_terminal"
    ).selectExpr(
        "least(lo_terminal, hi_terminal) AS x",
        "greatest(lo_terminal, hi_terminal) AS y",
        "lo_distance + weight + hi_distance AS length",
        *links.columns,
    )
    shortest_per_pair = argmin(
        boundary_links, ("x", "y"), ("length", "uid", "lo", "hi")
    )
    forest_edges = spanning_forest(
        shortest_per_pair, ("length", "uid"), ("x", "y")
    ).stored_edges.df
    endpoints = forest_edges.selectExpr("explode(array(lo, hi)) AS id")
    return forest_edges.select("uid").union(_trace_paths_to_terminals(paths, endpoints))


def _trace_paths_to_terminals(
    paths: SizedTable, start_vertices: DataFrame
) -> DataFrame:
    """Return the ``uid`` of each link from a start vertex to its terminal, by pointer jumping."""
    non_terminals = paths.df.filter("via IS NOT NULL")
    jumps = SizedTable(non_terminals.selectExpr("id", "previous AS jump"), paths.rows)
    visited = materialize(start_vertices.distinct())
    while jumps.rows:
        jump_targets = semi_join(jumps.df, visited.df, visited.rows).selectExpr(
            "jump AS id"
        )
        reached = materialize(jump_targets.distinct())
        if not reached.rows:
            break
        visited = SizedTable(visited.df.union(reached.df), visited.rows + reached.rows)
        # The join drops vertices whose jump would pass their terminal, as nothing is left to visit.
        doubled_jumps = lookup_join(
            jumps.df, jumps.df.toDF("jump", "further"), "jump", jumps.rows
        )
        previous_jumps = jumps
        jumps = materialize(doubled_jumps.selectExpr("id", "further AS jump"))
        previous_jumps.discard()
    return semi_join(non_terminals, visited.df, visited.rows).selectExpr("via AS uid")


def _contract_chains(
    links: DataFrame, terminals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the links labeled by ``chain``, and one link per chain with that label as its ``uid``.

    A chain is a path through non-terminals of degree two. It is used whole or not at all, and would
    cost one iteration per link if not contracted. Chains that contract to self-loops are dropped.
    """
    by_endpoint = links.selectExpr("explode(array(lo, hi)) AS id", "uid").groupBy("id")
    incident_links = by_endpoint.agg(
        F.expr("count(*) AS n"), F.expr("min(uid) AS x"), F.expr("max(uid) AS y")
    )
    chain_vertices = materialize(
        incident_links.filter("n = 2").join(terminals, "id", "left_anti")
    )
    chains = label_ends(chain_vertices.df, ("x", "y")).df.toDF("x", "chain")
    chain_lookup = materialize(
        chain_vertices.df.join(chains, "x").select("id", "chain")
    )
    endpoint_chains = lookup_endpoints(
        links, chain_lookup.df, ("lo", "hi"), chain_lookup.rows, "left"
    )
    labeled_links = materialize(endpoint_chains).df.withColumn(
        "chain", F.coalesce("lo_chain", "hi_chain", "uid")
    )

    is_standalone = "lo_chain IS NULL AND hi_chain IS NULL"
    outer_endpoints = "nvl2(lo_chain, NULL, lo), nvl2(hi_chain, NULL, hi)"
    contracted_links = (
        labeled_links.filter(f"NOT ({is_standalone})")
        .groupBy(F.col("chain").alias("uid"))
        .agg(
            F.expr(f"min(least({outer_endpoints})) AS lo"),
            F.expr(f"max(greatest({outer_endpoints})) AS hi"),
            F.expr("sum(weight) AS weight"),
        )
    )
    contracted_links = materialize(contracted_links.filter("lo != hi")).df
    return labeled_links, labeled_links.filter(is_standalone).select(
        *FOREST_COLUMNS
    ).union(contracted_links)
