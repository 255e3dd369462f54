"""The rounds of a contraction as results of their own: clusterings, coarser graphs, metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import EDGE_ORDER
from spanwood.graph import EDGE_COLUMNS, Graph
from spanwood.operators.components import (
    isolated_vertices,
    label_by_min_id,
    with_isolated_vertices,
)
from spanwood.operators.contraction import contract, merge_fragments, picked_ranks
from spanwood.operators.edges import argmin, links, get_valid_edges
from spanwood.operators.forest import LINK_ORDER, to_contraction_input, spanning_forest
from spanwood.plans.joins import (
    materialize_if_large,
    lookup_join,
    lookup_endpoints,
    with_join_hint,
)
from spanwood.plans.ordering import with_rank
from spanwood.plans.scratch import SizedTable, materialize

log = logging.getLogger(__name__)

METRICS_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "n_chosen": pa.int64(),
        "n_components": pa.int64(),
        "n_edges_left": pa.int64(),
        "seconds": pa.float64(),
    }
)


@dataclass(frozen=True)
class Coarsening:
    """A graph after one round, with fragments named by their least vertex id.

    ``graph`` has the first edge between each two fragments, whose ``n_edges`` counts all between
    them. ``fragments`` maps every vertex ``id`` to its ``fragment``; ``picked`` are the stored rows
    along which they merged.
    """

    graph: Graph
    fragments: DataFrame
    picked: DataFrame


def find_lightest_edge_roots(graph: Graph) -> DataFrame:
    """Per vertex, its ``nearest`` neighbour, and the ``root`` where following those ends.

    The root is the smaller of the two vertices that are each other's nearest.
    """
    merges = _run_merge_round(get_valid_edges(graph.edges))
    cores = merges.df.filter("exit = fragment AND id < nearest").selectExpr(
        "fragment", "id AS root"
    )
    rooted = lookup_join(merges.df, cores, "fragment", merges.rows).select(
        "id", "nearest", "root"
    )
    return rooted.union(isolated_vertices(graph, merges).selectExpr("id", "NULL", "id"))


def coarsen(graph: Graph) -> Coarsening:
    """Merge every vertex along its lightest edge, once."""
    usable = get_valid_edges(graph.edges.select(*EDGE_COLUMNS))
    merges = _run_merge_round(usable)
    named = with_isolated_vertices(graph, label_by_min_id(merges, "fragment"))
    fragments = materialize(named.toDF("id", "fragment"))

    relabelled = lookup_endpoints(usable, fragments.df, ("lo", "hi"), fragments.rows)
    pair = (
        "least(lo_fragment, hi_fragment) AS src",
        "greatest(lo_fragment, hi_fragment) AS dst",
    )
    crossing = relabelled.filter("lo_fragment != hi_fragment").selectExpr(
        *pair, *EDGE_ORDER
    )
    edges = argmin(
        crossing, ("src", "dst"), EDGE_ORDER, also=[F.count("*").alias("n_edges")]
    )
    edges = edges.select("src", "dst", "uid", "weight", "n_edges")

    uids = with_join_hint(picked_ranks(merges.df).toDF("uid"), merges.rows)
    picked = usable.join(uids, "uid", "left_semi").select(*EDGE_COLUMNS)
    vertices = fragments.df.filter("id = fragment").select("id")
    return Coarsening(Graph(vertices, edges), fragments.df, picked)


def build_fragment_hierarchy(graph: Graph) -> DataFrame:
    """Per vertex ``id`` and ``round_no``, the least id in its ``fragment`` after the round."""
    ladders = spanning_forest(links(graph.edges), LINK_ORDER).ladders
    height = ladders.totals["height"]
    rungs = ladders.df.selectExpr(
        "id", "size(fragments) AS top", "posexplode(fragments) AS (i, core)"
    )
    names = materialize_if_large(
        rungs.groupBy("core").agg(F.min("id").alias("fragment")), ladders.rows
    )
    named = lookup_join(rungs, names.df, "core", names.rows)
    # A component's last fragment, like a lone vertex, stays as it is while others go on merging.
    lasting = named.selectExpr(
        "id", "i + 1 AS since", f"if(i + 1 = top, {height}, i + 1) AS until", "fragment"
    )
    lone = isolated_vertices(graph, ladders).selectExpr("id", "1", f"{height}", "id")
    spans = lasting.union(lone).filter("since <= until")
    return spans.selectExpr(
        "id", "explode(sequence(since, until)) AS round_no", "fragment"
    )


def collect_round_metrics(graph: Graph) -> DataFrame:
    """One row per round: edges chosen, components and links between them left, and ``seconds``.

    The figures are taken while each round runs, so they cost no jobs of their own.
    """
    ranked = with_rank(links(graph.edges), LINK_ORDER)
    contraction = contract(to_contraction_input(ranked.df), thin=False)
    linked = contraction.levels[0]
    n_components = linked.rows + isolated_vertices(graph, linked).count()
    rows = []
    for round_no, figures in enumerate(contraction.rounds, start=1):
        n_components -= figures.n_chosen
        rows.append(
            {"round_no": round_no, "n_components": n_components, **figures._asdict()}
        )
        log.info("round %d took %.3f s", round_no, figures.seconds)
    return graph.edges.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, METRICS_SCHEMA)
    )


def _run_merge_round(usable: DataFrame) -> SizedTable:
    """The merges of one round, with edges named by their uid. A single round needs no ranks.

    Among a vertex's edges of equal weight, the order by ``(lo, hi)`` is that of their far ends.
    """
    ends = usable.selectExpr(
        "stack(2, lo, hi, hi, lo) AS (id, nearest)", "weight", "uid AS exit"
    )
    return merge_fragments(argmin(ends, ["id"], ("weight", "nearest", "exit")))
