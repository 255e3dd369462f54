"""Connected components, each labelled by its minimum vertex id.

In a *hooking* round, every vertex points to the minimum id among itself and its neighbours. The
pointers form trees, each rooted at its minimum id, the *leader*. The leaders are the vertices of
the next round. Any two rounds at least halve the number of vertices that still have edges, so the
number of rounds is logarithmic in the component size, regardless of topology.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators.edges import (
    get_valid_edges,
    lookup_edges_by_uid,
    exclude_edges_by_uid,
)
from spanwood.plans.joins import (
    materialize_if_large,
    lookup_join,
    lookup_endpoints,
    with_join_hint,
)
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize, ensure_materialized


@dataclass(frozen=True)
class Hooking:
    """Result of one round: each vertex ``id``'s ``leader``, and the edges left between leaders."""

    leaders: SizedTable
    remainder: SizedTable

    @property
    def n_leaders(self) -> int:
        """Number of leaders, including those with no remaining edges."""
        return self.leaders.totals["n_ends"]


def iter_hooking_rounds(
    edges: DataFrame, ends: Sequence[str] = ("lo", "hi")
) -> Iterator[Hooking]:
    """Yield hooking rounds until no edges remain. Each round discards the previous remainder."""
    current = _hook(_distinct_pairs(edges, ends))
    yield current
    while current.remainder.rows:
        current = _hook(current.remainder)
        yield current


def label_ends(edges: DataFrame, ends: Sequence[str] = ("lo", "hi")) -> SizedTable:
    """Label each ``id`` in the bigint columns ``ends`` with its ``component`` (minimum vertex id).

    Edges are treated as undirected and unweighted. Self-loops and null endpoints are ignored.
    """
    levels = [hooking.leaders for hooking in iter_hooking_rounds(edges, ends)]
    labels = levels[-1].df.toDF("id", "component")
    for level, next_level in reversed(list(pairwise(levels))):
        lookup = labels.toDF("leader", "component")
        joined = lookup_join(level.df, lookup, "leader", next_level.rows, "left")
        labels = joined.selectExpr("id", "coalesce(component, leader) AS component")
    return materialize(labels)


def label_ids(ids: DataFrame, labels: SizedTable) -> DataFrame:
    """Add the ``component`` of each distinct ``id``, defaulting to the id itself if unlabelled."""
    joined = ids.join(with_join_hint(labels.df, labels.rows), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex ``id`` and its ``component``, the minimum id reachable via valid edges."""
    return with_isolated_vertices(graph, label_ends(get_valid_edges(graph.edges)))


def label_by_min_id(members: SizedTable, key: str) -> SizedTable:
    """Replace ``key`` with its group's minimum ``id``, as ``component``, and the group ``size``."""
    keyed = members.df.selectExpr("id", f"{key} AS _key")
    aggs = F.expr("min(id) AS component"), F.expr("count(*) AS size")
    labels = materialize_if_large(keyed.groupBy("_key").agg(*aggs), members.rows)
    labelled = lookup_join(keyed, labels.df, "_key", labels.rows)
    return replace(members, df=labelled.select("id", "component", "size"))


def isolated_vertices(graph: Graph, endpoints: SizedTable) -> DataFrame:
    """Return the vertices not in ``endpoints``, which lists every valid edge endpoint as ``id``."""
    ids = with_join_hint(endpoints.df.select("id"), endpoints.rows)
    return graph.loose_ids().distinct().join(ids, "id", "left_anti")


def with_isolated_vertices(graph: Graph, labels: SizedTable) -> DataFrame:
    """Return ``(id, component)`` from ``labels``, plus each isolated vertex as a singleton."""
    isolated = isolated_vertices(graph, labels).select("id", "id")
    return labels.df.select("id", "component").union(isolated)


def connectivity_before_and_after_removal(
    graph: Graph, removed: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``connected_before`` and ``connected_after`` flags to each ``(src, dst)`` pair.

    Both are null unless both endpoints are in the graph. Components of the full graph are computed
    once, without the removed uids; restoring those edges only merges whole components, which is a
    much smaller problem.
    """
    remaining = label_ends(get_valid_edges(exclude_edges_by_uid(graph.edges, removed)))
    after = materialize(label_ids(graph.vertex_ids(), remaining).toDF("id", "after"))

    restored = _distinct_pairs(
        get_valid_edges(lookup_edges_by_uid(graph.edges, removed.select("uid")))
    )
    component_edges = lookup_endpoints(restored.df, after.df, ("lo", "hi"), after.rows)
    merged = label_ends(component_edges, ("lo_after", "hi_after"))
    labels = lookup_join(
        after.df, merged.df.toDF("after", "component"), "after", merged.rows, "left"
    )
    labels = labels.selectExpr("id", "coalesce(component, after) AS before", "after")

    return lookup_endpoints(
        pairs, labels, ("src", "dst"), after.rows, "left"
    ).selectExpr(
        *pairs.columns,
        "src_before = dst_before AS connected_before",
        "src_after = dst_after AS connected_after",
    )


def _distinct_pairs(edges: DataFrame, ends: Sequence[str] = ("lo", "hi")) -> SizedTable:
    non_loops = edges.filter(F.col(ends[0]) != F.col(ends[1]))
    pairs = non_loops.select(F.least(*ends).alias("lo"), F.greatest(*ends).alias("hi"))
    return materialize(pairs.distinct())


def _hook(pairs: SizedTable) -> Hooking:
    endpoints = pairs.df.selectExpr("explode(array(lo, hi)) AS node", "lo")
    pointers = materialize(endpoints.groupBy("node").agg(F.min("lo").alias("next")))
    resolved = ensure_materialized(follow_pointers(pointers.df, pointers.rows))
    leaders = replace(resolved, df=resolved.df.toDF("id", "leader"))
    relabelled = lookup_endpoints(pairs.df, leaders.df, ("lo", "hi"), leaders.rows)
    remainder = _distinct_pairs(relabelled, ("lo_leader", "hi_leader"))
    pointers.discard()
    pairs.discard()
    return Hooking(leaders, remainder)
