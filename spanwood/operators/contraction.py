"""Boruvka graph contraction, the basis of all spanning forest and clustering operators.

Edges are rows ``(a, b, rank)``: two distinct endpoints and a unique non-negative 64-bit rank that
encodes the total edge order. Every vertex starts as its own *fragment*. In each *round*, every
fragment picks its lowest-ranked outgoing edge, its *exit*, and all picked edges are contracted at
once. Every new fragment contains exactly one edge picked from both sides, its *core*, whose rank
becomes the fragment id. Vertex ids may therefore have any orderable type, while all later rounds
work on three longs per edge.

Each round at least halves the number of fragments that still have edges. Every round runs the same
few Spark queries, however small the remaining graph is.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanwood.functions import kernels
from spanwood.plans.joins import (
    materialize_if_large,
    is_broadcastable,
    lookup_join,
    lookup_endpoints,
)
from spanwood.plans.limits import get_max_task_rows
from spanwood.plans.ordering import try_flag_with_bitmap
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize, ensure_materialized

log = logging.getLogger(__name__)

EDGE_SCHEMA = "a bigint, b bigint, rank bigint"


class RoundStats(NamedTuple):
    """Metrics for one round: edges picked, fragment pairs still adjacent, and elapsed time."""

    n_chosen: int
    n_edges_left: int
    seconds: float


def count_fragments(merges: SizedTable) -> int:
    """Return the number of fragments formed in a round."""
    return merges.totals["n_ends"] // 2


def count_picked_edges(merges: SizedTable) -> int:
    """Return the number of distinct edges picked in a round."""
    return merges.rows - count_fragments(merges)


def merge_fragments(
    min_edges: DataFrame, checkpoint_dir: str | None = None, is_leaf: str = "false"
) -> SizedTable:
    """Add the new ``fragment`` of each ``id``, given its picked edge ``exit`` to ``nearest``.

    Edge ids may be any unique longs, provided all edges were picked under the same total order.
    Other columns pass through. The optional SQL condition ``is_leaf`` marks ids with no other edge.
    """
    stored = materialize(min_edges.withColumnRenamed("exit", "node"))
    sources = targets = stored.df
    # About half of the rows are core edges, whose id is the fragment id, so they need no shuffle.
    flagged = _mark_picked(
        stored.df, SizedTable(stored.df.select("node"), stored.rows), only_once=True
    )
    if flagged is not None:
        sources = flagged.filter("_picked").drop("_picked")
        targets = targets.filter(~F.expr(is_leaf))

    # Each picked edge points to the edge picked by its other endpoint; only cores self-reference.
    next_edges = targets.selectExpr("id AS nearest", "node AS next")
    pointers = materialize_if_large(
        lookup_join(sources, next_edges, "nearest", stored.rows), stored.rows
    )
    resolved = follow_pointers(pointers.df, pointers.rows)
    renames = {"node": "exit", "next": "fragment"}
    if flagged is None:
        merges = ensure_materialized(
            replace(resolved, df=resolved.df.withColumnsRenamed(renames)),
            checkpoint_dir,
        )
    else:
        core_edges = (
            flagged.filter("NOT _picked")
            .drop("_picked")
            .withColumn("next", F.col("node"))
        )
        combined = resolved.df.unionByName(core_edges).withColumnsRenamed(renames)
        merges = materialize(
            combined, checkpoint_dir, n_ends="count_if(exit = fragment)"
        )
    stored.discard()
    pointers.discard()
    return merges


def _mark_picked(
    df: DataFrame, picked: SizedTable, only_once: bool = False
) -> DataFrame | None:
    """Add a ``_picked`` flag for each row's edge, or return None if it would not save a shuffle."""
    if is_broadcastable(df, picked.rows):
        return None
    return try_flag_with_bitmap(df, picked, "_picked", pairs_cancel=only_once)


@dataclass(frozen=True)
class Contraction:
    """Contraction state: the merges and metrics of completed rounds, and the remaining edges."""

    levels: tuple[SizedTable, ...]
    rounds: tuple[RoundStats, ...]
    remainder: SizedTable

    @classmethod
    def begin(
        cls, edges: DataFrame, checkpoint_dir: str | None = None, thin: bool = True
    ) -> Contraction:
        """Run one round. Tables written to ``checkpoint_dir``, if set, outlive the application."""
        start_time = time.perf_counter()
        by_vertex = edges.selectExpr(
            "stack(2, a, b, b, a) AS (id, nearest)", "rank"
        ).groupBy("id")
        aggs = (
            F.min("rank").alias("exit"),
            _nearest_endpoint(edges),
            F.count("*").alias("degree"),
        )
        merges = merge_fragments(
            by_vertex.agg(*aggs), checkpoint_dir, is_leaf="degree = 1"
        )

        # Picked edges are internal to the new fragments, and leaves have no other edges.
        vertices = merges.df
        flagged = _mark_picked(edges, SizedTable(picked_ranks(merges.df), merges.rows))
        if flagged is not None:
            edges, vertices = flagged.filter("NOT _picked"), vertices.filter(
                "degree > 1"
            )
        labels, degrees = (
            vertices.select("id", column) for column in ("fragment", "degree")
        )
        relabelled = lookup_endpoints(
            edges, labels, ("a", "b"), merges.rows, degrees=degrees
        )
        crossing = relabelled.filter("NOT a_fragment <=> b_fragment").selectExpr(
            "least(a_fragment, b_fragment) AS a",
            "greatest(a_fragment, b_fragment) AS b",
            "rank",
        )
        lightest = materialize(
            crossing.groupBy("a", "b").agg(F.expr("min(rank) AS rank")), checkpoint_dir
        )
        remainder = (
            _sparsify(lightest, count_fragments(merges), checkpoint_dir)
            if thin
            else lightest
        )

        stats = RoundStats(
            count_picked_edges(merges), lightest.rows, time.perf_counter() - start_time
        )
        log.info("contracted along %d edges, leaving %d, in %.3f s", *stats)
        return cls((merges,), (stats,) if merges.rows else (), remainder)

    def advance(
        self, checkpoint_dir: str | None = None, thin: bool = True
    ) -> Contraction:
        """Run one more round and return the new contraction state."""
        step = Contraction.begin(self.remainder.df, checkpoint_dir, thin)
        return Contraction(
            self.levels + step.levels, self.rounds + step.rounds, step.remainder
        )

    @property
    def finished(self) -> bool:
        """Whether no edges remain."""
        return not self.remainder.rows

    @property
    def n_vertices(self) -> int:
        """Number of vertices with at least one edge."""
        return self.levels[0].rows

    def forest_ranks(self) -> DataFrame:
        """Return the ``rank`` of every edge picked so far, without duplicates."""
        return reduce(
            DataFrame.union, (picked_ranks(level.df) for level in self.levels)
        )

    def roots(self) -> DataFrame:
        """Return each vertex ``id``'s latest fragment as ``root``; one per component when done."""
        roots = self.levels[-1].df.selectExpr("id", "fragment AS root")
        for level, next_level in reversed(list(pairwise(self.levels))):
            members = level.df.select("id", "fragment")
            lookup = roots.toDF("fragment", "root")
            joined = lookup_join(members, lookup, "fragment", next_level.rows, "left")
            roots = joined.selectExpr("id", "coalesce(root, fragment) AS root")
        return roots

    def ladders(self) -> SizedTable:
        """Return each vertex ``id``'s *ladder*: its merge history over its component's rounds.

        ``exits[i]`` is the rank picked in round ``i + 1`` by the fragment containing the vertex,
        and ``fragments[i]`` is its fragment after that round. A ladder has at most
        log2(vertices) entries; the ``rungs`` total counts the entries across all vertices.
        """
        initial_cols = "id", "array(exit) AS exits", "array(fragment) AS fragments"
        ladders = self.levels[-1].df.selectExpr(*initial_cols)
        for height, (level, next_level) in enumerate(
            reversed(list(pairwise(self.levels))), start=1
        ):
            members = level.df.drop("nearest")
            lookup = ladders.withColumnRenamed("id", "fragment")
            ladders = lookup_join(
                members, lookup, "fragment", height * next_level.rows, "left"
            ).selectExpr(
                "id",
                "concat(array(exit), coalesce(exits, array())) AS exits",
                "concat(array(fragment), coalesce(fragments, array())) AS fragments",
            )
        return materialize(
            ladders,
            rungs="coalesce(sum(size(exits)), 0)",
            height="coalesce(max(size(exits)), 0)",
        )


def contract(
    edges: DataFrame,
    until: Callable[[Contraction], bool] = lambda _: False,
    thin: bool = True,
) -> Contraction:
    """Contract ``(a, b, rank)`` edges until none remain or the ``until`` predicate is true.

    With ``thin``, dense intermediate graphs are sparsified by dropping edges that no round would
    pick. Later rounds exclude those edges from ``n_edges_left``.
    """
    contraction = Contraction.begin(edges, thin=thin)
    while not (contraction.finished or until(contraction)):
        previous = contraction
        contraction = contraction.advance(thin=thin)
        previous.remainder.discard()
    return contraction


def picked_ranks(merges: DataFrame) -> DataFrame:
    """Return the ``rank`` of each edge picked in a round, deduplicating cores (picked twice)."""
    return merges.filter("exit != fragment OR id < nearest").selectExpr("exit AS rank")


def _nearest_endpoint(edges: DataFrame) -> Column:
    """Build the aggregate for ``nearest``, the other endpoint of each ``id``'s lowest-ranked edge.

    Spark's hash aggregate needs fixed-width buffers, so a struct would force a sort aggregate.
    Structs are therefore aggregated field by field. A ``graph`` field is the same for both
    endpoints and is read from ``id``.
    """
    id_type = edges.schema["a"].dataType
    if not isinstance(id_type, StructType):
        return F.min_by("nearest", "rank").alias("nearest")
    fields = [
        (
            F.col("id.graph")
            if name == "graph"
            else F.min_by(f"nearest.{name}", "rank").alias(name)
        )
        for name in id_type.names
    ]
    return F.struct(*fields).alias("nearest")


def _sparsify(
    edges: SizedTable, n_vertices: int, checkpoint_dir: str | None
) -> SizedTable:
    """Drop edges of a dense graph that are the heaviest on some cycle; no round would pick them.

    Contraction removes vertices much faster than edges. Vertices are hashed into buckets, and one
    task reduces the edges between each pair of buckets to their spanning forest, leaving at most
    ``n_buckets * n_vertices`` edges. This runs whenever it is guaranteed to halve the table.
    """
    max_task_rows = get_max_task_rows(edges.df.sparkSession)
    while 0 < max_task_rows < edges.rows:
        n_buckets = math.ceil(math.sqrt(2 * edges.rows / max_task_rows))
        if 2 * n_buckets * n_vertices > edges.rows:
            break
        bucket_a, bucket_b = (
            f"pmod(xxhash64({endpoint}), {n_buckets})" for endpoint in "ab"
        )
        key = F.expr(
            f"least({bucket_a}, {bucket_b}) * {n_buckets} + greatest({bucket_a}, {bucket_b})"
        )
        grouped = edges.df.withColumn("cell", key).groupBy("cell")
        pruned = materialize(
            grouped.applyInArrow(kernels.forest_edges, EDGE_SCHEMA), checkpoint_dir
        )
        edges.discard()
        edges = pruned
    return edges
