"""Column expressions for ladders, the per-vertex contraction history (see ``Contraction.ladders``).

They rely on a result from King, "A simpler minimum spanning tree verification algorithm" (1997):
the highest-ranked edge on the forest path between two vertices is the highest-ranked outgoing edge
selected by either vertex's fragments before they merge. Path maxima and single-linkage clusters
therefore need no traversal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_exits_up_to(max_rank: str) -> Column:
    """Count the leading ``exits`` whose rank is at most the SQL expression ``max_rank``."""
    exceeds_max = f"array_append(transform(exits, step -> step > {max_rank}), true)"
    return F.expr(f"int(array_position({exceeds_max}, true)) - 1")


def cluster_at(max_rank: str) -> Column:
    """Return the vertex's cluster id using edges of rank <= ``max_rank``; null for a singleton."""
    return F.get("fragments", count_exits_up_to(max_rank) - 1)


def max_rank_on_path(src_col: str, dst_col: str) -> Column:
    """Return the maximum edge rank on the forest path between two vertices; null if there is none.

    Requires the columns that ``lookup_endpoints`` adds from a table of ladders.
    """
    src_fragments = f"{src_col}_fragments"
    dst_fragments = f"{dst_col}_fragments"
    merge_level = f"size(array_except({src_fragments}, {dst_fragments})) + 1"
    return F.expr(
        f"""CASE WHEN {src_col} != {dst_col} AND element_at({src_fragments}, -1) = element_at({dst_fragments}, -1)
            THEN greatest(array_max(slice({src_col}_exits, 1, {merge_level})),
                          array_max(slice({dst_col}_exits, 1, {merge_level}))) END"""
    )
