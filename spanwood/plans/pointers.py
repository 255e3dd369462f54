"""Resolve pointer chains to their roots by pointer jumping, in O(log(chain length)) steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from spanwood.plans.joins import lookup_join, semi_join
from spanwood.plans.limits import broadcast_rows
from spanwood.plans.scratch import SizedTable, materialize

# Nearly all chains of selected edges are shorter than this, so they resolve in one level.
HOPS_PER_JUMP = 8
# With one splitter per eight nodes, a level shortens a chain 5x and keeps under half its rows.
SPLITTER_SPACING = 8
# When every hop needs a shuffle, denser splitters deactivate more rows in the first few hops.
SHUFFLED_SPLITTER_SPACING = 4
MAX_LEVELS = 64


def follow_pointers(
    nodes: DataFrame, rows: int, sum_cols: Sequence[str] = ()
) -> SizedTable:
    """Set each row's ``next`` to the root of its chain, summing ``sum_cols`` along the path.

    ``nodes`` has at most ``rows`` rows, with columns ``node``, ``next`` and ``sum_cols``. Other
    columns pass through. A root is a node that has no row or points to itself; the ``n_ends``
    total counts the latter. The input must have no cycles other than self-loops.
    """
    return _resolve(
        nodes.selectExpr("*", "coalesce(node != next, false) AS open"),
        rows,
        sum_cols,
        0,
    )


def _resolve(
    nodes: DataFrame, rows: int, sum_cols: Sequence[str], depth: int
) -> SizedTable:
    """Resolve the pointers marked ``open``, i.e. those not yet known to point to a root."""
    if rows <= broadcast_rows(nodes.sparkSession):
        resolved = _resolve_via_broadcast(nodes, rows, sum_cols)
    else:
        resolved = _resolve_via_splitters(nodes, rows, sum_cols, depth)
    return replace(resolved, df=resolved.df.drop("open"))


def _resolve_via_splitters(
    nodes: DataFrame, rows: int, sum_cols: Sequence[str], depth: int
) -> SizedTable:
    """Resolve a table that is too large to broadcast, shuffling only the active rows.

    Each pointer doubles in length until it reaches a root or a randomly chosen splitter, after
    which the loop no longer rewrites its row. The splitters form a much smaller pointer table,
    which is resolved recursively.
    """
    is_splitter, next_is_splitter = (
        f"pmod(xxhash64({name}, {-1 - depth}), {SHUFFLED_SPLITTER_SPACING}) = 0"
        for name in ("node", "next")
    )
    is_active = f"(open AND NOT {next_is_splitter})"
    is_non_root_splitter = f"{is_splitter} AND (open OR node != next)"
    progress_metrics = {
        "n_moving": f"count_if{is_active}",
        "n_halted": f"count_if(open AND {next_is_splitter})",
    }

    def advance_active(
        active_df: DataFrame, n_active: int, all_nodes: DataFrame
    ) -> DataFrame:
        lookup = SizedTable(all_nodes.filter(f"NOT {is_splitter}"), rows)
        if n_active <= broadcast_rows(nodes.sparkSession):
            lookup_keys = active_df.selectExpr("next AS node")
            lookup = SizedTable(semi_join(lookup.df, lookup_keys, n_active), n_active)
        return _advance_pointers(active_df, lookup, sum_cols, "false")

    first_hop_df = advance_active(nodes.filter(is_active), rows, nodes).union(
        nodes.filter(f"NOT {is_active}")
    )
    size_metrics = {
        "n_ends": "count_if(node = next)",
        "n_stops": f"count_if({is_non_root_splitter})",
    }
    steps = [materialize(first_hop_df, **progress_metrics, **size_metrics)]
    current_df = steps[0].df
    while n_active := steps[-1].totals["n_moving"]:
        if depth + len(steps) >= MAX_LEVELS:
            raise ValueError("the pointers form a cycle")
        inactive_dfs = [step.df.filter(f"NOT {is_active}") for step in steps]
        steps.append(
            materialize(
                advance_active(steps[-1].df.filter(is_active), n_active, current_df),
                **progress_metrics,
            )
        )
        current_df = reduce(DataFrame.union, inactive_dfs, steps[-1].df)

    n_splitters = steps[0].totals["n_stops"]
    if n_splitters and any(step.totals["n_halted"] for step in steps):
        splitters = materialize(
            current_df.filter(is_non_root_splitter).select(
                "node", "next", "open", *sum_cols
            )
        )
        splitter_roots = _resolve(
            splitters.df, n_splitters, sum_cols, depth + 1
        ).df.selectExpr("*", "false AS open")
        splitters.discard()
        resolved_df = _advance_pointers(
            current_df.filter("open"),
            SizedTable(splitter_roots, n_splitters),
            sum_cols,
            "false",
        )
        current_df = resolved_df.union(current_df.filter("NOT open"))
    return SizedTable(current_df, steps[0].rows, {"n_ends": steps[0].totals["n_ends"]})


def _resolve_via_broadcast(
    nodes: DataFrame, rows: int, sum_cols: Sequence[str]
) -> SizedTable:
    """Resolve a table that is small enough to broadcast.

    Each *level* advances all pointers several hops and counts the unresolved ones during the write.
    If any remain, the next level processes only their target nodes. After the first level, pointers
    stop at randomly chosen splitters, so the set of targets shrinks and the total work is linear.
    """
    levels = [_jump_pointers(nodes, rows, sum_cols, "false")]
    while n_unresolved := levels[-1].totals["n_open"]:
        if len(levels) == MAX_LEVELS:
            raise ValueError("the pointers form a cycle")
        non_roots = (
            levels[-1]
            .df.filter("open OR node != next")
            .select("node", "next", "open", *sum_cols)
        )
        targets = semi_join(
            non_roots, non_roots.filter("open").selectExpr("next AS node"), n_unresolved
        )
        next_is_splitter = (
            f"pmod(xxhash64(next, {len(levels)}), {SPLITTER_SPACING}) = 0"
        )
        levels.append(_jump_pointers(targets, n_unresolved, sum_cols, next_is_splitter))

    resolved = levels.pop()
    for level in reversed(levels):
        resolved = replace(
            level,
            df=_advance_pointers(level.df, resolved, sum_cols, "false"),
            folder=None,
        )
    return resolved


def _jump_pointers(
    nodes: DataFrame, rows: int, sum_cols: Sequence[str], next_is_splitter: str
) -> SizedTable:
    """Extend pointers to at most ``HOPS_PER_JUMP`` hops and materialize, reusing one broadcast."""
    lookup = SizedTable(nodes, rows)
    for _ in range(HOPS_PER_JUMP - 1):
        nodes = _advance_pointers(nodes, lookup, sum_cols, next_is_splitter)
    return materialize(nodes, n_open="count_if(open)", n_ends="count_if(node = next)")


def _advance_pointers(
    nodes: DataFrame, lookup: SizedTable, sum_cols: Sequence[str], next_is_splitter: str
) -> DataFrame:
    """Replace ``next`` with its successor in ``lookup``, unless it is an unresolved splitter."""
    aliased_cols = (f"{name} AS _{name}" for name in ("next", "open", *sum_cols))
    targets = lookup.df.filter("open OR node != next").selectExpr(
        "node AS next", *aliased_cols
    )
    should_stop = f"_next IS NULL OR (_open AND {next_is_splitter})"
    update_exprs = {
        name: f"if({should_stop}, {name}, {name} + _{name}) AS {name}"
        for name in sum_cols
    }
    update_exprs |= {
        "next": f"if({should_stop}, next, _next) AS next",
        "open": "coalesce(_open, false) AS open",
    }
    joined = lookup_join(nodes, targets, "next", lookup.rows, "left")
    return joined.selectExpr(*(update_exprs.get(name, name) for name in nodes.columns))
