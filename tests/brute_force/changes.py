from __future__ import annotations

from datetime import date, timedelta

from tests.brute_force.basics import (
    Edge,
    UnionFind,
    RootedForest,
    sum_finite_weights,
    forest,
    group_by_key,
    is_number,
    lightest_per_link,
    build_adjacency_list,
    read_valid_edges,
    valid_edges_from_rows,
)
from tests.support import rows_of


def valid_changes(changes) -> list[tuple]:
    """Return valid changes as sorted ``(changed_at, change_id, link, weight or None)`` tuples."""
    return sorted(
        (
            changed_at,
            change_id,
            (min(src, dst), max(src, dst)),
            weight if op == "upsert" else None,
        )
        for change_id, changed_at, _, op, src, dst, weight in changes
        if None not in (changed_at, src, dst) and src != dst
        if op == "delete" or (op == "upsert" and is_number(weight))
    )


def replay_changes(edges, changes, cutoff_date=date.max) -> list[Edge]:
    """Return the links after replaying changes in order; ``uid`` is the last applied change id."""
    state = {(e.lo, e.hi): (e.weight, None) for e in lightest_per_link(edges)}
    for changed_at, change_id, link, weight in valid_changes(changes):
        if changed_at.date() < cutoff_date:
            state[link] = weight, change_id
    return [
        Edge(weight, *link, change_id)
        for link, (weight, change_id) in state.items()
        if weight is not None
    ]


def upserted_edges(changes) -> list[Edge]:
    return valid_edges_from_rows(
        (row[0], *row[4:]) for row in changes if row[3] == "upsert"
    )


def weekly_forest_history(tables):
    changes = rows_of(tables, "edge_changes")
    for week_start in {
        ts.date() - timedelta(ts.weekday()) for ts, *_ in valid_changes(changes)
    }:
        links = replay_changes(
            read_valid_edges(tables), changes, week_start + timedelta(7)
        )
        yield week_start, len(links), len(forest(links)), sum_finite_weights(
            forest(links)
        )


def pair_first_connected(tables):
    changes = valid_changes(rows_of(tables, "edge_changes"))
    trees = RootedForest(
        forest(Edge(ts, *link) for ts, _, link, weight in changes if weight is not None)
    )
    for pair_id, src, dst in rows_of(tables, "vertex_pairs"):
        yield pair_id, max((e.weight for e in trees.path(src, dst) or ()), default=None)


def hourly_changes(changes):
    timestamped = [row for row in {row[0]: row for row in changes}.values() if row[1]]
    by_hour = group_by_key(
        (row[1].replace(minute=0, second=0, microsecond=0), row) for row in timestamped
    )
    for hour, rows in by_hour.items():
        n_upserts, n_deletes = (
            [row[3] for row in rows].count(op) for op in ("upsert", "delete")
        )
        n_late = sum(row[2] - row[1] > timedelta(hours=1) for row in rows)
        yield hour, n_upserts, n_deletes, len(rows) - n_upserts - n_deletes, n_late


def lightest_offers(changes):
    for id_, neighbours in build_adjacency_list(upserted_edges(changes)).items():
        weight, neighbour, change_id = min(
            (e.weight, neighbour, e.uid) for neighbour, e in neighbours
        )
        yield id_, neighbour, weight, change_id


def announced_components(changes):
    links = upserted_edges(changes)
    union_find = UnionFind(links)
    return [(id_, union_find.find(id_)) for id_ in build_adjacency_list(links)]
