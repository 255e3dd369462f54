"""Shared graph helpers: edge tuples, union-find, Kruskal's algorithm and breadth-first search."""

from __future__ import annotations

import math
from collections import defaultdict, namedtuple

from tests.support import rows_of

Edge = namedtuple("Edge", "weight lo hi uid src dst", defaults=(None, None, None))


class UnionFind:
    """Disjoint sets, each represented by its smallest member."""

    def __init__(self, edges=()):
        self.above = {}
        for edge in edges:
            self.join(edge.lo, edge.hi)

    def find(self, x):
        while x in self.above:
            self.above[x] = self.above.get(self.above[x], self.above[x])
            x = self.above[x]
        return x

    def join(self, x, y) -> bool:
        x, y = sorted((self.find(x), self.find(y)))
        if x != y:
            self.above[y] = x
        return x != y


def is_number(weight) -> bool:
    return weight is not None and not math.isnan(weight)


def valid_edges_from_rows(rows) -> list[Edge]:
    return sorted(
        Edge(weight, min(src, dst), max(src, dst), uid, src, dst)
        for uid, src, dst, weight in rows
        if None not in (src, dst) and src != dst and is_number(weight)
    )


def read_valid_edges(tables: str) -> list[Edge]:
    return valid_edges_from_rows(rows_of(tables, "graph_edges"))


def lightest_per_link(edges) -> list[Edge]:
    return sorted(
        {(edge.lo, edge.hi): edge for edge in sorted(edges, reverse=True)}.values()
    )


def vertices(tables: str) -> set[int]:
    endpoints = {
        endpoint for row in rows_of(tables, "graph_edges") for endpoint in row[1:3]
    }
    return (endpoints | first_column_values(tables, "graph_vertices")) - {None}


def first_column_values(tables: str, table_name: str) -> set:
    return {row[0] for row in rows_of(tables, table_name)}


def forest(edges, key=None) -> list[Edge]:
    union_find = UnionFind()
    return [
        edge for edge in sorted(edges, key=key) if union_find.join(edge.lo, edge.hi)
    ]


def to_edge_rows(edges) -> list[tuple]:
    return [(edge.uid, edge.lo, edge.hi, edge.weight) for edge in edges]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def build_adjacency_list(edges) -> dict:
    """Map each vertex to a list of ``(neighbour, edge)`` pairs."""
    return group_by_key(
        pair for e in edges for pair in ((e.lo, (e.hi, e)), (e.hi, (e.lo, e)))
    )


def search(adjacency: dict, start, blocked=None) -> dict:
    """Run BFS, skipping the ``blocked`` vertex or edge; map vertices to ``(hops, parent, edge)``."""
    visited, queue = {start: (0, None, None)}, [start]
    for vertex in queue:
        for neighbour, edge in adjacency.get(vertex, ()):
            if (
                neighbour not in visited
                and neighbour != blocked
                and edge is not blocked
            ):
                visited[neighbour] = visited[vertex][0] + 1, vertex, edge
                queue.append(neighbour)
    return visited


class RootedForest:
    """A forest with each tree rooted at its smallest vertex id."""

    def __init__(self, edges):
        self.around = build_adjacency_list(edges)
        self.root = UnionFind(edges).find
        self.up = {}
        for root in {self.root(vertex) for vertex in self.around}:
            self.up.update(search(self.around, root))

    def path(self, x, y) -> list[Edge] | None:
        if None in (x, y) or self.root(x) != self.root(y):
            return None
        edges = []
        while x != y:
            x, y = sorted((x, y), key=lambda vertex: self.up[vertex][0])
            _, y, edge = self.up[y]
            edges.append(edge)
        return edges


def rounds(edges, ids) -> list[tuple[set[Edge], dict]]:
    """Return the selected edges and resulting vertex-to-fragment map for each Boruvka round."""
    union_find, history = UnionFind(), []
    while True:
        min_edges = {}
        for edge in sorted(edges):
            if union_find.find(edge.lo) != union_find.find(edge.hi):
                min_edges.setdefault(union_find.find(edge.lo), edge)
                min_edges.setdefault(union_find.find(edge.hi), edge)
        if not min_edges:
            return history
        for edge in min_edges.values():
            union_find.join(edge.lo, edge.hi)
        history.append(
            (set(min_edges.values()), {id_: union_find.find(id_) for id_ in ids})
        )


def sum_finite_weights(edges) -> float:
    return sum((edge.weight for edge in edges if math.isfinite(edge.weight)), 0.0)
