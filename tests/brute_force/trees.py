from __future__ import annotations

from collections import Counter

from tests.brute_force.basics import (
    UnionFind,
    RootedForest,
    forest,
    group_by_key,
    lightest_per_link,
    build_adjacency_list,
    search,
    read_valid_edges,
    vertices,
)
from tests.support import rows_of


def rooted_forest(tables):
    trees = RootedForest(forest(read_valid_edges(tables)))
    subtree_sizes = Counter(vertices(tables))
    for id_, (_, parent, _) in reversed(trees.up.items()):
        subtree_sizes[parent] += subtree_sizes[id_]
    for id_ in vertices(tables):
        depth, parent, _ = trees.up.get(id_, (0, None, None))
        yield id_, trees.root(id_), parent, depth, subtree_sizes[id_]


def forest_tour(tables):
    trees = RootedForest(forest(read_valid_edges(tables)))
    children = group_by_key((parent, id_) for id_, (_, parent, _) in trees.up.items())
    for root in {trees.root(id_) for id_ in vertices(tables)}:
        tour, stack = [], [root]
        while stack:
            tour.append(stack.pop())
            stack += sorted(children[tour[-1]], reverse=True)
        yield from (
            (id_, root, index, tour[(index + 1) % len(tour)])
            for index, id_ in enumerate(tour)
        )


def tree_diameters(tables):
    trees = RootedForest(forest(read_valid_edges(tables)))
    for root, ids in group_by_key(
        (trees.root(id_), id_) for id_ in trees.around
    ).items():
        eccentricity = {
            id_: max(visit[0] for visit in search(trees.around, id_).values())
            for id_ in ids
        }
        n_leaves = sum(len(trees.around[id_]) == 1 for id_ in ids)
        yield root, n_leaves, max(eccentricity.values()), min(
            sorted(ids), key=eccentricity.get
        )


def _forest_and_other_links(tables):
    links = lightest_per_link(read_valid_edges(tables))
    forest_edges = forest(links)
    return forest_edges, sorted(set(links) - set(forest_edges))


def replacement_edges(tables):
    forest_edges, non_forest_links = _forest_and_other_links(tables)
    trees = RootedForest(forest_edges)
    replacements = {}
    for link in non_forest_links:
        for edge in trees.path(link.lo, link.hi):
            replacements.setdefault(edge, (link.uid, link.weight))
    return [
        (e.uid, e.lo, e.hi, e.weight, *replacements.get(e, (None, None)))
        for e in forest_edges
    ]


def non_forest_slack(tables):
    forest_edges, non_forest_links = _forest_and_other_links(tables)
    trees = RootedForest(forest_edges)
    for link in non_forest_links:
        bottleneck = max(trees.path(link.lo, link.hi))
        yield link.lo, link.hi, link.weight, bottleneck.uid, bottleneck.weight


def optimal_links(tables):
    links = lightest_per_link(read_valid_edges(tables))
    union_find = UnionFind()
    forest_edges = set(forest(links))
    for tied_links in group_by_key((link.weight, link) for link in links).values():
        endpoint_roots = {
            link: (union_find.find(link.lo), union_find.find(link.hi))
            for link in tied_links
        }
        contracted_edges = {
            e: e._replace(lo=lo, hi=hi)
            for e, (lo, hi) in endpoint_roots.items()
            if lo != hi
        }
        adjacency = build_adjacency_list(contracted_edges.values())
        for link, edge in contracted_edges.items():
            is_required = edge.hi not in search(adjacency, edge.lo, blocked=edge)
            yield link.lo, link.hi, link.weight, link in forest_edges, is_required
            union_find.join(link.lo, link.hi)


def link_detours(tables):
    forest_edges, non_forest_links = _forest_and_other_links(tables)
    trees = RootedForest(forest_edges)
    for link in non_forest_links:
        path = trees.path(link.lo, link.hi)
        yield link.lo, link.hi, link.weight, len(path), sum(e.weight for e in path)


def forest_edge_loads(tables):
    forest_edges = forest(read_valid_edges(tables))
    trees = RootedForest(forest_edges)
    pairs = rows_of(tables, "vertex_pairs")
    loads = Counter(
        edge for _, src, dst in pairs for edge in trees.path(src, dst) or ()
    )
    return [(e.uid, e.lo, e.hi, e.weight, loads[e]) for e in forest_edges]


def bridge_free_zones(tables):
    bridges = {row[:2] for row in bridge_links(tables)}
    find_root = UnionFind(
        e for e in read_valid_edges(tables) if (e.lo, e.hi) not in bridges
    ).find
    sizes = Counter(map(find_root, vertices(tables)))
    return [(id_, find_root(id_), sizes[find_root(id_)]) for id_ in vertices(tables)]


def bridge_links(tables):
    links = lightest_per_link(read_valid_edges(tables))
    adjacency = build_adjacency_list(links)
    for link in forest(links):
        lo_component = search(adjacency, link.lo, blocked=link)
        if link.hi not in lo_component:
            yield link.lo, link.hi, link.weight, len(lo_component), len(
                search(adjacency, link.hi, link)
            )


def cut_vertices(tables):
    adjacency = build_adjacency_list(lightest_per_link(read_valid_edges(tables)))
    for id_, neighbours in adjacency.items():
        n_components, visited = 0, set()
        for neighbour, _ in neighbours:
            if neighbour not in visited:
                n_components += 1
                visited.update(search(adjacency, neighbour, blocked=id_))
        if n_components >= 2:
            yield id_, n_components


def pair_bottlenecks(tables):
    trees = RootedForest(forest(read_valid_edges(tables)))
    for pair_id, src, dst in rows_of(tables, "vertex_pairs"):
        yield pair_id, max((e.weight for e in trees.path(src, dst) or ()), default=None)


def pair_forest_paths(tables):
    trees = RootedForest(forest(read_valid_edges(tables)))
    ids = vertices(tables)
    for pair_id, src, dst in rows_of(tables, "vertex_pairs"):
        path = trees.path(src, dst)
        if path is None or src not in ids:
            yield pair_id, None, None
        else:
            yield pair_id, len(path), sum((e.weight for e in path), 0.0)
