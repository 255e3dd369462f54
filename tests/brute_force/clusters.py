from __future__ import annotations

import math
from collections import Counter

from tests.brute_force.basics import (
    UnionFind,
    forest,
    group_by_key,
    lightest_per_link,
    build_adjacency_list,
    rounds,
    read_valid_edges,
    vertices,
)
from tests.brute_force.forests import mutual_reachability_forest
from tests.support import rows_of


def _find_clusters(ids, edges) -> dict:
    union_find = UnionFind(edges)
    return group_by_key((union_find.find(id_), id_) for id_ in ids)


def component_summary(tables):
    edges = read_valid_edges(tables)
    find_root = UnionFind(edges).find
    link_counts = Counter(find_root(e.lo) for e in lightest_per_link(edges))
    weights_by_root = group_by_key((find_root(e.lo), e.weight) for e in forest(edges))
    for root, members in _find_clusters(vertices(tables), edges).items():
        weights = weights_by_root[root]
        yield root, len(members), link_counts[root], sum(weights, 0.0), max(
            weights, default=None
        )


def largest_component_graph(tables):
    edges = read_valid_edges(tables)
    components = _find_clusters(build_adjacency_list(edges), edges).values()
    largest = min(components, key=lambda ids: (-len(ids), min(ids)), default=[])
    new_ids = {id_: index for index, id_ in enumerate(sorted(largest))}
    return [
        (e.uid, new_ids[e.src], new_ids[e.dst], e.weight)
        for e in edges
        if e.lo in new_ids
    ]


def lightest_edge_roots(tables):
    nearest = {
        id_: neighbours[0][0]
        for id_, neighbours in build_adjacency_list(read_valid_edges(tables)).items()
    }
    for id_ in vertices(tables):
        current = id_
        while current in nearest and nearest[nearest[current]] != current:
            current = nearest[current]
        yield id_, nearest.get(id_), min(current, nearest.get(current, current))


def contraction_round(tables):
    edges = read_valid_edges(tables)
    for _, fragment_by_id in rounds(edges, vertices(tables))[:1]:
        edges_by_pair = group_by_key(
            (tuple(sorted((fragment_by_id[e.lo], fragment_by_id[e.hi]))), e)
            for e in edges
        )
        for (lo, hi), rows in edges_by_pair.items():
            if lo != hi:
                yield lo, hi, rows[0].uid, rows[0].weight, len(rows)


def fragment_hierarchy(tables):
    for round_no, (_, fragment_by_id) in enumerate(
        rounds(read_valid_edges(tables), vertices(tables)), start=1
    ):
        yield from (
            (id_, round_no, fragment) for id_, fragment in fragment_by_id.items()
        )


def threshold_sweep(tables):
    for threshold in (0.05, 0.1, 0.2, 0.3, 0.5, 1.0):
        filtered_edges = [e for e in read_valid_edges(tables) if e.weight <= threshold]
        sizes = [
            len(ids)
            for ids in _find_clusters(vertices(tables), filtered_edges).values()
        ]
        yield threshold, len(sizes), sizes.count(1), max(sizes, default=0)


def split_into_clusters(tables):
    ids = vertices(tables)
    edges = forest(read_valid_edges(tables))
    while len(ids) - len(edges) < math.ceil(len(ids) / 5):
        edges.pop()
    for cluster_id, members in _find_clusters(ids, edges).items():
        yield from ((id_, cluster_id, len(members)) for id_ in members)


def single_linkage_dendrogram(tables):
    union_find = UnionFind()
    latest_merge = {}
    merges = []
    for merge_no, edge in enumerate(forest(read_valid_edges(tables)), start=1):
        children = [
            latest_merge.get(union_find.find(endpoint), {"size": 1})
            for endpoint in (edge.lo, edge.hi)
        ]
        for child in children:
            child["parent"] = merge_no
        union_find.join(edge.lo, edge.hi)
        size = sum(child["size"] for child in children)
        merges.append(
            dict(no=merge_no, uid=edge.uid, weight=edge.weight, size=size, parent=None)
        )
        latest_merge[union_find.find(edge.lo)] = merges[-1]
    return [tuple(merge.values()) for merge in merges]


class _ClusterNode:
    """A condensed cluster tree node that tracks the most stable selection of its descendants."""

    def __init__(self, members, density, children=()):
        self.members = members
        self.density = density
        self.stability = 0.0
        self.below = [cluster for child in children for cluster in child.choice()]

    def thin_to(self, density):
        self.stability += len(self.members) * (self.density - density)
        self.density = density

    def choice(self):
        is_selected = self.stability > 0 and self.stability >= sum(
            score for score, _ in self.below
        )
        return [(self.stability, self.members)] if is_selected else self.below


def density_clusters(tables, neighbours=3, min_size=10):
    merges = mutual_reachability_forest(tables, neighbours)
    min_distance = min(
        (distance for *_, distance in merges if distance > 0), default=1.0
    )
    union_find = UnionFind()
    members = {id_: [id_] for id_ in vertices(tables)}
    nodes = {}
    for lo, hi, _, distance in merges:
        density, roots = 1 / max(distance, min_distance), (
            union_find.find(lo),
            union_find.find(hi),
        )
        children = [nodes.pop(root) for root in roots if root in nodes]
        for node in children:
            node.thin_to(density)
        union_find.join(lo, hi)
        merged = members[min(roots)] = members.pop(roots[0]) + members.pop(roots[1])
        if len(merged) >= min_size:
            nodes[min(roots)] = (
                children[0]
                if len(children) == 1
                else _ClusterNode(merged, density, children)
            )
            nodes[min(roots)].members = merged
    assignments = {}
    for node in nodes.values():
        node.thin_to(0.0)
        for _, ids in node.choice():
            assignments.update(dict.fromkeys(ids, (min(ids), len(ids), False)))
    return [
        (id_, *assignments.get(id_, (None, None, True))) for id_ in vertices(tables)
    ]


def get_fold_classes(tables, fold) -> dict:
    rows = rows_of(tables, "vertex_labels")
    labels_by_id = group_by_key(
        row[:2] for row in rows if row[2] == fold and None not in row
    )
    excluded = get_fold_classes(tables, "train") if fold == "test" else {}
    return {
        id_: min(labels) for id_, labels in labels_by_id.items() if id_ not in excluded
    }


def seeded_forest_labels(tables):
    seed_labels = get_fold_classes(tables, "train")
    union_find = UnionFind()
    seeds = {id_: id_ for id_ in seed_labels}
    for edge in read_valid_edges(tables):
        roots = {union_find.find(edge.lo), union_find.find(edge.hi)}
        root_seeds = [seeds[root] for root in roots if root in seeds]
        if len(root_seeds) < 2 and union_find.join(edge.lo, edge.hi) and root_seeds:
            seeds[min(roots)] = root_seeds[0]
    for id_ in vertices(tables):
        seed = seeds.get(union_find.find(id_))
        yield id_, seed, seed_labels.get(seed)


def learn_cut_threshold(tables):
    train = get_fold_classes(tables, "train")
    test = get_fold_classes(tables, "test")
    scores = {}
    for threshold in (0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5):
        find_root = UnionFind(
            e for e in read_valid_edges(tables) if e.weight <= threshold
        ).find
        votes = group_by_key((find_root(id_), label) for id_, label in train.items())
        majority_labels = {
            root: Counter(sorted(labels)).most_common(1)[0][0]
            for root, labels in votes.items()
        }
        scores[threshold] = sum(
            majority_labels.get(find_root(id_)) == label for id_, label in test.items()
        )
    best_threshold = max(scores, key=scores.get)
    return [
        (threshold, len(test), score, threshold == best_threshold)
        for threshold, score in scores.items()
    ]


def min_size_districts(tables, min_size=10):
    members = {id_: [id_] for id_ in vertices(tables)}
    for edge in read_valid_edges(tables):
        clusters = members[edge.lo], members[edge.hi]
        if clusters[0] is not clusters[1] and min(map(len, clusters)) < min_size:
            members |= dict.fromkeys(merged := clusters[0] + clusters[1], merged)
    return [(id_, min(cluster), len(cluster)) for id_, cluster in members.items()]


def vertex_outlier_scores(tables, min_size=10):
    members, scores = {id_: [id_] for id_ in vertices(tables)}, {}
    for edge in forest(read_valid_edges(tables)):
        members |= dict.fromkeys(merged := members[edge.lo] + members[edge.hi], merged)
        if len(merged) >= min_size:
            scores = dict.fromkeys(merged, edge.weight) | scores
    ranks = {
        score: 1 + sum(other > score for other in scores.values())
        for score in {*scores.values()}
    }
    return [(id_, scores.get(id_), ranks.get(scores.get(id_))) for id_ in members]
