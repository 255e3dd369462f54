"""Error-bound checks that compare the approximate and ML queries with exact results."""

from __future__ import annotations

import heapq
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.brute_force.basics import (
    UnionFind,
    first_column_values,
    forest,
    group_by_key,
    build_adjacency_list,
    to_edge_rows,
    read_valid_edges,
    vertices,
)
from tests.brute_force.clusters import get_fold_classes
from tests.support import rows_of


def approx_graph_size(rows, tables):
    ((n_usable, n_vertices, n_links),), edges = rows, read_valid_edges(tables)
    assert n_usable == len(edges)
    assert n_vertices == pytest.approx(len(build_adjacency_list(edges)), rel=0.03)
    assert n_links == pytest.approx(len({(e.lo, e.hi) for e in edges}), rel=0.03)


def approx_weight_quantiles(rows, tables):
    weights = [e.weight for e in read_valid_edges(tables)]
    assert sorted(row[0] for row in rows) == (
        [1, 10, 25, 50, 75, 90, 99] if weights else []
    )
    for percentile, weight, n_edges in rows:
        assert n_edges == len(weights) and weight in weights
        assert bisect_left(weights, weight) <= (percentile / 100 + 0.001) * n_edges + 1
        assert bisect_right(weights, weight) >= (percentile / 100 - 0.001) * n_edges - 1


def approx_hub_vertices(rows, tables):
    edges = read_valid_edges(tables)
    estimated_degrees = dict(rows)
    for id_, neighbours in build_adjacency_list(edges).items():
        if id_ in estimated_degrees:
            assert len(neighbours) >= 0.001 * len(edges)
            assert abs(estimated_degrees.pop(id_) - len(neighbours)) <= 0.0005 * len(
                edges
            )
        else:
            assert len(neighbours) < 0.002 * len(edges)
    assert not estimated_degrees


def approx_component_count(rows, tables, tolerance=0.01):
    ((n_vertices, estimate),) = rows
    assert n_vertices == len(vertices(tables))
    assert (
        abs(estimate - (n_vertices - len(forest(read_valid_edges(tables)))))
        <= tolerance * n_vertices
    )


def approx_forest_weight(rows, tables, tolerance=0.05):
    ((n_edges, estimate),) = rows
    finite_edges = [e for e in read_valid_edges(tables) if math.isfinite(e.weight)]
    weights = [e.weight for e in forest(finite_edges)]
    assert n_edges == len(finite_edges)
    assert abs(estimate - sum(weights)) <= tolerance * sum(map(abs, weights))


def approx_steiner_forest(rows, tables):
    eligible = {e.uid: e for e in read_valid_edges(tables) if 0 <= e.weight < math.inf}
    selected = [eligible[row[0]] for row in rows]
    terminals = first_column_values(tables, "vertex_labels") - {None}
    assert to_edge_rows(selected) == [tuple(row) for row in rows]
    assert len(forest(selected)) == len(selected)
    assert {
        id_
        for id_, neighbours in build_adjacency_list(selected).items()
        if len(neighbours) == 1
    } <= terminals
    expected_root = UnionFind(eligible.values()).find
    actual_root = UnionFind(selected).find
    assert len(set(map(actual_root, terminals))) == len(
        set(map(expected_root, terminals))
    )
    upper_bound = _terminal_forest_weight(
        build_adjacency_list(eligible.values()), terminals
    )
    assert sum(e.weight for e in selected) <= upper_bound * (1 + 1e-9)


def _terminal_forest_weight(adjacency, terminals) -> float:
    """Return the terminals' minimum spanning forest weight under shortest-path distances (Prim)."""
    total, connected = 0.0, set()
    for start in terminals:
        queue = [] if start in connected else [(0.0, start)]
        distances = {}
        while queue:
            distance, id_ = heapq.heappop(queue)
            if distance >= distances.get(id_, math.inf):
                continue
            if id_ in terminals:
                total, distance = total + distance, 0.0
                connected.add(id_)
            distances[id_] = distance
            for neighbour, edge in adjacency.get(id_, ()):
                heapq.heappush(queue, (distance + edge.weight, neighbour))
    return total


def approx_embedding_tree(rows, tables):
    finite_vectors = {
        id_: np.array(vector)
        for id_, vector in rows_of(tables, "embeddings")
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    }
    modal_dimension = statistics.multimode(sorted(map(len, finite_vectors.values())))[
        :1
    ]
    vectors = {
        id_: vector
        for id_, vector in finite_vectors.items()
        if [len(vector)] == modal_dimension
    }
    union_find = UnionFind()
    assert len(rows) == max(len(vectors) - 1, 0)
    for lo, hi, distance in rows:
        assert lo < hi and union_find.join(lo, hi)
        assert distance == pytest.approx(
            np.linalg.norm(vectors[lo] - vectors[hi]), rel=1e-12
        )

    points = np.array(list(vectors.values()))
    mst_weight = 0.0
    distances = np.where(np.arange(len(points)), np.inf, 0.0)
    while len(points):
        index = distances.argmin()
        mst_weight += distances[index]
        distances = np.delete(
            np.minimum(distances, np.linalg.norm(points - points[index], axis=1)), index
        )
        points = np.delete(points, index, axis=0)
    assert sum(row[2] for row in rows) <= 1.1 * mst_weight


def predict_vertex_labels(rows, tables):
    predictions = dict(rows)
    train = get_fold_classes(tables, "train")
    test = get_fold_classes(tables, "test")
    assert len(rows) == len(predictions) and set(predictions) == vertices(tables)
    assert set(predictions.values()) <= (set(train.values()) or {None})
    scored = [
        (predictions[id_], label) for id_, label in test.items() if id_ in predictions
    ]
    if len(scored) >= 200:
        ((majority_label, _),) = Counter(train.values()).most_common(1)
        accuracy_gains = [
            (prediction == label) - (majority_label == label)
            for prediction, label in scored
        ]
        assert statistics.mean(accuracy_gains) >= 0.2


def predict_link_weights(rows, tables):
    weights = group_by_key(
        ((min(src, dst), max(src, dst)), weight)
        for _, src, dst, weight in rows_of(tables, "graph_edges")
        if None not in (src, dst) and src != dst
    )
    observed = {
        link: min(
            (w for w in values if w is not None and math.isfinite(w)), default=None
        )
        for link, values in weights.items()
    }
    assert len(rows) == len(observed) and {row[:2]: row[2] for row in rows} == observed
    assert all(math.isfinite(row[3]) for row in rows)
    scored = [row[2:] for row in rows if row[2] is not None]
    if len(scored) >= 1000:
        median = statistics.median(weight for weight, _ in scored)
        error = sum(abs(weight - prediction) for weight, prediction in scored)
        assert error <= 0.8 * sum(abs(weight - median) for weight, _ in scored)
