"""Vectorized kernels for one Arrow batch or one cell (a size-bounded group) of a shuffled table."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def running_sums(batches: Batches, names: list[str]) -> Batches:
    """Replace the named columns with their running sums within the partition."""
    totals = dict.fromkeys(names, 0)
    for batch in filter(len, batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        for name in names:
            columns[name] = pc.cumulative_sum_checked(columns[name], start=totals[name])
            totals[name] = columns[name][-1]
        yield pa.record_batch(columns, schema=batch.schema)


def drop_nearby_copies(batches: Batches, key: str) -> Batches:
    """Deduplicate rows by ``key`` within each Arrow batch."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def forest_edges(cell: pa.Table) -> pa.Table:
    """Return the minimum spanning forest of a cell's ``(a, b, rank)`` edges, using Boruvka."""
    edges = cell.select(["a", "b", "rank"]).sort_by("rank")
    ids, a, b = _factorize_ids(edges["a"], edges["b"])
    edge_idx = np.arange(len(edges))
    in_forest = np.zeros(len(edges), bool)
    vertex_idx = np.arange(len(ids))
    while len(edge_idx):
        min_edge = np.full(len(ids), len(edge_idx))
        for endpoint in (a, b):
            np.minimum.at(min_edge, endpoint, np.arange(len(edge_idx)))
        active = np.flatnonzero(min_edge < len(edge_idx))
        in_forest[edge_idx[min_edge[active]]] = True
        parent = vertex_idx.copy()
        parent[active] = a[min_edge[active]] + b[min_edge[active]] - active
        parent = np.where(
            parent[parent] == vertex_idx, np.minimum(parent, vertex_idx), parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_crossing = parent[a] != parent[b]
        a = parent[a[is_crossing]]
        b = parent[b[is_crossing]]
        edge_idx = edge_idx[is_crossing]
    return edges.filter(in_forest)


def follow_tour(cell: pa.Table) -> pa.Table:
    """Advance each arc's ``next`` out of the cell by pointer jumping, counting steps in ``to_go``.

    ``entry`` flags arcs with no predecessor in the cell. The arcs must not form a cycle. If the
    tour returns over an edge without leaving the cell, the return arc is dropped; the forward arc
    stores the return arc's head as ``parent`` and the number of steps to it as ``until_back``.
    """
    next_idx = pc.index_in(cell["next"], value_set=cell["node"].combine_chunks())
    successor = next_idx.fill_null(-1).to_numpy().copy()
    next_node = cell["next"].to_numpy().copy()
    steps = np.ones(len(cell), np.int64)
    is_entry = np.ones(len(cell), bool)
    is_entry[successor[successor >= 0]] = False
    while len(active := np.flatnonzero(successor >= 0)):
        jump_idx = successor[active]
        steps[active] += steps[jump_idx]
        successor[active], next_node[active] = successor[jump_idx], next_node[jump_idx]
    nodes = cell["node"].combine_chunks()
    heads = cell["head"].to_numpy()
    reverse_idx = (
        pc.index_in(pc.bit_wise_xor(nodes, 1), value_set=nodes).fill_null(-1).to_numpy()
    )
    is_unpaired = (reverse_idx < 0) | (next_node[reverse_idx] != next_node)
    reverse_cols = (
        pa.array(values, mask=is_unpaired)
        for values in (heads[reverse_idx], steps - steps[reverse_idx])
    )
    columns = [nodes, next_node, steps, heads, is_entry, *reverse_cols]
    arcs = pa.table(
        columns, ["node", "next", "to_go", "head", "entry", "parent", "until_back"]
    )
    return arcs.filter(is_unpaired | (steps > steps[reverse_idx]))


def relax_arcs(arcs: pa.Table, known: pa.Table) -> pa.Table:
    """Relax a cell's arcs to convergence and return paths shorter than the ``known`` distances."""
    ids, tail, head, known_idx = _factorize_ids(arcs["tail"], arcs["head"], known["id"])
    weight = arcs["weight"].to_numpy()
    via = arcs["via"].to_numpy()
    distance = np.full(len(ids), np.nan)
    predecessor_arc = np.full(len(ids), -1)
    np.fmin.at(distance, known_idx, known["distance"].to_numpy())
    arcs_by_tail = np.lexsort((via, tail))
    degree = np.bincount(tail, minlength=len(ids))
    offsets = degree.cumsum() - degree
    frontier = np.unique(known_idx)
    while len(frontier):
        counts = degree[frontier]
        shifts = np.repeat(offsets[frontier] - (counts.cumsum() - counts), counts)
        candidates = arcs_by_tail[np.arange(len(shifts)) + shifts]
        new_distance = distance[tail[candidates]] + weight[candidates]
        # Unknown distances are NaN, so the negated comparison accepts any candidate for them.
        is_shorter = ~(new_distance >= distance[head[candidates]])
        candidates = candidates[is_shorter]
        new_distance = new_distance[is_shorter]
        np.fmin.at(distance, head[candidates], new_distance)
        best_arcs = candidates[new_distance == distance[head[candidates]]]
        predecessor_arc[head[best_arcs]] = best_arcs
        frontier = np.unique(head[best_arcs])
    path_arcs = predecessor_arc[predecessor_arc >= 0]
    columns = [
        ids[head[path_arcs]],
        distance[head[path_arcs]],
        ids[tail[path_arcs]],
        via[path_arcs],
    ]
    return pa.table(columns, ["id", "distance", "previous", "via"])


def _factorize_ids(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the distinct ids across all columns, then each column as indices into those ids."""
    encoded = pa.array(
        np.concatenate([ids.to_numpy() for ids in columns])
    ).dictionary_encode()
    split_points = np.cumsum([len(ids) for ids in columns[:-1]])
    return [
        encoded.dictionary.to_numpy(),
        *np.split(encoded.indices.to_numpy(), split_points),
    ]
