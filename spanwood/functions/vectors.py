"""Vectorized kernels for one Arrow batch or one fixed-size window of ``(id, vector)`` rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

DISTANCE_BATCH_SIZE = 1 << 22


def curve_keys(
    batches: Batches, directions: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> Batches:
    """Compute each vector's Z-order ``key`` per ``curve`` by interleaving its projections' bits."""
    for batch in filter(len, batches):
        points = _to_matrix(batch["vector"])
        for curve, (direction, centre, scale) in enumerate(
            zip(directions, centres, scales)
        ):
            normalized = 0.5 + np.arctan2(points @ direction - centre, scale) / np.pi
            quantized = (normalized * 0xFFFF).astype(">u2").view(np.uint8)
            bits = (
                np.unpackbits(quantized)
                .reshape(*normalized.shape, 16)
                .transpose(0, 2, 1)
            )
            keys = pa.array(
                map(bytes, np.packbits(bits.reshape(len(points), -1), axis=1))
            )
            curves = np.full(len(points), curve)
            yield pa.record_batch([batch["id"], curves, keys], ["id", "curve", "key"])


def window_tree(window: pa.Table) -> pa.Table:
    """Return a window's exact minimum spanning tree as ``(lo, hi, distance)`` edges, using Prim."""
    ids = window["id"].to_numpy()
    points = _to_matrix(window["vector"].combine_chunks())
    sq_dist = _squared_distances(points, points)
    nearest = np.zeros(len(ids), int)
    min_sq_dist = np.full(len(ids), np.inf)
    current = 0
    for _ in range(len(ids) - 1):
        sq_dist[:, current] = min_sq_dist[current] = np.inf
        nearest[sq_dist[current] < min_sq_dist] = current
        np.minimum(min_sq_dist, sq_dist[current], out=min_sq_dist)
        current = min_sq_dist.argmin()
    endpoints = np.sort([ids, ids[nearest]], axis=0)
    distance = np.linalg.norm(points - points[nearest], axis=1)
    return pa.table(
        {"lo": endpoints[0], "hi": endpoints[1], "distance": distance}
    ).filter(endpoints[0] != endpoints[1])


def lightest_exits(batches: Batches, probes: pa.Table) -> Batches:
    """Yield each probe's ``rank`` and its edge to the nearest vector outside its fragment.

    Only the current partition is searched. A probe's fragment is identified by ``name`` and
    ``level``; a vector's ``names`` lists its fragment at every level.
    """
    probe_points = _to_matrix(probes["vector"].combine_chunks())
    levels = probes["level"].to_numpy()
    fragment_ids = probes["name"].to_numpy()
    min_distance = np.full(len(probes), np.inf)
    nearest = np.zeros(len(probes), np.int64)
    chunk_size = max(DISTANCE_BATCH_SIZE // len(probes), 1)
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        points = _to_matrix(chunk["vector"])
        point_fragments = chunk["names"].flatten().to_numpy().reshape(len(chunk), -1)
        same_fragment = point_fragments.T[levels] == fragment_ids[:, None]
        best_idx = np.where(
            same_fragment, np.inf, _squared_distances(probe_points, points)
        ).argmin(axis=1)
        distance = np.linalg.norm(probe_points - points[best_idx], axis=1)
        closer = (distance < min_distance) & ~same_fragment.all(axis=1)
        min_distance[closer], nearest[closer] = (
            distance[closer],
            chunk["id"].to_numpy()[best_idx[closer]],
        )
    lo, hi = np.sort([probes["id"].to_numpy(), nearest], axis=0)
    outgoing_edges = {
        "rank": probes["rank"].to_numpy(),
        "lo": lo,
        "hi": hi,
        "distance": min_distance,
    }
    yield pa.record_batch(outgoing_edges).filter(min_distance < np.inf)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = left - left[0], right - left[0]
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
