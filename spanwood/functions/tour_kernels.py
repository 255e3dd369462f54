"""Vectorized kernels for one size-bounded slice of an Euler tour; see ``operators/tours.py``."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough that summing digits along paths of billions of edges does not overflow 64 bits.
DIGIT_BITS = 30


def lowest_points(
    pieces: pa.Table,
    vertices: pa.Table,
    length: int,
    units: dict[str, float],
    keep: list[str],
) -> pa.Table:
    """Return each range's minimum-depth ``step``, with slice prefix sums there and at its bounds.

    Each row of ``pieces`` is a range from ``first`` to ``last``. A null bound means that the range
    extends beyond the slice on that side.
    """
    start = pieces["slice"][0].as_py() * length
    entry_step, exit_step = _entry_exit_steps(vertices, start)
    has_entry = entry_step >= 0
    has_exit = exit_step < length

    def compute_prefix_sums(values: np.ndarray) -> np.ndarray:
        deltas = np.zeros(length, np.int64)
        deltas[entry_step[has_entry]], deltas[exit_step[has_exit]] = (
            values[has_entry],
            -values[has_exit],
        )
        return deltas.cumsum()

    first = pieces["first"].fill_null(start).to_numpy() - start
    last = pieces["last"].fill_null(start + length - 1).to_numpy() - start
    has_first, has_last = (
        pieces[bound].is_valid().to_numpy() for bound in ("first", "last")
    )
    depths = compute_prefix_sums(np.ones(len(vertices), np.int64))
    min_step = _range_minima(depths * length + np.arange(length), first, last) % length

    columns = {name: pieces[name] for name in keep}
    columns |= {
        "step": min_step + start,
        "n_ends": has_first.astype(np.int64) + has_last,
    }
    for name in ("depth", *units):
        sums = (
            compute_prefix_sums(_weight_digits(vertices["weight"], units[name]))
            if name in units
            else depths
        )
        columns[f"low_{name}"] = sums[min_step]
        columns[f"ends_{name}"] = sums[first] * has_first + sums[last] * has_last
    return pa.table(columns)


def subtree_shares(marks: pa.Table, vertices: pa.Table, length: int) -> pa.Table:
    """Return this slice's contribution to the subtree sum of ``amount`` for each edge ``via``.

    The contribution is the prefix sum before the exit step minus that before the entry step.
    Steps in other slices count as zero, and zero contributions are omitted. A row of ``marks`` at
    the step just before the slice holds the total of all earlier steps.
    """
    start = (marks if len(marks) else vertices)["slice"][0].as_py() * length
    entry_step, exit_step = _entry_exit_steps(vertices, start)
    prefix_sums = np.zeros(length + 1, np.int64)
    prefix_sums[marks["step"].to_numpy() - start + 1] = marks["amount"].to_numpy()
    prefix_sums = np.append(prefix_sums.cumsum()[:length], 0)
    partial_sums = (
        prefix_sums[np.minimum(exit_step, length)]
        - prefix_sums[np.maximum(entry_step, -1)]
    )
    return pa.table({"via": vertices["via"], "amount": partial_sums}).filter(
        pa.array(partial_sums != 0)
    )


def _entry_exit_steps(vertices: pa.Table, start: int) -> tuple[np.ndarray, np.ndarray]:
    entry_step = vertices["enter"].to_numpy() - start
    return entry_step, entry_step + 2 * vertices["subtree_size"].to_numpy() - 1


def _weight_digits(weights: pa.ChunkedArray, unit: float) -> np.ndarray:
    """Return each weight's signed digit at place value ``unit``, a power of two or +/- infinity."""
    values = weights.to_numpy()
    if math.isinf(unit):
        return (values == unit).astype(np.int64)
    finite = np.where(np.isfinite(values), values, 0.0)
    return (np.fmod(finite, unit * (1 << DIGIT_BITS)) / unit).astype(np.int64)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using two overlapping power-of-two windows."""
    minima = np.empty(len(first), np.int64)
    lengths = last - first + 1
    width = 1
    while width <= lengths.max():
        mask = (width <= lengths) & (lengths < 2 * width)
        minima[mask] = np.minimum(values[first[mask]], values[last[mask] - width + 1])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
