"""Test the per-cell array kernels against plain Python on random graphs."""

from __future__ import annotations

import random

import pyarrow as pa

from spanwood.functions import kernels
from tests.brute_force import basics
from tests.brute_force.basics import Edge
from tests.made_up import EDGE_CASE_IDS


def generate_random_graphs() -> list[list[Edge]]:
    """Generate graphs ranging from one edge to dense multigraphs, with unique ranks as weights."""
    rng, graphs = random.Random(0), []
    for n_edges in range(1, 150):
        ids = EDGE_CASE_IDS + list(range(1, rng.randrange(1, 120)))
        ranks = rng.sample(range(2**40), n_edges)
        graphs.append([Edge(rank, *sorted(rng.sample(ids, 2))) for rank in ranks])
    return graphs


def create_arrow_table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table(list(zip(*rows))[: len(names)], names)


def test_forest_edges_match_kruskal():
    for edges in generate_random_graphs():
        columns = (
            kernels.forest_edges(create_arrow_table(edges, ["rank", "a", "b"]))
            .to_pydict()
            .values()
        )
        assert sorted(zip(*columns)) == sorted(
            (e.lo, e.hi, e.weight) for e in basics.forest(edges)
        )


def test_relax_arcs_returns_shortest_distances_and_predecessor_arcs():
    for edges in generate_random_graphs():
        arcs = [(e.lo, e.hi, float(e.weight % 4), via) for via, e in enumerate(edges)]
        sources = [(edges[0].lo, 9.0), (edges[0].lo, 1.0)]
        cell = create_arrow_table(arcs, ["tail", "head", "weight", "via"])
        paths = kernels.relax_arcs(
            cell, create_arrow_table(sources, ["id", "distance"])
        ).to_pydict()
        distances = dict(sources) | dict(zip(paths["id"], paths["distance"]))
        assert all(
            distances[head] <= distances[t] + w
            for t, head, w, _ in arcs
            if t in distances
        )
        for id_, distance, previous, via in zip(*paths.values()):
            assert arcs[via] == (previous, id_, distance - distances[previous], via)
