"""Test spanning forests on small hand-computed graphs and edge-case topologies."""

from __future__ import annotations

import random
from itertools import pairwise
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators import (
    components,
    embeddings,
    estimates,
    fragments,
    steiner,
    trees,
)
from spanwood.operators.contraction import Contraction
from spanwood.operators.edges import total_weight
from spanwood.operators.forest import to_contraction_input, minimum_spanning_forest
from spanwood.plans import limits
from spanwood.queries import clusters, derived_graphs, forests, profile
from spanwood.queries.trees import forest_tour, rooted_forest
from spanwood.sources.tables import read_edge_table
from tests import brute_force, made_up
from tests.brute_force import basics, bounds
from tests.brute_force.clusters import density_clusters
from tests.support import assert_rows_equal, create_edge_df

HAND_COMPUTED_CASES = {
    "equal weights close no cycle": (
        [(0, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0)],
        [0, 2],
        2.0,
    ),
    "one direction is enough": ([(1, 3, 1.0), (2, 3, 5.0), (1, 2, 2.0)], [0, 2], 3.0),
    "ids beyond a double's precision": (
        [(2**53, 1, 0.5), (2**53 + 1, 1, 0.5)],
        [0, 1],
        1.0,
    ),
    "infinite weights": ([(7, 8, inf), (8, 9, inf), (7, 9, 1.0)], [0, 2], inf),
    "zero has one sign": (
        [(1, 3, -0.0), (2, 3, -0.0), (1, 2, 0.0), (1, 2, -0.0)],
        [0, 2],
        0.0,
    ),
    "unusable rows": (
        [(0, 1, 1.0), (1, 2, None), (0, 2, nan), (None, 2, 1.0)],
        [0],
        1.0,
    ),
    "lightest parallel row": ([(0, 1, 2.0), (1, 0, -inf), (0, 1, -inf)], [1], -inf),
    "only a lone vertex": ([(5, 5, 0.1)], [], 0.0),
}


@pytest.mark.parametrize(
    ("links", "uids", "total"), HAND_COMPUTED_CASES.values(), ids=HAND_COMPUTED_CASES
)
def test_forest_matches_hand_computed_result(spark, links, uids, total):
    forest = minimum_spanning_forest(create_edge_df(spark, links)).stored_edges.df
    assert sorted(row.uid for row in forest.collect()) == uids
    assert tuple(total_weight(forest).first()) == (len(uids), total)


def test_forest_is_invariant_to_direction_duplicates_and_partitioning(
    spark, odd_tables, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    edges = read_edge_table(spark, odd_tables)
    reversed_edges = edges.selectExpr("uid", "dst AS src", "src AS dst", "weight")
    duplicates = edges.filter("uid BETWEEN 0 AND 10000").withColumn(
        "uid", F.col("uid") + 20_000
    )
    forest = minimum_spanning_forest(duplicates.union(reversed_edges).repartition(13))
    assert_rows_equal(
        forest.edges.drop("rank"),
        basics.to_edge_rows(basics.forest(basics.read_valid_edges(odd_tables))),
    )


def test_long_path_with_increasing_weights_merges_in_one_round(spark):
    edges = create_edge_df(spark, [(i - 1, i, float(i)) for i in range(1, 5001)])
    metrics = fragments.collect_round_metrics(Graph.from_edges(edges))
    assert_rows_equal(metrics.drop("seconds"), [(1, 5000, 1, 0)])
    assert metrics.first().seconds > 0


def test_components_of_shuffled_path_and_star_centered_on_max_id(spark):
    path = random.Random(0).sample(range(-200, 200), 400)
    links = [(*pair, 1.0) for pair in pairwise(path)] + [
        (999, i, 1.0) for i in range(500, 600)
    ]
    actual = components.connected_components(
        Graph.from_edges(create_edge_df(spark, links))
    )
    star = [(id_, 500) for id_ in [*range(500, 600), 999]]
    assert_rows_equal(actual, [(id_, -200) for id_ in path] + star)


def test_rooting_handles_hub_spanning_many_slices(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(trees, "SLICE_BITS", 3)
    for query in (rooted_forest, forest_tour):
        brute_force.check_query_result(
            query.__name__, query(spark, odd_tables), odd_tables
        )


def test_dendrogram_handles_merge_chain_spanning_many_slices(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("spanwood.operators.clusters.SLICE_BITS", 3)
    merges = clusters.single_linkage_dendrogram(spark, odd_tables)
    brute_force.check_query_result("single_linkage_dendrogram", merges, odd_tables)


def test_dense_graph_is_sparsified_between_rounds(spark, settings):
    settings({limits.TASK_ROWS_KEY: 400})
    rng = random.Random(0)
    links = [
        (rng.randrange(300), rng.randrange(300), rng.random()) for _ in range(9000)
    ]
    forest = minimum_spanning_forest(create_edge_df(spark, links))
    contraction = Contraction.begin(to_contraction_input(forest.ranked.df))
    assert contraction.remainder.rows <= 400 < contraction.rounds[0].n_edges_left
    expected = basics.forest(
        basics.valid_edges_from_rows((uid, *link) for uid, link in enumerate(links))
    )
    assert_rows_equal(forest.edges.drop("rank"), basics.to_edge_rows(expected))


def test_component_estimate_is_within_tolerance_with_early_stopping(
    spark, sample_tables
):
    estimate = profile.approx_component_count(spark, sample_tables, tolerance=0.03)
    bounds.approx_component_count(estimate.collect(), sample_tables, tolerance=0.03)


def test_component_estimate_counts_small_components_that_converge_early(spark):
    path = random.Random(0).sample(range(3400), 3400)
    links = [(*endpoints, 1.0) for endpoints in pairwise(path)]
    links += [(-id_, -id_ - 1, 1.0) for id_ in range(1, 1000, 2)]
    graph = Graph.from_edges(create_edge_df(spark, links))
    estimate = estimates.estimate_component_count(graph, tolerance=0.01).first()
    assert tuple(estimate) == (4400, pytest.approx(501, abs=44))


def test_weight_estimate_uses_fewer_rounds_with_higher_tolerance(
    spark, larger_tables, caplog
):
    caplog.set_level("INFO", "spanwood")
    n_rounds = []
    for tolerance in (0.015, 0.05):
        caplog.clear()
        estimate = profile.approx_forest_weight(spark, larger_tables, tolerance)
        bounds.approx_forest_weight(estimate.collect(), larger_tables, tolerance)
        n_rounds.append(caplog.text.count("contracted along"))
    assert n_rounds[0] > n_rounds[1]


def test_steiner_tree_on_grid_with_few_terminals_advances_multiple_hops_per_sweep(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    side = 60
    sweeps = []
    original_shortest = steiner._shortest
    monkeypatch.setattr(
        steiner, "_shortest", lambda paths: sweeps.append(1) or original_shortest(paths)
    )
    links = [(id_, id_ + 1) for id_ in range(side**2) if (id_ + 1) % side]
    links += [(id_, id_ + side) for id_ in range(side**2 - side)]
    rows = {
        "graph_edges": [
            (uid, *link, rng.choice([0, 1, 2, 3.5])) for uid, link in enumerate(links)
        ],
        "vertex_labels": [
            (id_, None, None) for id_ in (0, side - 1, side**2 - side // 2)
        ],
    }
    tables = made_up.write_tables(tmp_path, rows)
    bounds.approx_steiner_forest(
        forests.approx_steiner_forest(spark, tables).collect(), tables
    )
    assert len(sweeps) < side // 4


@pytest.mark.parametrize(
    "spread", [0.0, 1e-3, 0.3], ids=["copies", "near copies", "clusters"]
)
def test_embedding_tree_is_within_bound_with_few_distinct_vectors_per_window(
    spark, tmp_path, monkeypatch, spread
):
    monkeypatch.setattr(embeddings, "WINDOW", 16)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((400, 20)).repeat(16, axis=0) + rng.normal(
        0, spread, (6400, 20)
    )
    tables = made_up.write_tables(
        tmp_path, {"embeddings": list(enumerate(points.tolist()))}
    )
    tree = derived_graphs.approx_embedding_tree(spark, tables)
    bounds.approx_embedding_tree(tree.collect(), tables)


@pytest.mark.parametrize("weight", [1.7976931348623157e308, -1e300, 1e-300, 1.0])
def test_weight_estimate_handles_extreme_magnitudes(spark, weight):
    edges = create_edge_df(spark, [(1, 2, weight), (2, 3, 0.0), (3, 4, -inf)])
    assert tuple(estimates.estimate_forest_weight(edges).first()) == (
        2,
        pytest.approx(weight, rel=0.015, abs=0),
    )


def test_density_clusters_are_selected_from_deeply_nested_branches(
    spark, sample_tables
):
    actual = clusters.density_clusters(
        spark, sample_tables, neighbours=1, min_size=2
    ).collect()
    assert_rows_equal(actual, density_clusters(sample_tables, neighbours=1, min_size=2))
    assert len({row.cluster_id for row in actual}) > 20
