"""Test that path operators use Euler tour slices without storing each vertex's root path."""

from __future__ import annotations

import random
from collections import Counter
from math import inf

from spanwood.graph import Graph
from spanwood.operators import paths
from spanwood.operators.forest import minimum_spanning_forest
from spanwood.plans import limits
from spanwood.plans.scratch import scratch_scope
from tests.support import assert_rows_equal, create_edge_df

PAIR_SCHEMA = "pair_id bigint, src bigint, dst bigint"
# Two deep trees, rooted at vertices 0 and 60.
PARENTS = {
    id_: max(id_ - 1 - id_ * id_ % 5, id_ // 60 * 60) for id_ in range(80) if id_ % 60
}


def find_path_edges(src: int | None, dst: int | None) -> set[int] | None:
    """Return the child vertex ID of each edge between two vertices, or None if no path exists."""
    if src not in range(80) or dst not in range(80) or src // 60 != dst // 60:
        return None
    child_ids = set()
    while src != dst:
        child_ids.add(max(src, dst))
        src, dst = min(src, dst), PARENTS[max(src, dst)]
    return child_ids


def build_vertex_pairs() -> list[tuple]:
    rng = random.Random(0)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(300)]
    pairs += [
        (3, 50),
        (3, 50),
        (50, 3),
        (7, 7),
        (None, 1),
        (1, 99),
        (99, 99),
        *PARENTS.items(),
    ]
    return [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]


def has_array_columns(tables) -> bool:
    return any("array" in dtype for table in tables for _, dtype in table.df.dtypes)


def test_sums_edge_loads_across_slices_without_path_arrays(spark, settings):
    settings({limits.TASK_ROWS_KEY: 16})
    edges_df = create_edge_df(
        spark, [(id_, parent, 1.0) for id_, parent in PARENTS.items()]
    )
    loads = Counter(
        id_
        for _, *endpoints in build_vertex_pairs()
        for id_ in find_path_edges(*endpoints) or ()
    )
    with scratch_scope() as scratch_tables:
        pairs_df = spark.createDataFrame(build_vertex_pairs(), PAIR_SCHEMA)
        result_df = paths.compute_edge_loads(
            minimum_spanning_forest(edges_df), pairs_df
        )
        assert_rows_equal(
            result_df.select("hi", "n_routes"), [(id_, loads[id_]) for id_ in PARENTS]
        )
    assert not has_array_columns(scratch_tables)


def test_path_weights_stay_exact_below_extreme_edges_without_path_arrays(
    spark, settings
):
    settings({limits.TASK_ROWS_KEY: 16})
    weights = {id_: id_ / 7 - 3 for id_ in PARENTS} | {
        1: -1e300,
        5: -1e18,
        75: inf,
        79: -inf,
    }
    weights[40] = 5e-324
    edges_df = create_edge_df(
        spark, [(id_, parent, weights[id_]) for id_, parent in PARENTS.items()]
    )
    with scratch_scope() as scratch_tables:
        pairs_df = spark.createDataFrame(build_vertex_pairs(), PAIR_SCHEMA)
        actual = sorted(
            paths.compute_pair_paths(Graph.from_edges(edges_df), pairs_df).collect()
        )
    expected_paths = [
        find_path_edges(*endpoints) for _, *endpoints in build_vertex_pairs()
    ]
    expected = [
        (
            (pair_id, None, None)
            if path is None
            else (pair_id, len(path), sum(map(weights.get, path), 0.0))
        )
        for pair_id, path in enumerate(expected_paths)
    ]
    assert_rows_equal(actual, expected)
    assert actual[-len(PARENTS) :] == expected[-len(PARENTS) :]
    assert not has_array_columns(scratch_tables)
