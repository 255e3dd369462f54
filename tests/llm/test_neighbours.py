"""Tests for nearest neighbour search, checked against brute-force matrix multiplication."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from spanwood.llm import queries
from spanwood.llm.neighbours import (
    CELL_KEY,
    ForestSettings,
    PrefixForest,
    partition_into_cells,
    measure_recall,
    nearest_neighbours,
    filter_valid_vectors,
)
from tests.brute_force.basics import group_by_key
from tests.llm.corpus import read_column_by_id, create_dataframe, with_clashing_columns
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def create_vector_df(spark, points: np.ndarray):
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    return spark.createDataFrame(table)


def compute_recall(neighbours_df, points: np.ndarray, query_ids, k: int = 20) -> float:
    """Validate ranks and scores, and return recall@k. IDs must be row indices into ``points``."""
    neighbours_by_query = group_by_key(
        (row[0], row[1:]) for row in neighbours_df.collect()
    )
    n_correct = 0
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        ranks, ids, scores = map(list, zip(*sorted(neighbours)))
        exact_scores = points @ points[query_id]
        exact_scores[query_id] = -inf
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[ids], rel=1e-12)
        n_correct += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return n_correct / (k * len(neighbours_by_query))


def test_recall_on_sample_vectors(spark, larger_tables):
    vectors = read_column_by_id(larger_tables, "embeddings", "embedding")
    points = np.array([vectors[id_] for id_ in range(len(vectors))])
    actual = queries.nearest_embeddings(spark, larger_tables)
    assert compute_recall(actual, points, range(0, len(points), 20)) >= 0.9


@pytest.mark.parametrize(
    ("n_points", "spread"), [(16_000, 0.0), (30_000, 0.0), (30_000, 0.2)]
)
def test_recall_on_random_vectors_with_varying_norms(spark, n_points, spread):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((n_points, 64))
    points *= (
        rng.lognormal(0, spread, (n_points, 1))
        / np.linalg.norm(points, axis=1)[:, None]
    )
    vectors = create_vector_df(spark, points)
    actual = nearest_neighbours(vectors, vectors.filter("vec_id < 150"), k=20)
    assert compute_recall(actual, points, range(150)) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((200, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    forest = PrefixForest(points, trees=32, seed=0)
    candidates = [forest.candidates(keys, 60) for keys in forest.keys_of(points[::20])]
    assert (
        min(map(len, candidates)) >= 60
        and np.mean([len(rows) for rows in candidates]) < 150
    )
    assert (
        np.mean(
            [(rows // 20 == cluster).sum() for cluster, rows in enumerate(candidates)]
        )
        > 19
    )


def test_measured_recall_matches_brute_force_reference(spark, as_if_huge):
    points = np.random.default_rng(2).standard_normal((900, 16))
    vectors = create_vector_df(spark, points)
    query_vectors = vectors.filter("vec_id < 40")
    low_recall_settings = ForestSettings(
        trees=2, candidates=1, shard_rows=200, block_queries=16
    )
    recall = compute_recall(
        nearest_neighbours(vectors, query_vectors, 5, low_recall_settings),
        points,
        range(40),
        k=5,
    )
    assert 0 < recall < 1 and measure_recall(
        vectors, query_vectors, 5, low_recall_settings
    ) == pytest.approx(recall)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = create_vector_df(
        spark, np.tile(np.random.default_rng(3).standard_normal(37), (500, 1))
    )
    settings = ForestSettings(trees=4, candidates=1, shard_rows=100)
    actual = nearest_neighbours(vectors, vectors.filter("vec_id = 1"), 3, settings)
    assert_rows_equal(actual.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [inf, nan],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    rows += [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (2, [-2.0, 1.0]), (2, [-3.0, 1.0])]
    vectors = with_clashing_columns(create_dataframe(spark, VECTOR_SCHEMA, rows))
    assert_rows_equal(
        nearest_neighbours(vectors, vectors, k=20), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    )


@pytest.mark.parametrize("shard_rows", [20, 1000])
def test_returns_k_neighbours_when_ids_have_multiple_vectors(spark, shard_rows):
    points = np.random.default_rng(4).integers(1, 30, (120, 6)).astype(float)
    ids = np.arange(120) % 12
    vectors = create_dataframe(spark, VECTOR_SCHEMA, zip(ids.tolist(), points.tolist()))
    expected = []
    for query_id in (0, 1):
        scores = points[ids == query_id] @ points.T
        max_scores = {
            id_: scores[:, ids == id_].max().item()
            for id_ in range(12)
            if id_ != query_id
        }
        nearest = sorted(max_scores, key=lambda id_: (-max_scores[id_], id_))[:8]
        expected += [
            (query_id, rank, id_, max_scores[id_])
            for rank, id_ in enumerate(nearest, 1)
        ]
    settings = ForestSettings(trees=2, shard_rows=shard_rows)
    assert_rows_equal(
        nearest_neighbours(vectors, vectors.filter("vec_id < 2"), 8, settings), expected
    )


def test_distributes_skewed_id_across_cells(spark):
    points = np.random.default_rng(5).standard_normal((1500, 8))
    vectors = create_vector_df(spark, points / np.linalg.norm(points, axis=1)[:, None])
    skewed_vectors = filter_valid_vectors(
        vectors.selectExpr("if(vec_id < 500, 0, vec_id) AS vec_id", "embedding")
    )
    cells = partition_into_cells(
        skewed_vectors,
        skewed_vectors,
        ForestSettings(shard_rows=100, block_queries=100),
    )
    assert (
        cells.groupBy(*CELL_KEY, "asks").count().agg({"count": "max"}).first()[0] < 150
    )
