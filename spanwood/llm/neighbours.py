"""Approximate nearest neighbour search by inner product, using LSH forests.

Each tree hashes a vector to a long bit string, one bit per random hyperplane, and keeps the hashes
sorted. A query descends to its longest common prefix, and then ascends in all trees at the same
depth until it has enough candidates, which are scored exactly. Based on Bawa, Condie and Ganesan,
"LSH forest: self-tuning indexes for similarity search", 2005.

Vectors are partitioned into shards of bounded size, each with its own forest, and every query block
is searched against every shard. Recall therefore does not drop as the table grows, and duplicate
vectors or ids do not cause skew. Hashes capture only direction, so shards are stratified by norm.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.llm.arrays import concat_ranges
from spanwood.plans.joins import lookup_join
from spanwood.plans.scratch import SizedTable, materialize

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
STRATUM_KEY = ("length", "norm_class")
CELL_KEY = (*STRATUM_KEY, "shard", "block")

HASH_BITS = 32
# Norms within a shard differ by a factor of at most the square root of two.
NORM_CLASSES_PER_DOUBLING = 2
HASH_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest index and search parameters.

    A query scores at least ``candidates`` of the roughly ``shard_rows`` vectors in each shard. The
    defaults reach a recall of 0.9 even on unstructured vectors. Clustered vectors need far fewer
    candidates.
    """

    trees: int = 128
    candidates: int = 6144
    shard_rows: int = 16384
    block_queries: int = 1024
    seed: int = 0


class PrefixForest:
    """LSH forest for one shard, stored as a sorted array of packed (tree index, hash) keys."""

    def __init__(self, points: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal(
            (points.shape[1], trees * HASH_BITS), np.float32
        )
        keys = self.keys_of(points).T
        rows = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, rows, axis=1).ravel()
        self._rows = rows.astype(np.int32).ravel()
        self._n_points = len(points)

    def keys_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's key in every tree."""
        directions = (points / abs(points).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        batches = np.array_split(directions, -(-len(points) // HASH_BATCH_SIZE))
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        hashes = bits.view(">u4").astype(np.int64)
        return hashes + (np.arange(hashes.shape[1]) << HASH_BITS)

    def candidates(self, keys: np.ndarray, min_rows: int) -> np.ndarray:
        """Return the rows under the longest prefix of ``keys`` with at least ``min_rows`` rows."""
        positions = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        heights = range(int((adjacent_keys ^ keys).min()).bit_length(), HASH_BITS)
        # Skip heights that have too few rows even before deduplicating across trees.
        n_skipped = bisect_left(
            heights, min_rows, key=lambda h: self._below(keys, h)[1].sum()
        )
        is_candidate = np.zeros(self._n_points, bool)
        for height in heights[n_skipped:] if min_rows < self._n_points else ():
            is_candidate[self._rows[concat_ranges(*self._below(keys, height))]] = True
            if np.count_nonzero(is_candidate) >= min_rows:
                return np.flatnonzero(is_candidate)
        return np.arange(self._n_points)

    def _below(self, keys: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's key range (start, length) matching all but the low ``height`` bits."""
        prefixes = keys >> height << height
        starts, ends = np.searchsorted(
            self._keys, prefixes[:, None] + [0, 1 << height]
        ).T
        return starts, ends - starts


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the top ``k`` ``vec_id``s found per ``query_id``, with ``rank`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision. Ranks start at 1, ties go to the smaller id, and a query never
    matches its own id. Only vectors of equal dimension are compared. Rows are dropped if their id
    is null, or their vector is null, empty or zero or has a null or non-finite component. A
    duplicate id counts once, with its best score.
    """
    points = filter_valid_vectors(vectors)
    probes = filter_valid_vectors(queries)
    cells = partition_into_cells(points, probes, settings).groupBy(*CELL_KEY)
    matches = cells.applyInArrow(
        lambda cell: _search(cell, k, settings), NEIGHBOUR_SCHEMA
    )
    # With unique ids there are no duplicate pairs, and the top-k limit precedes the only shuffle.
    if _has_duplicate_ids(points) or _has_duplicate_ids(probes):
        matches = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Return recall@k against an exhaustive search, or 1 if there are no true neighbours."""
    exact_settings = replace(settings, trees=1, candidates=2**62)
    exact = nearest_neighbours(vectors, queries, k, exact_settings).select(
        "query_id", "vec_id"
    )
    approximate = nearest_neighbours(vectors, queries, k, settings)
    joined = exact.join(approximate, exact.columns, "left")
    n_found, n_true = joined.agg(F.count("rank"), F.count("*")).first()
    return n_found / n_true if n_true else 1.0


def filter_valid_vectors(vectors: DataFrame) -> SizedTable:
    """Return the distinct valid rows, with ``length`` and ``norm_class`` added."""
    with_norms = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "size(embedding) AS length",
        "aggregate(embedding, 0D, (norm, x) -> hypot(norm, x)) AS norm",
    )
    valid = with_norms.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('Infinity')"
    )
    norm_class = F.round(NORM_CLASSES_PER_DOUBLING * F.log2("norm")).cast("int")
    return materialize(
        valid.withColumn("norm_class", norm_class).drop("norm").distinct()
    )


def partition_into_cells(
    points: SizedTable, probes: SizedTable, settings: ForestSettings
) -> DataFrame:
    """Replicate rows so each ``CELL_KEY`` pairs one shard of points with one block of queries.

    The ``asks`` column is true for query rows.
    """
    n_blocks = max(-(-probes.rows // settings.block_queries), 1)
    strata = points.df.groupBy(*STRATUM_KEY)
    strata = materialize(
        strata.agg(F.ceil(F.count("*") / settings.shard_rows).alias("n_shards"))
    )
    index_rows = lookup_join(points.df, strata.df, STRATUM_KEY, strata.rows).selectExpr(
        "*",
        _hash_bucket_expr("shard", "n_shards"),
        _explode_buckets_expr("block", f"{n_blocks}L"),
        "false AS asks",
    )
    query_rows = lookup_join(
        probes.df.drop("norm_class"), strata.df, "length", strata.rows
    ).selectExpr(
        "*",
        _hash_bucket_expr("block", f"{n_blocks}L"),
        _explode_buckets_expr("shard", "n_shards"),
        "true AS asks",
    )
    return index_rows.unionByName(query_rows)


def _has_duplicate_ids(vectors: SizedTable) -> bool:
    return vectors.df.select("vec_id").distinct().count() < vectors.rows


def _hash_bucket_expr(alias: str, n_buckets: str) -> str:
    return f"pmod(xxhash64(vec_id, embedding), {n_buckets}) AS {alias}"


def _explode_buckets_expr(alias: str, n_buckets: str) -> str:
    return f"explode(sequence(0L, {n_buckets} - 1)) AS {alias}"


def _search(cell: pa.Table, k: int, settings: ForestSettings) -> pa.Table:
    """Return the top ``k`` ids in the cell's shard for each query in its block."""
    shard = cell.filter(pc.invert(cell["asks"]))
    block = cell.filter(cell["asks"])
    empty_ids = np.empty(0, np.int64)
    results = [(empty_ids, empty_ids, np.empty(0))]
    if len(shard) and len(block):
        (ids, points), (query_ids, probes) = _to_ids_and_matrix(
            shard.sort_by("vec_id")
        ), _to_ids_and_matrix(block)
        forest = PrefixForest(points, settings.trees, settings.seed)
        points_f32 = _to_scaled_float32(points)
        # This many rows always contain k distinct ids, even with duplicates.
        min_rows = k + len(ids) - len(np.unique(ids))
        for query_id, probe, keys in zip(query_ids, probes, forest.keys_of(probes)):
            rows = forest.candidates(keys, max(settings.candidates, min_rows + 1))
            rows = rows[ids[rows] != query_id]
            rows = rows[
                _top_k_candidate_mask(
                    points_f32.take(rows, axis=0), _to_scaled_float32(probe), min_rows
                )
            ]
            # Unlike matmul, einsum rounds every row the same way, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", points[rows], probe)
            order = np.argsort(-scores, kind="stable")[:min_rows]
            _, first_indices = np.unique(ids[rows[order]], return_index=True)
            top_k = order[np.sort(first_indices)[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_scaled_float32(points: np.ndarray) -> np.ndarray:
    """Scale the points by a common factor so the largest norm is 1, and cast to float32."""
    points = points / abs(points).max()
    return (points / np.linalg.norm(points, axis=-1).max()).astype(np.float32)


def _top_k_candidate_mask(points: np.ndarray, probe: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the points that may be in the top ``k``, allowing for float32 rounding."""
    scores = points @ probe
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    return scores >= kth_score - 2 * (len(probe) + 2) * np.finfo(np.float32).eps


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
