"""Approximate minimum spanning tree (MST) over vectors, without an all-pairs comparison.

Each iteration sorts the vectors along a few random space-filling curves, computes the exact MST of
overlapping windows on each curve, and takes the MST of those edges and the current tree. Later
iterations also do this with one representative per fragment of each contraction round, so that
near-duplicates cannot dominate a window.

Every tree edge is the outgoing edge of one fragment. These fragments are nested, so any spanning
tree has a distinct outgoing edge for each, and their true lightest outgoing edges sum to a lower
bound. Iteration stops once the tree is close enough to that bound.
"""

from __future__ import annotations

import logging
import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions import vectors as kernels
from spanwood.operators.edges import argmin
from spanwood.operators.forest import SpanningForest, spanning_forest
from spanwood.plans.joins import lookup_join, semi_join
from spanwood.plans.ordering import with_row_number
from spanwood.plans.scratch import SizedTable, materialize, scratch_scope

log = logging.getLogger(__name__)

TREE_COLUMNS = ("lo", "hi", "distance")
TREE_SCHEMA = "lo bigint, hi bigint, distance double"
WINDOW = 256
NUM_PROJECTIONS = 24
CURVES_PER_PASS = 4

# Accept a tree when its estimated excess over the bound is at most this fraction of the tolerance.
# The sample size caps the chance of accepting an out-of-tolerance tree at FAILURE_PROBABILITY.
ACCEPTANCE_RATIO = 0.6
FAILURE_PROBABILITY = 1e-6
PROBE_VALUES_PER_BATCH = 1 << 21


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return finite ``(id, vector)`` rows of the most common dimension (the smallest on a tie)."""
    finite_condition = (
        "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    )
    valid = embeddings.filter(f"size(vector) > 0 AND {finite_condition}")
    length_counts = valid.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return valid.filter(
        F.size("vector") == (most_common["length"] if most_common else 0)
    )


def build_embedding_tree(
    embeddings: DataFrame, tolerance: float, seed: int = 0
) -> DataFrame:
    """Build a tree over the valid vectors, at most ``1 + tolerance`` times the minimum length.

    Duplicate vectors are excluded from the search and attached to the copy with the smallest id by
    zero-length edges.
    """
    if tolerance <= 0:
        raise ValueError("the slack must be positive")
    vectors, duplicate_edges = _deduplicate_vectors(get_valid_vectors(embeddings))
    if vectors.rows < 2:
        return duplicate_edges
    random = np.random.default_rng(seed)
    max_excess_ratio = tolerance / (1 + tolerance)
    n_samples = (
        2
        * math.log(1 / FAILURE_PROBABILITY)
        / ((1 - ACCEPTANCE_RATIO) ** 2 * max_excess_ratio)
    )
    build_candidates = partial(
        _build_window_edges, vectors.df, *_compute_mean_and_stddev(vectors.df), random
    )
    edges = build_candidates(vectors.df.selectExpr("id", "0 AS level"))
    previous_tables = []
    while True:
        with scratch_scope(keep=True) as scratch_tables:
            distinct_edges = edges.groupBy("lo", "hi").agg(
                F.min("distance").alias("distance")
            )
            forest = spanning_forest(distinct_edges, ("distance", "lo", "hi"))
            for table in previous_tables:
                table.discard()
            tree = materialize(forest.edges, length="sum(distance)")
            excess, outgoing_edges = _estimate_excess_length(
                forest, tree, vectors, n_samples, int(random.integers(2**31))
            )
            length = tree.totals["length"]
            log.info("tree length %g, about %g above its lower bound", length, excess)
            if excess <= ACCEPTANCE_RATIO * max_excess_ratio * length:
                return tree.df.select(*TREE_COLUMNS).union(duplicate_edges)
            candidates = (
                build_candidates(_select_representatives(forest, tree, vectors)),
                tree.df,
                outgoing_edges,
            )
        edges = reduce(DataFrame.union, (df.select(*TREE_COLUMNS) for df in candidates))
        previous_tables = scratch_tables


def _deduplicate_vectors(vectors: DataFrame) -> tuple[SizedTable, DataFrame]:
    """Return the smallest-id row per vector hash, and zero-length edges to its duplicates."""
    digest_expr = "struct(xxhash64(vector), hash(vector)) AS digest"
    hashed = materialize(vectors.selectExpr("id", "vector", digest_expr)).df
    min_ids = materialize(hashed.groupBy("digest").agg(F.min("id").alias("first")))
    id_mapping = lookup_join(
        hashed.select("id", "digest"), min_ids.df, "digest", min_ids.rows
    )
    deduplicated = semi_join(
        hashed.drop("digest"), min_ids.df.selectExpr("first AS id"), min_ids.rows
    )
    duplicate_edges = id_mapping.filter("id != first").selectExpr(
        "first AS lo", "id AS hi", "0D AS distance"
    )
    return materialize(deduplicated), duplicate_edges


def _compute_mean_and_stddev(vectors: DataFrame) -> np.ndarray:
    """Compute the mean and population standard deviation of each coordinate."""
    by_coordinate = vectors.select(F.posexplode("vector")).groupBy("pos")
    return np.array(
        sorted(by_coordinate.agg(F.avg("col"), F.stddev_pop("col")).collect())
    ).T[1:]


def _build_window_edges(
    vectors: DataFrame,
    means: np.ndarray,
    deviations: np.ndarray,
    random: np.random.Generator,
    members: DataFrame,
) -> DataFrame:
    """Return the exact MST edges of each window of ``WINDOW + 1`` members on new random curves.

    Adjacent windows overlap by one member. ``members`` holds ``(id, level)`` rows, and each level
    occupies its own contiguous range of every curve.
    """
    directions = random.standard_normal((CURVES_PER_PASS, len(means), NUM_PROJECTIONS))
    scales = np.sqrt(deviations**2 @ directions**2)
    centres = means @ directions + random.uniform(-0.4, 0.4, scales.shape) * scales
    encode = partial(
        kernels.curve_keys, directions=directions, centres=centres, scales=scales
    )
    keys = vectors.mapInArrow(encode, "id bigint, curve bigint, key binary").join(
        members, "id"
    )
    positions = with_row_number(keys, ("curve", "level", "key", "id"), "place").df
    window_expr = (
        f"explode(array(place DIV {WINDOW}, (place + 1) DIV {WINDOW})) AS window"
    )
    windowed = positions.selectExpr("id", window_expr).distinct().join(vectors, "id")
    return windowed.groupBy("window").applyInArrow(kernels.window_tree, TREE_SCHEMA)


def _select_representatives(
    forest: SpanningForest, tree: SizedTable, vectors: SizedTable
) -> DataFrame:
    """Return ``(id, level)``: all vectors at level 0, then one core edge endpoint per fragment."""
    core_edges = (
        merges.df.filter("exit = fragment AND id < nearest").select(
            "exit", F.lit(level)
        )
        for level, merges in enumerate(forest.contraction.levels, start=1)
    )
    upper_levels = (
        reduce(DataFrame.union, core_edges).toDF("rank", "level").join(tree.df, "rank")
    )
    return vectors.df.selectExpr("id", "0 AS level").union(
        upper_levels.select("lo", "level")
    )


def _estimate_excess_length(
    forest: SpanningForest,
    tree: SizedTable,
    vectors: SizedTable,
    n_samples: float,
    seed: int,
) -> tuple[float, DataFrame]:
    """Return an unbiased estimate of the length above the bound, and the outgoing edges found.

    Edges are sampled in proportion to their length, so each represents at most ``1 / n_samples`` of
    the tree; longer edges are always included. Their fragments are compared with all other vectors.
    """
    probability = F.least(
        F.col("distance") * (n_samples / tree.totals["length"]), F.lit(1.0)
    )
    uniform_hash = F.pmod(F.xxhash64("lo", "hi", F.lit(seed)), 2**53) / 2**53
    sampled = tree.df.withColumn("chance", probability).filter(
        uniform_hash < F.col("chance")
    )
    selected_edges = (
        merges.df.filter("exit != fragment OR id < nearest").select(
            "exit", "id", F.lit(level)
        )
        for level, merges in enumerate(forest.contraction.levels)
    )
    selected_edges = reduce(DataFrame.union, selected_edges).toDF(
        "rank", "name", "level"
    )
    sampled = materialize(
        sampled.withColumnRenamed("distance", "length").join(selected_edges, "rank")
    )

    fragment_ids = forest.ladders.df.selectExpr(
        "id", "concat(array(id), fragments) AS names"
    )
    labelled_vectors = materialize(vectors.df.join(fragment_ids, "id")).df
    memberships = labelled_vectors.selectExpr(
        "id", "vector", "posexplode(names) AS (level, name)"
    )
    probes = lookup_join(
        memberships,
        sampled.df.select("rank", "name", "level"),
        ("level", "name"),
        sampled.rows,
    )
    probes = materialize(probes, n_values="sum(size(vector))")

    def search_batch(batch_id: int) -> DataFrame:
        batch_probes = probes.df.filter(
            F.pmod(F.xxhash64("id", "level"), n_batches) == batch_id
        ).toArrow()
        scan = partial(kernels.lightest_exits, probes=batch_probes)
        outgoing_edges = labelled_vectors.mapInArrow(
            scan, f"rank bigint, {TREE_SCHEMA}"
        )
        return materialize(
            argmin(outgoing_edges, ["rank"], ("distance", "lo", "hi"))
        ).df

    n_batches = math.ceil(probes.totals["n_values"] / PROBE_VALUES_PER_BATCH)
    outgoing_edges = reduce(DataFrame.union, map(search_batch, range(n_batches)))
    lightest = (
        outgoing_edges.groupBy("rank")
        .agg(F.min("distance").alias("distance"))
        .join(sampled.df, "rank")
    )
    return (
        lightest.selectExpr("sum((length - distance) / chance)").first()[0],
        outgoing_edges,
    )
