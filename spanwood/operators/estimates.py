"""Low-cost estimates with documented error bounds, for sizing a job before running it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spanwood.functions.edges import is_finite
from spanwood.graph import Graph
from spanwood.operators.components import iter_hooking_rounds, isolated_vertices
from spanwood.operators.contraction import Contraction
from spanwood.operators.edges import links, get_valid_edges
from spanwood.plans.ordering import with_row_number
from spanwood.plans.overlap import run_concurrently

# 2^15 registers give a standard error of 0.6%.
SKETCH_BITS = 15
QUANTILE_ACCURACY = 20_000

# Log-scale weight buckets: 24 per power of two, covering all positive and negative doubles.
BUCKETS_PER_OCTAVE = 24
ROUNDING_ERROR = 0.015
LEAST_EXPONENT, GREATEST_EXPONENT = -1075, 1024
ZERO_BUCKET = (GREATEST_EXPONENT - LEAST_EXPONENT) * BUCKETS_PER_OCTAVE
POSITION_BITS = 63 - (2 * ZERO_BUCKET).bit_length()


def estimate_size(edges: DataFrame) -> DataFrame:
    """Return exact ``n_usable`` and HLL estimates of distinct endpoints and links in one pass."""
    endpoint_sketch = f"hll_union(hll_sketch_agg(lo, {SKETCH_BITS}), hll_sketch_agg(hi, {SKETCH_BITS}))"
    return get_valid_edges(edges).selectExpr(
        "count(*) AS n_usable",
        f"hll_sketch_estimate({endpoint_sketch}) AS ends_estimate",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(lo, hi), {SKETCH_BITS})) AS links_estimate",
    )


def estimate_weight_quantiles(
    edges: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate valid weight percentiles in one pass, with relative rank error about 1 / 20,000."""
    probabilities = [percentile / 100 for percentile in percentiles]
    weights = F.percentile_approx("weight", probabilities, QUANTILE_ACCURACY).alias(
        "weights"
    )
    summary = get_valid_edges(edges).agg(weights, F.count("*").alias("n_edges"))
    quantiles = F.arrays_zip(F.lit(list(percentiles)), "weights")
    return summary.select(
        F.inline(quantiles).alias("percent_point", "weight"), "n_edges"
    )


def find_hub_vertices(edges: DataFrame, min_fraction: float) -> DataFrame:
    """Find all vertices incident to at least ``min_fraction`` of the valid edges, in one pass.

    Vertices below half that threshold are never returned. A frequent-items sketch with ``m``
    counters has an error of at most 3.5 / m of the endpoint count. It is sized to keep the error in
    ``degree_estimate`` within ``min_fraction / 4`` of the edge count.
    """
    n_counters = math.ceil(3.5 * 2 / (min_fraction / 4))
    max_hubs = math.ceil(2 / (min_fraction / 2))
    endpoints = get_valid_edges(edges).selectExpr("explode(array(lo, hi)) AS id")
    sketch = endpoints.selectExpr(
        f"approx_top_k(id, {max_hubs}, {n_counters}) AS frequent",
        "count(*) / 2 AS n_rows",
    )
    candidates = sketch.selectExpr(
        "inline(frequent) AS (id, degree_estimate)", "n_rows"
    )
    is_hub = F.col("degree_estimate") >= 0.75 * min_fraction * F.col("n_rows")
    return candidates.filter(is_hub).drop("n_rows")


def estimate_component_count(graph: Graph, tolerance: float) -> DataFrame:
    """Return ``n_vertices`` and the component count to within ``tolerance * n_vertices``.

    Each vertex hooked to a leader reduces the count by one. Hooking stops once assuming half of the
    remaining possible merges is within tolerance. This takes about log2(1 / tolerance) rounds,
    regardless of graph size.
    """
    linked_vertices, n_merged = None, 0
    for hooking in iter_hooking_rounds(get_valid_edges(graph.edges)):
        linked_vertices = linked_vertices or hooking.leaders
        n_merged += hooking.leaders.rows - hooking.n_leaders
        max_merges_left = min(hooking.n_leaders, hooking.remainder.rows)
        if max_merges_left - max_merges_left // 2 <= tolerance * linked_vertices.rows:
            break
    n_vertices = (
        linked_vertices.rows + isolated_vertices(graph, linked_vertices).count()
    )
    estimate = n_vertices - n_merged - max_merges_left // 2
    return graph.edges.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{n_vertices}L AS n_vertices", f"{estimate}L AS components_estimate"
    )


def estimate_forest_weight(
    edges: DataFrame, tolerance: float = ROUNDING_ERROR
) -> DataFrame:
    """Count the valid finite-weight edges and estimate their minimum spanning forest weight.

    ``tolerance`` bounds the error as a fraction of the sum of the forest's absolute weights.
    Bucketing the weights accounts for ``ROUNDING_ERROR`` of it. The buckets form the high bits of
    the ranks, which avoids a sort and a lookup. The remaining tolerance allows early stopping.
    """
    if tolerance < ROUNDING_ERROR:
        raise ValueError(f"the tolerance must be at least {ROUNDING_ERROR}")
    remaining_tolerance = (tolerance - ROUNDING_ERROR) / (1 + ROUNDING_ERROR)
    finite_edges = edges.filter(is_finite("weight"))
    bucket = f"floor((log2(abs(weight)) - {LEAST_EXPONENT}) * {BUCKETS_PER_OCTAVE})"
    signed_bucket = (
        f"if(weight = 0, 0, bigint(sign(weight)) * least({bucket}, {ZERO_BUCKET - 1}))"
    )
    rank_expr = f"shiftleft({ZERO_BUCKET} + {signed_bucket}, {POSITION_BITS}) + position AS rank"
    ranked = with_row_number(links(finite_edges), (), "position").df.selectExpr(
        "lo AS a", "hi AS b", rank_expr
    )

    def estimate_weight() -> float:
        contraction = Contraction.begin(ranked)
        while (
            bounds := _compute_weight_bounds(contraction)
        ).doubt > remaining_tolerance * bounds.absolute:
            previous = contraction
            contraction = contraction.advance()
            previous.remainder.discard()
        return bounds.estimate

    estimate, n_edges = run_concurrently(
        edges.sparkSession, estimate_weight, get_valid_edges(finite_edges).count
    )
    return edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(n_edges).cast("bigint").alias("n_edges"),
        F.lit(estimate).alias("weight_estimate"),
    )


def _compute_weight_bounds(contraction: Contraction) -> Row:
    """Return a weight ``estimate``, its error bound ``doubt``, and the ``absolute`` weight so far.

    Each edge still to be selected connects a different fragment to its parent, so a fragment
    contributes either zero or a weight between its minimum and maximum edge weights.
    """

    def decode_weight(rank_expr: str) -> str:
        signed_bucket = f"(shiftright({rank_expr}, {POSITION_BITS}) - {ZERO_BUCKET})"
        exponent = (
            f"(abs({signed_bucket}) + 0.5D) / {BUCKETS_PER_OCTAVE} + {LEAST_EXPONENT}"
        )
        return f"sign({signed_bucket}) * pow(2, {exponent})"

    endpoints = contraction.remainder.df.selectExpr(
        "explode(array(a, b)) AS id", "rank"
    )
    remaining_bounds = endpoints.groupBy("id").agg(
        F.expr(f"least({decode_weight('min(rank)')}, 0) AS low"),
        F.expr(f"greatest({decode_weight('max(rank)')}, 0) AS high"),
    )
    selected_bounds = contraction.forest_ranks().selectExpr(
        decode_weight("rank"), decode_weight("rank")
    )
    return (
        remaining_bounds.drop("id")
        .union(selected_bounds)
        .selectExpr(
            "coalesce(sum(low / 2 + high / 2), 0D) AS estimate",
            "coalesce(sum(high / 2 - low / 2), 0D) AS doubt",
            "coalesce(sum(if(low = high, abs(low), 0)), 0D) AS absolute",
        )
        .first()
    )
