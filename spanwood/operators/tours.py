"""Path and subtree queries on a rooted forest, using Euler tours split into bounded *slices*.

Between the entry steps of two vertices, a tour has minimum depth at their lowest common ancestor
(Bender and Farach-Colton, "The LCA problem revisited", 2000). Three steps therefore identify a path
of any length, and no vertex needs to store its path from the root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions import tour_kernels
from spanwood.operators.trees import EXIT_STEP_EXPR
from spanwood.plans.joins import (
    materialize_if_large,
    cogroup_salted,
    lookup_join,
    lookup_endpoints,
    with_join_hint,
)
from spanwood.plans.limits import get_max_task_rows
from spanwood.plans.ordering import with_running_totals
from spanwood.plans.ranges import aggregate_ranges
from spanwood.plans.scratch import SizedTable, materialize

STEPS_PER_SLICE = 1 << 18
# Every finite double is a multiple of 2 ** -1074, and less than 2 ** 1024.
EXPONENTS = range(-1074, 1024, tour_kernels.DIGIT_BITS)


@dataclass(frozen=True)
class EulerTour:
    """The Euler tours of all trees, concatenated so that small trees share a slice.

    For weighted tours, each vertex's ``weight`` is split into digits, and ``units`` maps each digit
    name to its place value.
    """

    vertices: SizedTable
    slice_steps: int
    units: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, tree: SizedTable) -> EulerTour:
        """Build the tour from the output of ``root_forest``."""
        roots = tree.df.filter("enter = 0").select("root", "tree_size")
        end_offsets = with_running_totals(roots, ["root"], n_steps="2 * tree_size")
        start_offsets = end_offsets.df.selectExpr(
            "root", "n_steps - 2 * tree_size AS start"
        )
        tour_positions = lookup_join(
            tree.df, start_offsets, "root", end_offsets.rows
        ).selectExpr("id", "root", "via", "start + enter AS enter", "subtree_size")
        vertices = SizedTable(
            materialize_if_large(tour_positions, end_offsets.rows).df, tree.rows
        )
        return cls(
            vertices,
            min(
                STEPS_PER_SLICE, max(get_max_task_rows(tour_positions.sparkSession), 2)
            ),
        )

    def weighted(self, edges: SizedTable) -> EulerTour:
        """Return a copy with the ``weight`` of each vertex's parent edge, joined on ``rank``.

        Subtracting rounded distances from the root would lose precision for light paths below heavy
        edges. Weights are therefore split into integer digits, whose sums subtract exactly.
        """
        magnitude_expr = "if(abs(weight) = double('Infinity'), weight, double(floor(log2(abs(weight)))))"
        magnitudes = edges.df.selectExpr(f"collect_set({magnitude_expr})").first()[0]
        units = [magnitude for magnitude in magnitudes if math.isinf(magnitude)] + [
            math.ldexp(1.0, exponent)
            for exponent in EXPONENTS
            # A double has 53 bits of precision, and the logarithm may round across a power of two.
            if any(
                magnitude - 53 - tour_kernels.DIGIT_BITS < exponent <= magnitude + 1
                for magnitude in magnitudes
            )
        ]
        weights = with_join_hint(
            edges.df.selectExpr("rank AS via", "weight"), edges.rows
        )
        non_roots = self.vertices.df.join(weights, "via")
        roots = self.vertices.df.filter("via IS NULL").withColumn("weight", F.lit(0.0))
        digit_units = {
            f"digit_{index}": unit
            for index, unit in enumerate(sorted(units, reverse=True))
        }
        vertices = SizedTable(non_roots.unionByName(roots), self.vertices.rows)
        return replace(self, vertices=vertices, units=digit_units)

    def spans(
        self, pairs: DataFrame, endpoint_cols: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Return entry steps ``first`` and ``last`` for pairs of distinct vertices in one tree."""
        x, y = endpoint_cols
        tour_positions = self.vertices.df.select("id", "root", "enter")
        pair_positions = lookup_endpoints(
            pairs.select(*keep, x, y), tour_positions, endpoint_cols, self.vertices.rows
        )
        return pair_positions.filter(
            f"{x}_root <=> {y}_root AND NOT {x}_enter <=> {y}_enter"
        ).selectExpr(
            *keep,
            f"least({x}_enter, {y}_enter) AS first",
            f"greatest({x}_enter, {y}_enter) AS last",
        )

    def paths(self, spans: SizedTable, key: Sequence[str]) -> DataFrame:
        """Return ``n_hops``, ``path_weight`` and the LCA step ``top`` per unique span ``key``."""
        sum_cols = ["depth", *self.units]
        low_cols = [*(f"low_{name}" for name in sum_cols), "step"]
        minima = materialize(self._lowest_points(spans.df, key)).df
        total_exprs = {name: f"ends_{name}" for name in sum_cols}
        slices = with_running_totals(minima.filter("whole"), ["slice"], **total_exprs)
        offset_exprs = (f"{name} - ends_{name} AS {name}" for name in sum_cols)
        slice_offsets = slices.df.selectExpr("slice", *offset_exprs)
        slice_minima = slices.df.withColumns(
            {
                f"low_{name}": F.expr(f"low_{name} + {name} - ends_{name}")
                for name in sum_cols
            }
        )
        interior_minima = self._lowest_between(
            spans, slice_minima.withColumn("middle", F.struct(*low_cols))
        )

        boundary_minima = lookup_join(
            minima.filter("NOT whole"), slice_offsets, "slice", slices.rows
        ).withColumns(
            {f"low_{name}": F.expr(f"low_{name} + {name}") for name in sum_cols}
        )
        span_stats = boundary_minima.groupBy(*key).agg(
            F.expr("min(slice) + 1 AS first"),
            F.expr("max(slice) - 1 AS last"),
            F.struct(
                *(F.min_by(name, "low_depth").alias(name) for name in low_cols)
            ).alias("side"),
            *(
                F.expr(f"sum(ends_{name} + n_ends * {name}) AS {name}")
                for name in sum_cols
            ),
        )
        lca_candidates = lookup_join(
            span_stats,
            interior_minima.df,
            ["first", "last"],
            interior_minima.rows,
            "left",
            costly_rows=True,
        )
        lca = F.expr("if(middle.low_depth < side.low_depth, middle, side)")
        path_sums = {
            name: F.col(name) - 2 * F.col(f"top.low_{name}") for name in sum_cols
        }
        weight_terms = (
            F.when(path_sums[name] != 0, path_sums[name] * unit).otherwise(0.0)
            for name, unit in self.units.items()
        )
        return lca_candidates.withColumn("top", lca).select(
            *key,
            path_sums["depth"].alias("n_hops"),
            sum(weight_terms, F.lit(0.0)).alias("path_weight"),
            F.col("top.step").alias("top"),
        )

    def subtree_totals(self, step_amounts: DataFrame) -> DataFrame:
        """Sum the integer ``amount`` over every ``step`` in the subtree below each edge ``via``.

        Edges whose sum is zero may be omitted.
        """
        step_totals = step_amounts.groupBy("step").agg(F.sum("amount").alias("amount"))
        sliced = materialize(step_totals).df.selectExpr(
            f"step DIV {self.slice_steps} AS slice", "*"
        )
        amounts = sliced.select("slice", "amount").union(
            self._slices().selectExpr("slice", "0L")
        )
        slice_totals = amounts.groupBy("slice").agg(F.sum("amount").alias("amount"))
        slice_offsets = with_running_totals(
            slice_totals, ["slice"], total="amount"
        ).df.selectExpr("slice", f"slice * {self.slice_steps} - 1", "total - amount")
        vertices = self._sliced("via").groupBy("slice")
        cogrouped = sliced.union(slice_offsets).groupBy("slice").cogroup(vertices)
        kernel = partial(tour_kernels.subtree_shares, length=self.slice_steps)
        partial_sums = cogrouped.applyInArrow(kernel, "via bigint, amount bigint")
        return partial_sums.groupBy("via").agg(F.sum("amount").alias("amount"))

    @property
    def _n_slices(self) -> int:
        return math.ceil(2 * self.vertices.rows / self.slice_steps)

    def _slices(self) -> DataFrame:
        return self.vertices.df.sparkSession.range(self._n_slices).toDF("slice")

    def _sliced(self, *columns: str) -> DataFrame:
        """Assign each vertex to its entry ``slice``, and also to its exit slice if that differs."""
        entry_slice, exit_slice = (
            f"({step}) DIV {self.slice_steps}" for step in ("enter", EXIT_STEP_EXPR)
        )
        slice_expr = (
            f"explode(array_distinct(array({entry_slice}, {exit_slice}))) AS slice"
        )
        return self.vertices.df.selectExpr(
            "enter", "subtree_size", *columns, slice_expr
        )

    def _lowest_points(self, spans: DataFrame, key: Sequence[str]) -> DataFrame:
        """Find the minimum-depth step in each ``whole`` slice and each span's boundary segments."""
        length = self.slice_steps
        slice_expr = f"explode(array_distinct(array(first DIV {length}, last DIV {length}))) AS slice"
        endpoint_exprs = (
            f"if({name} DIV {length} = slice, {name}, NULL) AS {name}"
            for name in ("first", "last")
        )
        segments = spans.selectExpr("*", slice_expr).selectExpr(
            *key, "slice", "false AS whole", *endpoint_exprs
        )
        last_step_expr = f"(slice + 1) * {length} - 1 AS last"
        full_slices = self._slices().selectExpr("*", "true AS whole", last_step_expr)
        segments = segments.unionByName(full_slices, allowMissingColumns=True)

        keep = [*key, "slice", "whole"]
        sum_cols = (
            f"{prefix}_{name}"
            for name in ("depth", *self.units)
            for prefix in ("low", "ends")
        )
        schema = segments.selectExpr(
            *keep, *(f"0L AS {name}" for name in ("step", "n_ends", *sum_cols))
        ).schema
        kernel = partial(
            tour_kernels.lowest_points, length=length, units=self.units, keep=keep
        )
        vertices = self._sliced("weight") if self.units else self._sliced()
        return cogroup_salted(segments, vertices, "slice").applyInArrow(kernel, schema)

    def _lowest_between(self, spans: SizedTable, slices: DataFrame) -> SizedTable:
        """Find the minimum ``middle`` over each span's interior slices, ``first`` to ``last``."""
        ranges = spans.df.selectExpr(
            f"first DIV {self.slice_steps} + 1 AS first",
            f"last DIV {self.slice_steps} - 1 AS last",
        )
        distinct_ranges = ranges.distinct().withColumn("line", F.lit(0))
        points = slices.selectExpr(
            "0 AS line", "slice AS position", f"{self._n_slices}L AS span", "middle"
        )
        range_minima = aggregate_ranges(
            distinct_ranges, points, ["first", "last"], middle="min"
        )
        return materialize_if_large(range_minima, min(spans.rows, self._n_slices**2))
