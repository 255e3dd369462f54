"""Spanning forests under any total edge order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.edges import EDGE_ORDER
from spanwood.graph import EDGE_COLUMNS
from spanwood.operators.components import label_by_min_id
from spanwood.operators.contraction import Contraction, contract
from spanwood.operators.edges import deduplicate_edges
from spanwood.plans.ordering import SortOrder, flag_ranks, with_row_number
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize

FOREST_COLUMNS = ("uid", "lo", "hi", "weight")
FOREST_SCHEMA = "uid bigint, lo bigint, hi bigint, weight double"
LINK_ORDER = ("weight", "lo", "hi")


@dataclass(frozen=True)
class SpanningForest:
    """A computed forest: the ranked input edges and the contraction that selected from them."""

    ranked: SizedTable
    contraction: Contraction

    @property
    def spark(self) -> SparkSession:
        return self.ranked.df.sparkSession

    @property
    def edges(self) -> DataFrame:
        """The input rows that are in the forest, each with its ``rank`` in the edge order."""
        return self._marked.filter("_listed").drop("_listed")

    @property
    def round_seconds(self) -> list[float]:
        """The duration of each contraction round, in seconds."""
        return [metrics.seconds for metrics in self.contraction.rounds]

    @property
    def other_edges(self) -> DataFrame:
        """The ranked input rows that are not in the forest."""
        return self._marked.filter("NOT _listed").drop("_listed")

    @cached_property
    def _marked(self) -> DataFrame:
        ranks = SizedTable(self.contraction.forest_ranks(), self.contraction.n_vertices)
        return flag_ranks(self.ranked.df, ranks, "_listed")

    @cached_property
    def stored_edges(self) -> SizedTable:
        """``edges``, materialized once for operators that read them repeatedly."""
        return materialize(self.edges)

    @cached_property
    def components(self) -> SizedTable:
        """Each vertex ``id`` with its tree's smallest id (``component``) and ``size``."""
        return label_by_min_id(materialize(self.contraction.roots()), "root")

    @cached_property
    def ladders(self) -> SizedTable:
        """The nested fragments that contain each vertex ``id``; see ``Contraction.ladders``."""
        return self.contraction.ladders()

    def ladders_and_edges(self) -> list[SizedTable]:
        """Compute ``ladders`` and ``stored_edges`` concurrently."""
        return run_concurrently(
            self.spark, lambda: self.ladders, lambda: self.stored_edges
        )


def spanning_forest(
    edges: DataFrame, order: SortOrder, ends: Sequence[str] = ("lo", "hi")
) -> SpanningForest:
    """Build the forest of edges whose endpoints are not connected by edges earlier in ``order``.

    ``order`` must break all ties; pass an empty order to skip the sort if any forest is acceptable.
    ``ends`` are two SQL expressions of the same orderable type and must never be null or equal. See
    ``graph_scoped_endpoints`` for multiple graphs in one table. Edges are sorted once, after which
    a single bigint rank represents the order.
    """
    # Contiguous ranks take fewer bytes in every table that holds an edge or a fragment.
    ranked = with_row_number(edges, order, "rank")
    return SpanningForest(ranked, contract(to_contraction_input(ranked.df, ends)))


def minimum_spanning_forest(edges: DataFrame) -> SpanningForest:
    """The unique minimum spanning forest of stored edge rows; unusable rows are ignored."""
    return spanning_forest(deduplicate_edges(edges).select(*FOREST_COLUMNS), EDGE_ORDER)


def build_forest_from_edge_rows(edges: DataFrame) -> SpanningForest:
    """Build the minimum spanning forest, preserving each edge's stored direction."""
    order = "weight", F.least("src", "dst"), F.greatest("src", "dst"), "uid"
    deduplicated = deduplicate_edges(edges).select(*EDGE_COLUMNS)
    return spanning_forest(deduplicated, order, ends=("src", "dst"))


def maximum_spanning_forest(edges: DataFrame) -> SpanningForest:
    """Build the maximum spanning forest, breaking ties by smallest endpoints, then uid."""
    heaviest_first = F.desc("weight"), *EDGE_ORDER[1:]
    return spanning_forest(
        deduplicate_edges(edges).select(*FOREST_COLUMNS), heaviest_first
    )


def build_forests_per_graph(links: DataFrame, graph_col: str) -> DataFrame:
    """Return the minimum spanning forest edges of each graph identified by ``graph_col``.

    All graphs are processed in the same rounds, regardless of their number or size skew.
    """
    return spanning_forest(
        links, (*LINK_ORDER, graph_col), graph_scoped_endpoints(graph_col)
    ).edges.drop("rank")


def graph_scoped_endpoints(graph_col: str) -> tuple[str, str]:
    """Return endpoint expressions that use ``graph_col`` and the vertex id as a composite key."""
    return (
        f"struct({graph_col} AS graph, lo AS id)",
        f"struct({graph_col} AS graph, hi AS id)",
    )


def to_contraction_input(
    ranked: DataFrame, ends: Sequence[str] = ("lo", "hi")
) -> DataFrame:
    """Project ranked edges to the ``(a, b, rank)`` schema that a contraction expects."""
    return ranked.selectExpr(f"{ends[0]} AS a", f"{ends[1]} AS b", "rank")
