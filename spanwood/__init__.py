"""Minimum spanning forests and related algorithms for large weighted graphs on Spark."""

from spanwood.graph import Graph, GraphFormatError
from spanwood.operators.components import connected_components
from spanwood.operators.forest import (
    SpanningForest,
    minimum_spanning_forest,
    spanning_forest,
)
from spanwood.plans.scratch import scratch_scope
from spanwood.sources.graph_folder import read_graph, write_graph

__all__ = [
    "Graph",
    "GraphFormatError",
    "SpanningForest",
    "connected_components",
    "minimum_spanning_forest",
    "read_graph",
    "scratch_scope",
    "spanning_forest",
    "write_graph",
]
