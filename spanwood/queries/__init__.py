"""Built-in queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant with a DuckDB
reference implementation. The tests check that both produce the same result.
"""

from spanwood.queries import (
    adjacency,
    changes,
    clusters,
    derived_graphs,
    edges,
    forests,
    groups,
    learning,
    pairs,
    profile,
    rewrites,
    trees,
)
from spanwood.queries.catalog import QUERIES

__all__ = [
    "QUERIES",
    "adjacency",
    "changes",
    "clusters",
    "derived_graphs",
    "edges",
    "forests",
    "groups",
    "learning",
    "pairs",
    "profile",
    "rewrites",
    "trees",
]
