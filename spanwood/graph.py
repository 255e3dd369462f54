"""Graph data model: a vertex table and a table of directed, weighted edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.edges import is_usable

VERTEX_COLUMNS = {"id": "bigint"}
EDGE_COLUMNS = {"uid": "bigint", "src": "bigint", "dst": "bigint", "weight": "double"}


class GraphFormatError(ValueError):
    """Raised when an input folder or column is missing, or a column has the wrong type."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def check_columns(
    df: DataFrame, expected_types: dict[str, str], table_name: str
) -> None:
    """Validate the schema, raising ``GraphFormatError`` with every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column '{name}' is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column '{name}' ({dtype}) is missing"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise GraphFormatError(f"{table_name}: {'; '.join(errors)}")


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge as ``id``, including nulls and duplicates."""
    return edges.selectExpr("explode(array(src, dst)) AS id")


@dataclass(frozen=True)
class Graph:
    """Raw vertex and edge tables, which may contain invalid rows. Only the schema is validated."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        check_columns(self.vertices, VERTEX_COLUMNS, "vertices")
        check_columns(self.edges, EDGE_COLUMNS, "edges")

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph whose vertices are the endpoints of ``edges``."""
        check_columns(edges, EDGE_COLUMNS, "edges")
        return cls(endpoint_ids(edges).filter("id IS NOT NULL").distinct(), edges)

    def vertex_ids(self) -> DataFrame:
        """Return the distinct vertex ids from both the vertex table and the edge endpoints."""
        ids = self.vertices.select("id").union(endpoint_ids(self.edges))
        return ids.filter("id IS NOT NULL").distinct()

    def completed_vertices(self) -> DataFrame:
        """Return the vertex table plus a row with null attributes for each missing endpoint."""
        endpoints = endpoint_ids(self.edges).filter("id IS NOT NULL").distinct()
        missing_ids = endpoints.join(
            self.vertices.select("id").distinct(), "id", "left_anti"
        )
        columns = (
            F.col("id") if field.name == "id" else F.lit(None).cast(field.dataType)
            for field in self.vertices.schema
        )
        return self.vertices.union(missing_ids.select(*columns))

    def loose_ids(self) -> DataFrame:
        """Return a superset of the vertex ids that have no usable edge, possibly with duplicates.

        A union of these with a per-vertex result is much cheaper than joining it to ``vertex_ids``.
        """
        unusable_edges = self.edges.filter(~is_usable().eqNullSafe(True))
        return (
            self.vertices.select("id")
            .union(endpoint_ids(unusable_edges))
            .filter("id IS NOT NULL")
        )
