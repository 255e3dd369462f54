"""Queries that filter, deduplicate and aggregate the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import directions, edges
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import VALID_EDGES_CTE
from spanwood.sources.tables import read_edge_table, read_table


@query
def drop_self_loops(spark: SparkSession, tables: str) -> DataFrame:
    """Drop self-loops, including those that mark isolated vertices."""
    return edges.drop_self_loops(read_edge_table(spark, tables))


DROP_SELF_LOOPS_SQL = "SELECT uid, src, dst, weight FROM graph_edges WHERE src <> dst"


@query
def forward_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return edges with ``src < dst``, i.e. half of a graph stored in both directions."""
    return edges.forward_edges(read_edge_table(spark, tables))


FORWARD_EDGES_SQL = "SELECT uid, src, dst, weight FROM graph_edges WHERE src < dst"


@query
def canonical_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate edges by unordered endpoint pair, keeping the minimum-weight row."""
    return edges.canonicalize_edges(read_edge_table(spark, tables))


CANONICAL_EDGES_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT lo, hi, min(weight) AS weight, first(uid ORDER BY weight, uid) AS uid, count(*) AS n_rows
FROM usable GROUP BY lo, hi
"""


@query
def edge_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Assign unique, consecutive ranks to edges by weight, breaking ties deterministically."""
    return edges.rank_edges(read_edge_table(spark, tables))


EDGE_RANKS_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT uid, lo, hi, weight, row_number() OVER (ORDER BY weight, lo, hi, uid) AS edge_rank
FROM usable
"""


@query
def lightest_out_edge(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vertex's minimum-weight outgoing edge."""
    return edges.get_lightest_out_edges(read_edge_table(spark, tables))


LIGHTEST_OUT_EDGE_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT src, dst, weight, uid FROM usable
QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight, dst, uid) = 1
"""


@query
def fetch_plan_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the edges of each named plan by ``uid``."""
    plans = read_table(spark, tables, "edge_plans").select("plan_name", "uid").dropna()
    plan_edges = edges.lookup_edges_by_uid(read_edge_table(spark, tables), plans)
    return plan_edges.select("plan_name", "uid", "src", "dst", "weight")


FETCH_PLAN_EDGES_SQL = """
SELECT DISTINCT plan_name, uid, src, dst, weight
FROM edge_plans JOIN graph_edges USING (uid) WHERE plan_name IS NOT NULL
"""


@query
def reciprocal_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pair edges with their reverse edges and identify the heavier edge of each pair."""
    return directions.reciprocal_pairs(read_edge_table(spark, tables))


RECIPROCAL_PAIRS_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT up.src, up.dst, up.uid AS uid1, up.weight AS weight1, down.uid AS uid2,
       down.weight AS weight2, if(up.weight < down.weight, down.uid, up.uid) AS uid_to_delete
FROM usable up JOIN usable down ON up.src = down.dst AND up.dst = down.src
WHERE up.src < up.dst
"""


@query
def break_two_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid edges, keeping only the lower-weight direction of each link."""
    return directions.break_two_cycles(read_edge_table(spark, tables))


BREAK_TWO_CYCLES_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT uid, src, dst, weight FROM usable
WHERE uid NOT IN (SELECT uid_to_delete FROM ({RECIPROCAL_PAIRS_SQL}))
"""


@query
def symmetry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return links that are stored in only one direction or whose weight differs by direction."""
    return directions.asymmetric_links(read_edge_table(spark, tables))


SYMMETRY_AUDIT_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT lo, hi, min(weight) FILTER (src < dst) AS weight_up,
       min(weight) FILTER (src > dst) AS weight_down,
       if(count(DISTINCT src) = 1, 'one_way', 'unequal') AS problem
FROM usable GROUP BY lo, hi HAVING weight_up IS DISTINCT FROM weight_down
"""
