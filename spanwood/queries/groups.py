"""Group-level graph queries based on the vertex-to-group mapping in ``vertex_groups``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import groups
from spanwood.plans.scratch import SizedTable
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import EDGE_ORDER, VALID_EDGES_CTE, build_forest_ctes
from spanwood.sources.tables import read_edge_table, read_table

_INTER_GROUP_EDGES_CTE = """
sites AS (
    SELECT id, min(group_id) AS group_id FROM vertex_groups
    WHERE id IS NOT NULL AND group_id IS NOT NULL GROUP BY id
),
crossing AS (
    SELECT uid, a.group_id AS src_group, b.group_id AS dst_group, weight
    FROM graph_edges JOIN sites a ON a.id = src JOIN sites b ON b.id = dst
    WHERE a.group_id <> b.group_id
)"""


def _read_edges_and_groups(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, SizedTable]:
    assignments = read_table(spark, tables, "vertex_groups")
    return read_edge_table(spark, tables), groups.build_group_map(assignments)


@query
def contract_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return inter-group edges with their endpoints replaced by group IDs."""
    inter_group_edges = groups.get_inter_group_edges(
        *_read_edges_and_groups(spark, tables)
    )
    return inter_group_edges.select("uid", "src_group", "dst_group", "weight")


EDGES_BETWEEN_GROUPS_SQL = f"WITH {_INTER_GROUP_EDGES_CTE} SELECT * FROM crossing"


@query
def lightest_exit_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return each group's size and its minimum-weight edge to another group."""
    return groups.get_lightest_outgoing_edges(*_read_edges_and_groups(spark, tables))


LIGHTEST_EXIT_PER_GROUP_SQL = f"""
WITH {_INTER_GROUP_EDGES_CTE},
exits AS (
    SELECT * FROM (
        SELECT src_group AS group_id, dst_group AS other_group, weight, uid FROM crossing
        UNION ALL SELECT dst_group, src_group, weight, uid FROM crossing
    ) WHERE NOT isnan(weight)
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY weight, other_group, uid) = 1
)
SELECT group_id, n_members, other_group, weight, uid
FROM (SELECT group_id, count(*) AS n_members FROM sites GROUP BY group_id)
LEFT JOIN exits USING (group_id)
"""


@query
def group_backbone_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the original edges that form a minimum spanning forest over the groups."""
    return groups.build_backbone_forest(*_read_edges_and_groups(spark, tables))


BACKBONE_FOREST_SQL = f"""
WITH RECURSIVE {_INTER_GROUP_EDGES_CTE}, {VALID_EDGES_CTE},
joining AS (
    SELECT uid, least(src_group, dst_group) AS lo, greatest(src_group, dst_group) AS hi,
           src, dst, usable.weight
    FROM crossing JOIN usable USING (uid)
),
{build_forest_ctes("joining", EDGE_ORDER)}
SELECT uid, lo AS lo_group, hi AS hi_group, src, dst, weight FROM forest
"""


@query
def forest_within_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a minimum spanning forest within each group."""
    return groups.build_intra_group_forests(*_read_edges_and_groups(spark, tables))


FORESTS_WITHIN_GROUPS_SQL = f"""
WITH RECURSIVE {_INTER_GROUP_EDGES_CTE}, {VALID_EDGES_CTE},
inside AS (
    SELECT a.group_id, uid, lo, hi, weight
    FROM usable JOIN sites a ON a.id = lo JOIN sites b ON b.id = hi WHERE a.group_id = b.group_id
),
{build_forest_ctes("inside", EDGE_ORDER)}
SELECT * FROM forest
"""
