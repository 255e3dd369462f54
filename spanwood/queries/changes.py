"""Queries that apply the ``edge_changes`` change feed to the main graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.jobs.link_store import LinkStore
from spanwood.operators.changes import weekly_forests
from spanwood.plans.scratch import new_output_folder
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import LINKS_CTE
from spanwood.sources.tables import read_edge_table, read_table


@query
def merge_edge_changes(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Write the links to ``output``, merge the change feed in batches and return the result."""
    store = LinkStore(spark, output or new_output_folder(spark, "links"))
    store.start(read_edge_table(spark, tables))
    store.merge_backlog(read_table(spark, tables, "edge_changes"), batches)
    return store.links()


MERGED_LINKS_SQL = f"""
WITH {LINKS_CTE},
deciding AS (
    SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, weight, change_id, op
    FROM edge_changes
    WHERE changed_at IS NOT NULL AND src <> dst
      AND (op = 'delete' OR op = 'upsert' AND NOT isnan(weight))
    QUALIFY row_number() OVER (PARTITION BY lo, hi ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT lo, hi, weight, change_id FROM deciding WHERE op = 'upsert'
UNION ALL SELECT lo, hi, weight, NULL FROM links ANTI JOIN deciding USING (lo, hi)
"""


@query
def weekly_forest_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum spanning forest's size and cost at the end of each week with changes."""
    return weekly_forests(
        read_edge_table(spark, tables), read_table(spark, tables, "edge_changes")
    )
