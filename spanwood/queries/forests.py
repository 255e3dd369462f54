"""Queries for the main graph's spanning forest and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwood.jobs import forests
from spanwood.jobs.resumable import ResumableForest
from spanwood.operators import audits, forest, fragments, steiner, variants
from spanwood.plans.scratch import new_output_folder
from spanwood.queries.catalog import query
from spanwood.queries.common_sql import (
    EDGE_ORDER,
    LINK_ORDER,
    LINKS_CTE,
    VALID_EDGES_CTE,
    build_forest_ctes,
)
from spanwood.sources.tables import read_edge_table, read_graph_tables, read_table


@query
def spanning_forest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the minimum spanning forest to ``output`` as a graph and return its edge rows."""
    output = output or new_output_folder(spark, "forest")
    forests.write_forest(read_graph_tables(spark, tables), output)
    return spark.read.parquet(f"{output}/edges")


FOREST_ROWS_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {build_forest_ctes("usable", EDGE_ORDER)}
SELECT uid, src, dst, weight FROM forest
"""


@query
def spanning_forest_restart(
    spark: SparkSession, tables: str, output: str | None = None, pause_after: int = 1
) -> DataFrame:
    """Compute the forest in two runs: stop after ``pause_after`` checkpoints, then resume."""
    output = output or new_output_folder(spark, "resumed-forest")
    for max_steps in (pause_after, None):
        edges = read_edge_table(spark, tables)
        ResumableForest(edges, f"{output}/progress", f"{output}/forest").run(max_steps)
    return spark.read.parquet(f"{output}/forest")


FOREST_EDGES_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {build_forest_ctes("usable", EDGE_ORDER)}
SELECT uid, lo, hi, weight FROM forest
"""


@query
def forest_round_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return forest and graph size metrics per contraction round. Timings are only logged."""
    return fragments.collect_round_metrics(read_graph_tables(spark, tables)).drop(
        "seconds"
    )


@query
def maximum_spanning_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the maximum spanning forest, for weights that represent capacity or similarity."""
    return forest.maximum_spanning_forest(read_edge_table(spark, tables)).edges.drop(
        "rank"
    )


MAXIMUM_FOREST_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {build_forest_ctes("usable", "weight DESC, lo, hi, uid")}
SELECT uid, lo, hi, weight FROM forest
"""


@query
def forest_with_pinned_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pinned edges plus the minimum-cost edges needed to span the graph."""
    pinned_edges = read_table(spark, tables, "pinned_edges")
    return variants.build_forest_with_pinned_edges(
        read_edge_table(spark, tables), pinned_edges
    )


COMPLETED_NETWORK_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE},
marked AS (SELECT *, EXISTS (FROM pinned_edges p WHERE p.uid = usable.uid) AS pinned FROM usable),
{build_forest_ctes("marked", f"pinned DESC, {EDGE_ORDER}")}
SELECT uid, lo, hi, weight, pinned FROM marked WHERE pinned OR uid IN (SELECT uid FROM forest)
"""


@query
def backup_forests(spark: SparkSession, tables: str, layers: int = 3) -> DataFrame:
    """Build edge-disjoint forests that match graph connectivity after ``layers - 1`` links fail."""
    return variants.build_layered_forests(read_edge_table(spark, tables), layers)


THREE_FOREST_LAYERS_SQL = f"""
WITH RECURSIVE {LINKS_CTE}, {build_forest_ctes("links", LINK_ORDER, "main")},
unused AS (FROM links ANTI JOIN main USING (lo, hi)), {build_forest_ctes("unused", LINK_ORDER, "spare")},
rest AS (FROM unused ANTI JOIN spare USING (lo, hi)), {build_forest_ctes("rest", LINK_ORDER, "reserve")}
SELECT *, 1 AS layer FROM main UNION ALL SELECT *, 2 FROM spare UNION ALL SELECT *, 3 FROM reserve
"""


@query
def mutual_reachability_forest(
    spark: SparkSession, tables: str, neighbours: int = 3
) -> DataFrame:
    """Return the mutual reachability forest, which penalizes sparse regions to resist noise."""
    reachability_forest = variants.mutual_reachability_forest(
        read_edge_table(spark, tables), neighbours
    )
    return reachability_forest.edges.drop("rank")


REACHABILITY_FOREST_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
cores AS (
    SELECT id, list_max(min(weight, 3)) AS core
    FROM (SELECT unnest([lo, hi]) AS id, weight FROM links) GROUP BY id
),
reaches AS (
    SELECT lo, hi, weight, greatest(weight, a.core, b.core) AS reach
    FROM links JOIN cores a ON a.id = lo JOIN cores b ON b.id = hi
),
{build_forest_ctes("reaches", "reach, lo, hi")}
SELECT * FROM forest
"""


@query
def forest_repair(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the forest to ``output``, repair it to exclude retired edges and return the changes."""
    edges = read_edge_table(spark, tables)
    table = forests.forest_table(
        spark, output or new_output_folder(spark, "repaired-forest")
    )
    forests.store_forest(edges, table)
    return forests.repair_forest(
        table, edges, read_table(spark, tables, "retired_edges")
    )


FOREST_CHANGES_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE}, {build_forest_ctes("usable", EDGE_ORDER)},
remaining AS (FROM usable ANTI JOIN retired_edges USING (uid)),
{build_forest_ctes("remaining", EDGE_ORDER, "repaired")}
SELECT uid, lo, hi, weight, 'removed' AS change_kind FROM forest ANTI JOIN repaired USING (uid)
UNION ALL SELECT uid, lo, hi, weight, 'added' FROM repaired ANTI JOIN forest USING (uid)
"""


@query
def plan_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each proposed plan is valid, acyclic, spanning and of minimum weight."""
    plans = read_table(spark, tables, "edge_plans")
    return audits.audit_plans(read_edge_table(spark, tables), plans)


@query
def approx_steiner_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Return a 2-approximate Steiner forest with the labelled vertices as terminals."""
    terminals = read_table(spark, tables, "vertex_labels")
    return steiner.steiner_forest(read_edge_table(spark, tables), terminals)
