"""Validate each query against a SQL reference, a Python reference, or its stated error bound."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from spanwood.queries import (
    QUERIES,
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
from tests import brute_force
from tests.support import assert_matches_sql

SQL_REFERENCES = {
    forests.spanning_forest: forests.FOREST_ROWS_SQL,
    forests.spanning_forest_restart: forests.FOREST_EDGES_SQL,
    forests.maximum_spanning_forest: forests.MAXIMUM_FOREST_SQL,
    forests.forest_with_pinned_edges: forests.COMPLETED_NETWORK_SQL,
    forests.backup_forests: forests.THREE_FOREST_LAYERS_SQL,
    forests.mutual_reachability_forest: forests.REACHABILITY_FOREST_SQL,
    forests.forest_repair: forests.FOREST_CHANGES_SQL,
    groups.group_backbone_forest: groups.BACKBONE_FOREST_SQL,
    groups.forest_within_groups: groups.FORESTS_WITHIN_GROUPS_SQL,
    derived_graphs.supplier_part_forest: derived_graphs.SUPPLIER_PART_FOREST_SQL,
    edges.drop_self_loops: edges.DROP_SELF_LOOPS_SQL,
    edges.forward_edges: edges.FORWARD_EDGES_SQL,
    edges.canonical_edges: edges.CANONICAL_EDGES_SQL,
    edges.edge_ranks: edges.EDGE_RANKS_SQL,
    edges.lightest_out_edge: edges.LIGHTEST_OUT_EDGE_SQL,
    edges.fetch_plan_edges: edges.FETCH_PLAN_EDGES_SQL,
    edges.reciprocal_pairs: edges.RECIPROCAL_PAIRS_SQL,
    edges.break_two_cycles: edges.BREAK_TWO_CYCLES_SQL,
    edges.symmetry_audit: edges.SYMMETRY_AUDIT_SQL,
    profile.graph_profile: profile.GRAPH_PROFILE_SQL,
    profile.complete_vertex_set: profile.COMPLETE_VERTEX_SET_SQL,
    profile.vertex_degrees: profile.VERTEX_DEGREES_SQL,
    rewrites.validate_graph: rewrites.QUARANTINED_EDGES_SQL,
    rewrites.remove_retired_edges: rewrites.REMAINING_EDGES_SQL,
    groups.contract_edges: groups.EDGES_BETWEEN_GROUPS_SQL,
    groups.lightest_exit_per_group: groups.LIGHTEST_EXIT_PER_GROUP_SQL,
    clusters.connected_components: clusters.CONNECTED_COMPONENTS_SQL,
    clusters.threshold_clusters: clusters.THRESHOLD_CLUSTERS_SQL,
    pairs.pair_connectivity: pairs.PAIR_CONNECTIVITY_SQL,
    changes.merge_edge_changes: changes.MERGED_LINKS_SQL,
}

QUERIES_WITH_PYTHON_REFERENCE = [
    forests.spanning_forest,
    forests.spanning_forest_restart,
    forests.forest_round_metrics,
    forests.maximum_spanning_forest,
    forests.forest_with_pinned_edges,
    forests.backup_forests,
    forests.mutual_reachability_forest,
    forests.forest_repair,
    forests.plan_audit,
    forests.approx_steiner_forest,
    adjacency.adjacency_rejects,
    adjacency.adjacency_vertices,
    adjacency.adjacency_forests,
    adjacency.claimed_totals_check,
    adjacency.export_adjacency_files,
    rewrites.symmetrize_graph,
    rewrites.contraction_round,
    rewrites.largest_component_graph,
    profile.approx_graph_size,
    profile.approx_weight_quantiles,
    profile.approx_hub_vertices,
    profile.approx_component_count,
    profile.approx_forest_weight,
    groups.group_backbone_forest,
    groups.forest_within_groups,
    clusters.component_summary,
    clusters.lightest_edge_roots,
    clusters.fragment_hierarchy,
    clusters.threshold_sweep,
    clusters.split_into_clusters,
    clusters.single_linkage_dendrogram,
    clusters.density_clusters,
    clusters.min_size_districts,
    clusters.vertex_outlier_scores,
    trees.rooted_forest,
    trees.forest_tour,
    trees.tree_diameters,
    trees.replacement_edges,
    trees.non_forest_slack,
    trees.optimal_links,
    trees.link_detours,
    trees.bridge_links,
    trees.bridge_free_zones,
    trees.cut_vertices,
    pairs.pair_bottlenecks,
    pairs.pair_forest_paths,
    pairs.forest_edge_loads,
    pairs.pair_first_connected,
    derived_graphs.supplier_part_forest,
    derived_graphs.nation_trade_forest,
    derived_graphs.approx_embedding_tree,
    changes.weekly_forest_history,
    learning.seeded_forest_labels,
    learning.learn_cut_threshold,
    learning.predict_vertex_labels,
    learning.predict_link_weights,
]

# Together, these queries cover every execution plan normally reserved for large inputs.
LARGE_PLAN_QUERIES = [
    edges.reciprocal_pairs,
    edges.break_two_cycles,
    edges.edge_ranks,
    forests.forest_round_metrics,
    clusters.connected_components,
    clusters.single_linkage_dendrogram,
    adjacency.adjacency_forests,
    trees.replacement_edges,
    forests.approx_steiner_forest,
]

# Error bound and accuracy checks need more than a few hundred rows to be meaningful.
LARGER_TABLE_QUERIES = [
    forests.spanning_forest,
    profile.approx_graph_size,
    profile.approx_weight_quantiles,
    profile.approx_hub_vertices,
    learning.predict_vertex_labels,
    learning.predict_link_weights,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_matches_reference(spark, query, tables_dir):
    result_df = query(spark, tables_dir)
    if query in SQL_REFERENCES:
        assert_matches_sql(result_df, SQL_REFERENCES[query], tables_dir)
    if query in QUERIES_WITH_PYTHON_REFERENCE:
        brute_force.check_query_result(query.__name__, result_df, tables_dir)


@pytest.fixture
def checked(spark, side_by_side):
    """Return a function that validates the test's ``query`` on a directory of input tables."""
    return lambda tables_dir: side_by_side(
        lambda query: assert_matches_reference(spark, query, tables_dir)
    )


def test_every_query_has_a_reference():
    assert {*SQL_REFERENCES, *QUERIES_WITH_PYTHON_REFERENCE} == set(QUERIES.values())


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^- \*\*(\w+)", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )


@parametrize_queries(QUERIES.values())
def test_matches_reference_on_edge_cases(checked, odd_tables, query):
    checked(odd_tables)


@parametrize_queries(SQL_REFERENCES)
def test_matches_reference_on_sample_tables(checked, sample_tables, query):
    checked(sample_tables)


@parametrize_queries(LARGER_TABLE_QUERIES)
def test_matches_reference_on_larger_tables(checked, larger_tables, query):
    checked(larger_tables)


@parametrize_queries(LARGE_PLAN_QUERIES)
def test_matches_reference_with_large_input_plans(
    checked, odd_tables, as_if_huge, query
):
    checked(odd_tables)


@pytest.mark.exhaustive
@parametrize_queries(
    [query for query in QUERIES.values() if query not in LARGE_PLAN_QUERIES]
)
def test_other_queries_match_with_large_input_plans(
    checked, odd_tables, as_if_huge, query
):
    checked(odd_tables)


@parametrize_queries(QUERIES.values())
def test_matches_reference_on_empty_tables(checked, empty_tables, query):
    checked(empty_tables)


def test_reference_check_rejects_incorrect_results(spark, odd_tables):
    forest_df = forests.spanning_forest(spark, odd_tables)
    perturbed_df = forest_df.selectExpr("uid", "src", "dst", "weight + 1e-6")
    for incorrect_df in (
        forest_df.limit(100),
        forest_df.union(forest_df.limit(1)),
        perturbed_df,
    ):
        with pytest.raises(AssertionError):
            brute_force.check_query_result("spanning_forest", incorrect_df, odd_tables)
