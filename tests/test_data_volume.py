"""Test that operators return correct results without unnecessary writes or shuffles."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from spanwood.graph import Graph
from spanwood.operators import (
    changes,
    contraction,
    density,
    paths,
    resilience,
    sizeable,
    steiner,
    trees,
    variants,
)
from spanwood.operators.forest import minimum_spanning_forest
from spanwood.plans import joins, limits, ordering
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.scratch import SizedTable, materialize, scratch_scope
from spanwood.sources.tables import read_edge_table
from tests import brute_force
from tests.support import assert_rows_equal, create_edge_df, get_executed_plan


def build_wheel_graph(n_spokes: int) -> list[tuple]:
    """Return the edges of a wheel centered on vertex 0, with spoke weight 1 and rim weight 2."""
    rim = range(1, n_spokes + 1)
    return [(0, id_, 1.0) for id_ in rim] + [
        (id_, id_ % n_spokes + 1, 2.0) for id_ in rim
    ]


def test_resolved_pointers_are_not_rewritten(spark, settings):
    settings({limits.BROADCAST_ROWS_KEY: 1000})
    nodes = spark.range(1, 2001).selectExpr(
        "id AS node", "if(id <= 40, id - 1, 0) AS next", "1L n"
    )
    with scratch_scope() as scratch_tables:
        resolved = follow_pointers(nodes, 2000, ["n"]).df
        assert_rows_equal(
            resolved, [(id_, 0, id_ if id_ <= 40 else 1) for id_ in range(1, 2001)]
        )
    assert sum(table.rows for table in scratch_tables) < 2 * 2000


def test_pointer_cycle_raises_without_broadcast(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("spanwood.plans.pointers.MAX_LEVELS", 4)
    with pytest.raises(ValueError, match="cycle"):
        follow_pointers(
            spark.range(4).selectExpr("id AS node", "(id + 1) % 4 AS next"), 4
        )


def test_prunes_arcs_that_cannot_shorten_a_path(spark):
    rows = [(1, 2, 0.5), (1, 2, 1.0), (2, 1, 0.0), (2, 0, 0.0), (2, 3, 9.0)]
    arcs = spark.createDataFrame(rows, "tail bigint, head bigint, weight double")
    distances = spark.range(3).selectExpr("id", "double(id) AS distance")
    frontiers = [
        SizedTable(distances.filter("id = 0"), 1),
        SizedTable(distances.filter("id > 0"), 2),
    ]
    assert_rows_equal(steiner._prune_arcs(arcs, frontiers), [(1, 2, 0.5), (2, 3, 9.0)])


def test_tracing_long_path_does_not_rewrite_short_paths(spark):
    steps = spark.range(1, 501).selectExpr(
        "id", "-id AS via", "if(id < 12, id - 1, 0) AS previous"
    )
    with scratch_scope() as scratch_tables:
        path_edges = steiner._trace_paths_to_terminals(
            SizedTable(steps, 500), spark.range(10, 101, 90)
        )
        assert_rows_equal(path_edges, [(-id_,) for id_ in [*range(1, 11), 100]])
    assert sum(table.rows for table in scratch_tables) < 500


def test_scratch_tables_store_small_integers_compactly(spark):
    table = materialize(
        spark.range(50_000, numPartitions=1).selectExpr("xxhash64(id) & 1048575 x")
    )
    assert (
        sum(file.stat().st_size for file in Path(table.folder.path).glob("part-*"))
        < 4 * 50_000
    )


def test_ancestor_path_doubling_skips_leaf_paths(spark):
    positions = spark.range(300).selectExpr(
        "id",
        "id AS line",
        "0L AS position",
        "nullif(least(id, 5) - 1, -1) AS parent",
        "if(id < 5, 300 - id, 1) AS subtree_size",
    )
    with scratch_scope() as scratch_tables:
        ancestors = paths._resolve_ancestor_paths(SizedTable(positions, 300)).df.select(
            "line", "lines"
        )
        assert_rows_equal(
            ancestors, [(id_, list(range(min(id_, 5)))) for id_ in range(1, 300)]
        )
    assert sum(table.rows for table in scratch_tables) < 3 * 300


def test_long_euler_tour_is_mostly_resolved_within_cells(spark):
    rng = random.Random(0)
    path = [0, *rng.sample(range(1, 600), 599)]
    links = [(*endpoints, rng.random()) for endpoints in pairwise(path)]
    forest = minimum_spanning_forest(create_edge_df(spark, links))
    with scratch_scope() as scratch_tables:
        tree = trees.root_forest(forest).df.select(
            "id", "parent", "enter", "subtree_size"
        )
        assert_rows_equal(tree, zip(path, [None, *path], range(600), range(600, 0, -1)))
    assert sum(table.rows for table in scratch_tables) < 7 * 600


def test_flags_ranks_across_bitmap_word_and_row_boundaries(spark):
    selected = [0, 63, 64, 191, 255, 256, 2**33 + 127, 2**63 - 1]
    others = [1, 62, 127, 128, 257, 512, 2**33, 2**63 - 2]
    ranked = spark.createDataFrame(
        [(rank,) for rank in selected + others], "rank bigint"
    )
    flagged = ordering.flag_ranks(
        ranked, SizedTable(ranked.filter(ranked["rank"].isin(selected)), 8), "x"
    )
    assert_rows_equal(flagged, [(rank, rank in selected) for rank in selected + others])


def test_weekly_forests_do_not_duplicate_shared_edges(spark):
    mondays = [datetime(2025, 3, 3) + timedelta(weeks=week) for week in range(6)]
    rows = [
        (id_, day, day, "delete", 0, id_, None)
        for id_, day in enumerate(mondays, start=1)
    ]
    feed = spark.createDataFrame(rows, changes.CHANGE_SCHEMA)
    with scratch_scope() as scratch_tables:
        history = changes.weekly_forests(
            create_edge_df(spark, build_wheel_graph(100)), feed
        )
        assert_rows_equal(
            history, [(day.date(), 200 - n, 100, 100.0 + n) for n, day, *_ in rows]
        )
    assert max(table.rows for table in scratch_tables) <= 200


def test_splits_forest_and_non_forest_edges_without_shuffle(spark, settings):
    settings(
        {limits.BROADCAST_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    forest = minimum_spanning_forest(create_edge_df(spark, build_wheel_graph(300)))
    for edges, uids in (
        (forest.edges, range(300)),
        (forest.other_edges, range(300, 600)),
    ):
        assert "hashpartitioning" not in get_executed_plan(edges)
        assert_rows_equal(edges.select("uid"), zip(uids))


def test_small_subtrees_do_not_materialize_range_table(spark):
    edges = create_edge_df(spark, [*build_wheel_graph(400), (7, 1000, 1.0)])
    with scratch_scope() as scratch_tables:
        assert_rows_equal(resilience.find_cut_vertices(edges), [(7, 2)])
    assert max(table.rows for table in scratch_tables) <= 2 * 401


def test_finds_bridges_when_subtrees_span_many_blocks(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(resilience, "BLOCK_BITS", 2)
    bridges = resilience.find_bridges(read_edge_table(spark, odd_tables))
    brute_force.check_query_result("bridge_links", bridges, odd_tables)


def test_two_edge_connected_components_avoid_second_component_search(
    spark, monkeypatch
):
    monkeypatch.setattr(
        resilience, "label_ends", lambda *_: pytest.fail("searched again")
    )
    graph = Graph.from_edges(
        create_edge_df(spark, [*build_wheel_graph(4), (3, -1, 1.0), (9, 9, 0.1)])
    )
    expected = [(id_, 0, 5) for id_ in range(5)] + [(-1, -1, 1), (9, 9, 1)]
    assert_rows_equal(resilience.find_two_edge_connected_components(graph), expected)


def test_retired_edges_do_not_reconnect_components(spark):
    edges = create_edge_df(
        spark, [(1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0), (1, 3, 2.0), (3, 1, 2.0)]
    )
    retained = spark.createDataFrame([(1, 2)], "lo bigint, hi bigint")
    added = variants.find_reconnecting_edges(
        edges, retained, retired=edges.filter("uid IN (1, 2, 3)")
    )
    assert_rows_equal(added, [(4, 1, 3, 2.0)])


def test_mutually_nearest_fragments_merge_without_endpoint_join(spark, settings):
    settings({limits.BROADCAST_ROWS_KEY: 100})
    mutual_pairs = spark.range(400).selectExpr(
        "id", "id DIV 2 - 100 AS exit", "id ^ 1 AS nearest"
    )
    chain = spark.range(400, 405).selectExpr("id", "id", "id - 1")
    with scratch_scope() as scratch_tables:
        merges = contraction.merge_fragments(mutual_pairs.union(chain))
        expected = [(id_, min(id_ // 2 - 100, 99)) for id_ in range(405)]
        assert_rows_equal(merges.df.select("id", "fragment"), expected)
    assert contraction.count_fragments(merges) == 200
    assert sum(table.rows for table in scratch_tables) < 3 * 405


def test_high_degree_endpoints_use_broadcast_lookup(spark, settings):
    settings({limits.BROADCAST_ROWS_KEY: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    edges = spark.range(400).selectExpr("id DIV 20 AS a", "id % 20 AS b")
    table = materialize(
        spark.range(20).selectExpr("id", "-id AS name", "id + 1 AS degree")
    ).df
    joined = joins.lookup_endpoints(
        edges, table.drop("degree"), "ab", 20, degrees=table.drop("name")
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined)
    expected = [(a, b, -a, -b) for a in range(20) for b in range(20)]
    assert_rows_equal(joined.select("a", "b", "a_name", "b_name"), expected)


def test_euler_tour_edge_backtracked_within_cell_is_stored_once(spark):
    forest = minimum_spanning_forest(create_edge_df(spark, build_wheel_graph(100)))
    with scratch_scope() as scratch_tables:
        tree = trees.root_forest(forest).df.select("id", "parent", "enter", "leave")
        spokes = [(id_, 0, 2 * id_ - 1, 2 * id_) for id_ in range(1, 101)]
        assert_rows_equal(tree, [(0, None, 0, 201), *spokes])
    assert max(table.rows for table in scratch_tables) <= 101


def test_bitmap_prefilter_drops_unmatched_rows_without_shuffle(spark, settings):
    settings({limits.BROADCAST_ROWS_KEY: 6, "spark.sql.autoBroadcastJoinThreshold": -1})
    uids = [-(2**63), -65, -1, 0, 63, 2**40]
    df = spark.createDataFrame(zip([*uids, -64, -2, 1, 64, 2**40 + 1]), "uid bigint")
    filter_keys = SizedTable(
        spark.createDataFrame(zip([*uids, 0, None, 7]), "uid bigint"), 9
    )
    filtered = ordering.prefilter_with_bitmap(df, filter_keys)
    assert "hashpartitioning" not in get_executed_plan(filtered)
    assert_rows_equal(filtered, zip(uids))
    settings({limits.BROADCAST_ROWS_KEY: 2})
    assert ordering.prefilter_with_bitmap(df, filter_keys) is df


def test_arbitrary_forest_avoids_giant_fragment_around_hub(spark, settings):
    settings({limits.TASK_ROWS_KEY: 500})
    forest = resilience._build_arbitrary_forest(
        create_edge_df(spark, build_wheel_graph(100))
    )
    assert forest.contraction.levels[0].df.filter("nearest = 0").isEmpty()
    assert (forest.ranked.rows, forest.stored_edges.rows) == (200, 100)


def test_assigns_branches_within_merge_chain_without_pointer_chasing(spark):
    chain = spark.range(1, 201).selectExpr(
        "id AS rank",
        "nullif(id + 1, 201) AS parent",
        "id + 1 AS cluster_size",
        "0L AS chain",
    )
    side_branch = spark.range(1).selectExpr("id", "101L", "10L", "1L")
    tree = SizedTable(
        chain.union(side_branch).selectExpr("*", "rank DIV 64 AS slice", "1D AS reach"),
        201,
    )
    with scratch_scope() as scratch_tables:
        branches = density._assign_branches(tree, 10).df.select("rank", "branch")
        assert_rows_equal(
            branches, [(rank, (rank + 99) // 100 * 100) for rank in range(201)]
        )
    assert sum(table.rows for table in scratch_tables) < 2 * 201


def build_rooted_star(spark, n_leaves: int) -> SizedTable:
    """Build the table that ``root_forest`` returns for a star centered on vertex 0."""
    rows = [
        (0, None, 0, n_leaves + 1),
        *((n, 0, 2 * n - 1, 1) for n in range(1, n_leaves + 1)),
    ]
    tree = spark.createDataFrame(
        rows, "id long, parent long, enter long, subtree_size long"
    )
    derived_cols = (
        "0L AS root",
        f"{len(rows)}L AS tree_size",
        "enter + 2 * subtree_size - 1 AS leave",
    )
    return SizedTable(tree.selectExpr("*", *derived_cols), len(rows))


def test_preorder_tour_finds_next_vertex_without_join(spark, monkeypatch):
    monkeypatch.setattr(trees, "SLICE_BITS", 3)
    tour = trees.preorder_tour(build_rooted_star(spark, 31))
    assert_rows_equal(tour, [(id_, 0, id_, (id_ + 1) % 32) for id_ in range(32)])
    assert "Join" not in get_executed_plan(tour)


def test_compute_diameters_writes_vertices_only_once(spark):
    with scratch_scope() as scratch_tables:
        assert_rows_equal(
            trees.compute_diameters(build_rooted_star(spark, 50)), [(0, 50, 2, 0)]
        )
    assert sum(table.rows for table in scratch_tables) <= 51


def test_cells_grow_until_cross_cell_arcs_fit_broadcast_limit(spark, settings):
    links = [(id_ - 1, id_, float(id_ & -id_)) for id_ in range(1, 256) if id_ % 16]
    forest = minimum_spanning_forest(create_edge_df(spark, links))
    settings({limits.BROADCAST_ROWS_KEY: 40})
    with scratch_scope() as scratch_tables:
        depths = trees.with_depth(trees.root_forest(forest)).select("id", "depth")
        assert_rows_equal(depths, [(id_, id_ % 16) for id_ in range(256)])
    assert max(table.totals.get("n_entries", 0) for table in scratch_tables) <= 40


def test_min_size_clustering_searches_only_edges_between_initial_fragments(
    spark, monkeypatch
):
    calls, label_ends = [], sizeable.label_ends
    monkeypatch.setattr(
        sizeable, "label_ends", lambda df: calls.append(df) or label_ends(df)
    )
    links = [
        (id_ - 1, id_, 1.0 if id_ % 5 else 2.0 if id_ % 10 else 3.0)
        for id_ in range(1, 40)
    ]
    clusters = sizeable.cluster_with_min_size(
        Graph.from_edges(create_edge_df(spark, links)), 10
    )
    assert_rows_equal(clusters, [(id_, id_ - id_ % 10, 10) for id_ in range(40)])
    assert [edges.count() for edges in calls] == [4]
