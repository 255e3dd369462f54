"""Test input validation, output and failure recovery of file-based jobs."""

from __future__ import annotations

import os
import shutil
from dataclasses import astuple

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanwood.graph import Graph, GraphFormatError
from spanwood.jobs import forests, rewrites
from spanwood.jobs.link_store import LinkStore
from spanwood.jobs.resumable import ResumableForest
from spanwood.operators.profile import with_edge_counts
from spanwood.sources import files, versioned
from spanwood.sources.graph_folder import read_graph, write_graph
from spanwood.sources.tables import read_edge_table, read_graph_tables, read_table
from spanwood.sources.versioned import MAX_PATCHES, VersionedTable
from tests.brute_force import basics, changes
from tests.brute_force.forests import forest_weight_report
from tests.support import assert_rows_equal, create_edge_df, rows_of


@pytest.fixture
def graph(spark, odd_tables) -> Graph:
    return read_graph_tables(spark, odd_tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def as_rows(values) -> list[tuple]:
    return [(value,) for value in values]


def test_report_accepts_edge_id_column_alias(spark, graph, odd_tables, output):
    graph.vertices.write.parquet(f"{output}/vertices")
    graph.edges.withColumnRenamed("uid", "UniqueID").write.parquet(f"{output}/edges")
    *metrics, seconds, round_seconds = vars(
        forests.report_forest(spark, output)
    ).values()
    assert_rows_equal([metrics], forest_weight_report(odd_tables))
    assert list(seconds) == ["reading", "counting", "running"]
    assert len(round_seconds) == len(
        basics.rounds(basics.read_valid_edges(odd_tables), [])
    )
    assert 0 < min(round_seconds) <= sum(round_seconds) < seconds["running"]


def test_write_forest_preserves_vertex_rows_and_schema(spark, output):
    rows = [
        ("a", 1, {"k": [1]}),
        ("a", 1, {"k": [1]}),
        (" B", None, None),
        (None, 9, {}),
    ]
    vertices = spark.createDataFrame(
        rows, "`a.b c` string, id long, rank map<string,array<int>>"
    )
    edges = create_edge_df(spark, [(1, 2, 0.5), (2, 1, 0.7), (3, None, 1.0)])
    summary = forests.write_forest(Graph(vertices, edges), output)
    assert (
        summary.n_forest_edges,
        summary.total_weight,
        len(summary.round_seconds),
    ) == (1, 0.5, 1)
    forest = read_graph(spark, output)
    assert forest.vertices.dtypes == vertices.dtypes
    assert_rows_equal(forest.vertices, [*rows, (None, 2, None), (None, 3, None)])
    assert_rows_equal(forest.edges, [(0, 1, 2, 0.5)])
    edge_counts = with_edge_counts(forest, "n").select("id", "n")
    assert_rows_equal(edge_counts, [(1, 1), (1, 1), (None, 0), (9, 0), (2, 1), (3, 0)])


def test_halve_preserves_columns_and_counts_affected_links(spark, tmp_path, output):
    links = [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (2, 3, 5.0),
        (3, 2, 4.0),
        (4, 3, 1.0),
        (3, 4, None),
    ]
    edges = create_edge_df(spark, [*links, (5, 5, 0.1), (None, 6, 1.0)])
    edges = edges.selectExpr("uid AS UniqueID", "src", "dst", "weight", "'note' AS lo")
    edges.write.parquet(f"{tmp_path}/whole/edges")
    vertices = spark.range(3).selectExpr("nullif(id, 0) AS id", "1")
    vertices.write.parquet(f"{tmp_path}/whole/vertices")

    assert astuple(rewrites.halve(spark, f"{tmp_path}/whole", output)) == (
        3,
        3,
        5,
        2,
        1,
        1,
    )
    assert astuple(rewrites.halve(spark, output, output, replace=True)) == (
        3,
        3,
        0,
        2,
        0,
        0,
    )
    halved = spark.read.parquet(f"{output}/edges")
    assert halved.columns == edges.columns
    assert_rows_equal(halved, [(uid, *links[uid], "note") for uid in (0, 2, 5)])
    assert_rows_equal(read_graph(spark, output).vertices, [(None, 1), (1, 1), (2, 1)])


def test_invalid_graph_folder_raises_descriptive_error(spark, graph, output):
    graph.vertices.write.parquet(f"{output}/vertices")
    with pytest.raises(GraphFormatError, match="'edges' is missing"):
        read_graph(spark, output)
    graph.edges.selectExpr("uid", "string(src)", "dst").write.parquet(f"{output}/edges")
    with pytest.raises(
        GraphFormatError, match="edges: .*'src' is string, not bigint.*'weight'"
    ):
        read_graph(spark, output)


def test_failed_write_preserves_existing_graph(spark, graph, output):
    write_graph(graph, output)
    failing_edges = graph.edges.withColumn(
        "weight", F.raise_error("lost").cast("double")
    )
    with pytest.raises(PySparkException):
        write_graph(Graph(graph.vertices, failing_edges), output, replace=True)
    assert read_graph(spark, output).edges.count() == graph.edges.count()


def test_failed_job_removes_staging_directory(spark, tmp_path, output):
    with pytest.raises(OSError, match="lost"), files.publishing(
        spark, output
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise OSError("lost")
    assert not list(tmp_path.iterdir())


def test_validate_splits_rows_into_clean_and_quarantined(
    spark, graph, odd_tables, output
):
    counts = rewrites.validate(graph, output)
    clean = read_graph(spark, output)
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(
        clean.edges.union(quarantine.drop("reason")), rows_of(odd_tables, "graph_edges")
    )
    assert_rows_equal(clean.vertices, as_rows(basics.vertices(odd_tables)))
    assert set(counts) == {"null_endpoint", "null_weight", "nan_weight"}
    assert sum(counts.values()) == quarantine.count()


def test_symmetrize_in_place_is_idempotent(spark, graph, output):
    rewrites.symmetrize(graph, output)
    first_run_rows = read_graph(spark, output).edges.drop("uid").collect()
    rewrites.symmetrize(read_graph(spark, output), output, replace=True)
    assert_rows_equal(read_graph(spark, output).edges.drop("uid"), first_run_rows)
    assert read_graph(spark, output).vertices.count() == graph.vertex_ids().count()


def test_coarsen_writes_fragment_mapping_and_selected_edges(
    spark, graph, odd_tables, output
):
    rewrites.coarsen(graph, output)
    selected, fragment_by_vertex = basics.rounds(
        basics.read_valid_edges(odd_tables), basics.vertices(odd_tables)
    )[0]
    assert_rows_equal(
        spark.read.parquet(f"{output}/fragments"), fragment_by_vertex.items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/picked"), [(*e[3:], e.weight) for e in selected]
    )
    assert_rows_equal(
        read_graph(spark, output).vertices, as_rows(set(fragment_by_vertex.values()))
    )


def test_largest_component_breaks_ties_by_smallest_id(spark, output):
    rewrites.extract_largest_component(
        create_edge_df(spark, [(1, 2, 1.0), (9, -4, 2.0)]), output
    )
    assert_rows_equal(read_graph(spark, output).edges, [(1, 1, 0, 2.0)])
    assert_rows_equal(spark.read.parquet(f"{output}/original_ids"), [(0, -4), (1, 9)])


def test_stored_forest_supports_consecutive_repairs(spark, output):
    edges = create_edge_df(spark, [(1, 2, 1.0), (2, 1, 1.0), (2, 3, 2.0), (1, 3, 3.0)])
    table = forests.forest_table(spark, output)
    forests.store_forest(edges, table)
    forests.repair_forest(table, edges, edges.filter("uid = 0"))
    assert_rows_equal(table.read().select("uid"), as_rows([1, 2]))
    changed_edges = forests.repair_forest(table, edges, edges.filter("uid <= 1"))
    assert_rows_equal(
        changed_edges, [(1, 1, 2, 1.0, "removed"), (3, 1, 3, 3.0, "added")]
    )


def test_resuming_after_every_step_matches_uninterrupted_run(
    spark, odd_tables, sample_tables, tmp_path, output
):
    checkpoint_dir = tmp_path / "progress"

    def run_step(tables=odd_tables):
        return ResumableForest(
            read_edge_table(spark, tables), str(checkpoint_dir), output
        ).run(1)

    assert not run_step()
    # Simulate the partial files left by a run that crashes while writing a checkpoint.
    (checkpoint_dir / "steps" / "_draft-0.0001.json").write_text('{"merges": {"na')
    (checkpoint_dir / "tables" / "table-0").mkdir()
    mtimes = {
        path: path.stat().st_mtime_ns for path in checkpoint_dir.rglob("*.parquet")
    }
    n_interruptions = 1
    while not run_step():
        assert not os.path.exists(output)
        n_interruptions += 1
    assert n_interruptions >= 3
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}

    output_files = sorted(os.listdir(output))
    assert run_step() and sorted(os.listdir(output)) == output_files
    assert_rows_equal(
        spark.read.parquet(output),
        basics.to_edge_rows(basics.forest(basics.read_valid_edges(odd_tables))),
    )
    with pytest.raises(ValueError, match="other input"):
        run_step(sample_tables)


def test_resume_rejects_overwritten_or_filtered_input(
    spark, odd_tables, sample_tables, tmp_path, output
):
    def run_step(edges):
        return ResumableForest(edges, f"{tmp_path}/progress", output).run(max_steps=1)

    shutil.copyfile(
        f"{odd_tables}/graph_edges.parquet", path := f"{tmp_path}/edges.parquet"
    )
    assert not run_step(spark.read.parquet(path))
    with pytest.raises(ValueError, match="other input"):
        run_step(spark.read.parquet(path).filter("uid > 0"))
    shutil.copyfile(f"{sample_tables}/graph_edges.parquet", path)
    for edges in (spark.read.parquet(path), create_edge_df(spark, [(1, 2, 1.0)])):
        with pytest.raises(ValueError, match="other input"):
            run_step(edges)


def test_merge_handles_out_of_order_and_replayed_batches(spark, odd_tables, output):
    feed = read_table(spark, odd_tables, "edge_changes")
    rows = rows_of(odd_tables, "edge_changes")
    is_early = F.expr("logged_at < TIMESTAMP_NTZ'2025-03-10 02:00:00'")
    store = LinkStore(spark, output)
    store.start(read_edge_table(spark, odd_tables))
    for batch in (
        feed.filter(~is_early),
        feed.filter(is_early),
        feed.filter(~is_early),
    ):
        store.merge(batch)
    assert store.states.rows_written(3) == store.states.rows_written(2)
    assert_rows_equal(
        store.links().select("change_id", "lo", "hi", "weight"),
        basics.to_edge_rows(
            changes.replay_changes(basics.read_valid_edges(odd_tables), rows)
        ),
    )
    rejected_ids = {row[0] for row in rows} - {
        change[1] for change in changes.valid_changes(rows)
    }
    assert_rows_equal(
        store.quarantine.read().select("change_id"), as_rows(rejected_ids)
    )


def test_versioned_table_compacts_patches_and_preserves_history(spark, output):
    table = VersionedTable(spark, output, "id bigint, value int", ["id"])
    assert table.read().isEmpty()
    table.replace(spark.range(100).withColumn("value", F.lit(0)), version=0)
    latest = MAX_PATCHES + 3
    for version in [*range(1, latest + 1), 2]:
        table.upsert(
            spark.range(version, version + 2).withColumn("value", F.lit(version)),
            version,
        )
    assert table.latest() == latest
    assert table.rows_written(latest) == 104
    assert_rows_equal(
        table.read(),
        [(id_, min(id_, latest) * (id_ <= latest + 1)) for id_ in range(100)],
    )
    assert_rows_equal(table.read(2).filter("value > 0"), [(1, 1), (2, 2), (3, 2)])
    with pytest.raises(ValueError, match="no version"):
        table.append(table.read(), latest + 2)


def test_append_compacts_small_parts_without_rewriting_large_part(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.replace(spark.range(-1000, 0), version=0)
    for version in range(1, 21):
        table.append(spark.range(version - 1, version), version)
    assert_rows_equal(table.read(), as_rows(range(-1000, 20)))
    assert table.rows_written(20) == 1020
    active_files = set(table.read().inputFiles())
    assert set(table.read(0).inputFiles()) < active_files
    assert (
        len({os.path.dirname(file) for file in active_files})
        <= 1 + versioned.MAX_SMALL_PARTS
    )


def test_versioned_table_deletes_only_its_own_outdated_parts(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    VersionedTable(spark, output, "id bigint").replace(spark.range(1), version=0)
    table = VersionedTable(spark, output, "id bigint")
    table.replace(spark.range(2), version=1)
    table.replace(spark.range(3), version=2)
    for version in (3, 4, 5):
        table.append(spark.range(1), version)
    assert [table.read(version).count() for version in (0, 4, 5)] == [1, 5, 6]
    assert len(os.listdir(f"{output}/parts")) == 5
    (oldest_part,) = {os.path.dirname(file) for file in table.read(0).inputFiles()}
    assert table.outdated_parts() == [oldest_part.removeprefix("file://")]
