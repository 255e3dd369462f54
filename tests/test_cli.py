"""End-to-end CLI tests, from adjacency list input to each output type."""

from __future__ import annotations

import json

import pytest

from spanwood.cli import main
from spanwood.queries import QUERIES
from spanwood.sources.graph_folder import read_graph
from tests.support import assert_rows_equal

# Synthetic input: a triangle, a two-vertex component, an isolated vertex and one malformed line.
ADJACENCY_TEXT = (
    "0: 1 (1), 2 (3),\n1:0 (1), 2 (2)\n2:0 (3), 1 (2), 9 (NaN)\n3:4 (4)\n5:\nbad line\n"
)


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "roads").write_text(ADJACENCY_TEXT)
    assert main(["convert", str(base_dir / "roads"), str(base_dir / "graphs")]) == 0
    return str(base_dir / "graphs" / "roads")


@pytest.fixture
def run(capsys):
    """Return a helper that runs a command, asserts success and parses its JSON Lines output."""

    def run_command(*args) -> list[dict]:
        capsys.readouterr()
        assert main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_report_includes_counts_total_weight_and_timings(graph, run):
    (report,) = run("report", graph)
    assert list(report.pop("seconds")) == ["reading", "counting", "running"]
    assert [seconds > 0 for seconds in report.pop("round_seconds")] == [True]
    assert report == {
        "n_edges": 9,
        "n_vertices": 7,
        "n_rejected": 1,
        "n_forest_edges": 3,
        "total_weight": 7.0,
    }


def test_every_round_is_timed(graph, run):
    (round_stats,) = run("rounds", graph)
    assert round_stats.pop("seconds") > 0
    assert round_stats == {
        "round_no": 1,
        "n_chosen": 3,
        "n_components": 4,
        "n_edges_left": 0,
    }


def test_overwriting_output_requires_replace_flag(spark, graph, run, tmp_path, capsys):
    output = str(tmp_path / "result")
    assert run("validate", graph, output) == [{"quarantined": {"nan_weight": 1}}]
    assert main(["forest", graph, output]) == 1
    assert "exists already" in capsys.readouterr().err
    (summary,) = run("forest", graph, output, "--replace")
    assert (summary["total_weight"], len(summary["round_seconds"])) == (7.0, 1)
    assert_rows_equal(
        read_graph(spark, output).edges.select("weight"), [(1.0,), (2.0,), (4.0,)]
    )


def test_reports_error_for_missing_graph(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path)]) == 1
    assert "'vertices' is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "n_edges"),
    [("symmetrize", 8), ("halve", 5), ("coarsen", 0), ("largest", 6)],
)
def test_transform_commands_write_graph_folders(
    spark, graph, run, tmp_path, command, n_edges
):
    run(command, graph, tmp_path / "result")
    assert read_graph(spark, str(tmp_path / "result")).edges.count() == n_edges


def test_retire_removes_listed_edges(spark, graph, run, tmp_path):
    read_graph(spark, graph).edges.filter("src = 0").write.parquet(
        str(tmp_path / "retired")
    )
    run("retire", graph, tmp_path / "retired", tmp_path / "edges")
    assert spark.read.parquet(str(tmp_path / "edges")).count() == 7


def test_export_and_convert_round_trip(spark, graph, run, tmp_path):
    run("export", graph, tmp_path / "text" / "copy")
    assert run("convert", tmp_path / "text", tmp_path / "graphs") == [
        {"graphs": ["copy"]}
    ]
    assert read_graph(spark, str(tmp_path / "graphs" / "copy")).vertices.count() == 7


def test_rerunning_command_resumes_partial_run(spark, graph, run, tmp_path):
    command = "resume", graph, tmp_path / "progress", tmp_path / "forest"
    assert run(*command, "--max-steps", 1) == [{"published": False}]
    assert run(*command) == [{"published": True}]
    assert spark.read.parquet(str(tmp_path / "forest")).count() == 3


def test_stream_snapshot_is_written_as_plain_parquet(spark, graph, run, tmp_path):
    run("stream", "growing-forest", f"{graph}/edges", tmp_path / "state")
    run("snapshot", "growing-forest", tmp_path / "state", tmp_path / "forest")
    weights = spark.read.parquet(str(tmp_path / "forest")).select("weight")
    assert_rows_equal(weights, [(1.0,), (2.0,), (4.0,)])
    (orphan_dir := tmp_path / "state" / "trees" / "parts" / "table-0").mkdir()
    assert run("outdated", tmp_path / "state") == [{"outdated": str(orphan_dir)}]


def test_queries_are_listed_and_run_by_name(spark, odd_tables, run, tmp_path, capsys):
    assert main(["queries"]) == 0
    query_names = [line.split(": ")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(QUERIES)
    run("query", "forward_edges", odd_tables, tmp_path / "result")
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_rows_equal(output_df, QUERIES["forward_edges"](spark, odd_tables).collect())
