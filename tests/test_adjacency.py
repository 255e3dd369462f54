"""Tests for adjacency list parsing, long lines, and conversion to and from graph folders."""

from __future__ import annotations

import random
import time

import pytest

from spanwood.graph import Graph, GraphFormatError
from spanwood.jobs.conversion import (
    convert_adjacency,
    export_adjacency,
    write_adjacency_forests,
)
from spanwood.operators.adjacency import parse_edges, rejected_lines, vertex_line_counts
from spanwood.sources.adjacency_text import list_graph_names
from spanwood.sources.graph_folder import read_multi_graph_edges, read_graph
from spanwood.sources.tables import read_graph_tables
from tests.brute_force import adjacency, basics, open_columns
from tests.made_up import BLANK_LINES, MALFORMED_LINES, VALID_LINES
from tests.support import assert_rows_equal, create_edge_df


def create_line_df(spark, texts, graph_name="g"):
    rows = [(line_id, graph_name, text) for line_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id bigint, graph_name string, line_text string"
    )


def test_rejects_only_malformed_lines(spark):
    rejected_df = rejected_lines(
        create_line_df(spark, VALID_LINES + BLANK_LINES + MALFORMED_LINES)
    )
    reasons = {row.line_text: row.reason for row in rejected_df.collect()}
    assert set(reasons) == set(MALFORMED_LINES)
    assert reasons["5::"] == "second colon"
    assert reasons["5:,"] == "empty entry"
    assert reasons[f"{2**63}:"] == "id beyond signed 64 bits"


def test_matches_reference_parser_on_fuzzed_lines(spark):
    # Build synthetic input by randomly corrupting valid lines.
    rng, texts = random.Random(0), []
    for text in rng.choices(VALID_LINES, k=5000):
        pos = rng.randrange(len(text))
        inserted = rng.choice(["", *"0123456789+-.eE:,() \t"])
        texts.append(text[:pos] + inserted + text[pos + rng.randrange(2) :])
    lines = create_line_df(spark, texts)
    assert_rows_equal(parse_edges(lines), adjacency.stored_edges(lines.collect()))
    assert_rows_equal(
        rejected_lines(lines).drop("reason"), adjacency.rejected(lines.collect())
    )


def test_parses_multi_megabyte_line_in_linear_time(spark):
    long_line = "1:" + ", ".join(f"{dst} (0.5)" for dst in range(2, 300_002))
    lines = create_line_df(spark, [long_line, long_line + ",,"])
    start_time = time.perf_counter()
    assert parse_edges(lines).groupBy("src").sum("weight").collect() == [(1, 150_000.0)]
    assert vertex_line_counts(lines).filter("id = 1").first().n_entries == 300_000
    assert [row.reason for row in rejected_lines(lines).collect()] == ["empty entry"]
    assert time.perf_counter() - start_time < 60


def test_converts_files_and_directories_to_graph_folders(spark, tmp_path):
    source = tmp_path / "text in"
    target = tmp_path / "graphs"
    (source / "split").mkdir(parents=True)
    (source / "split" / "part-0").write_text("0: 1 (0.5), 2 (0.25),\r\n\r\n")
    (source / "split" / "part-1").write_text("7:\nnot a line\n")
    (source / "a+b 5%.txt").write_text("0:1 (3)")
    (source / "nothing").write_text("")

    assert convert_adjacency(spark, str(source), str(target)) == [
        "a+b 5%.txt",
        "nothing",
        "split",
    ]
    graph = read_graph(spark, f"{target}/split")
    assert_rows_equal(graph.edges.drop("uid"), [(0, 1, 0.5), (0, 2, 0.25), (7, 7, 0.1)])
    assert_rows_equal(graph.vertices, [(0,), (1,), (2,), (7,)])
    assert graph.edges.select("uid").distinct().count() == 3
    assert read_graph(spark, f"{target}/a+b 5%.txt").edges.count() == 1
    assert read_graph(spark, f"{target}/nothing").edges.isEmpty()
    (quarantine_dir,) = (target / "_quarantine").iterdir()
    rejected_row = spark.read.parquet(str(quarantine_dir)).first()
    assert (
        rejected_row[:2] == ("split", "not a line") and "/split/" in rejected_row.file
    )


@pytest.mark.parametrize("hidden", ["_b", ".b", "a/_more", "_c/part"])
def test_raises_on_hidden_files_spark_would_skip(spark, tmp_path, hidden):
    def write_input_file(name: str) -> None:
        (tmp_path / "text" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "text" / name).write_text("1:2 (3)")

    for name in ("a/part", "a/_SUCCESS", ".DS_Store"):
        write_input_file(name)
    assert list_graph_names(spark, f"{tmp_path}/text") == ["a"]
    write_input_file(hidden)
    with pytest.raises(
        GraphFormatError, match=f"1 hidden files; rename .*text/{hidden[:2]}"
    ):
        convert_adjacency(spark, f"{tmp_path}/text", f"{tmp_path}/graphs")
    assert not (tmp_path / "graphs").exists()


def test_graph_names_with_special_characters_round_trip(spark, tmp_path):
    names = ["*", "a+b 5%", "x[1]{2}", "x1"]
    (tmp_path / "text").mkdir()
    for vertex_id, name in enumerate(names):
        (tmp_path / "text" / name).write_text(f"{vertex_id}:")
    convert_adjacency(spark, f"{tmp_path}/text", f"{tmp_path}/graphs")
    edges = read_multi_graph_edges(spark, f"{tmp_path}/graphs", names)
    assert_rows_equal(edges.select("src", "graph_name"), enumerate(names))


def test_overwriting_graph_requires_replace(spark, tmp_path):
    source = tmp_path / "net"
    target = str(tmp_path / "graphs")
    with pytest.raises(GraphFormatError, match="missing"):
        convert_adjacency(spark, str(source), target)
    source.write_text("1:2 (1)")
    convert_adjacency(spark, str(source), target)
    source.write_text("1:2 (9)")
    with pytest.raises(FileExistsError):
        convert_adjacency(spark, str(source), target)
    assert read_graph(spark, f"{target}/net").edges.first().weight == 1.0
    convert_adjacency(spark, str(source), target, replace=True)
    assert read_graph(spark, f"{target}/net").edges.first().weight == 9.0


def test_export_and_convert_round_trip(spark, odd_tables, tmp_path, as_if_huge):
    graph = read_graph_tables(spark, odd_tables)
    lines = export_adjacency(graph, f"{tmp_path}/text/net", entries_per_line=4)
    open_columns.export_adjacency_files(lines.collect(), odd_tables, per_line=4)

    convert_adjacency(spark, f"{tmp_path}/text", f"{tmp_path}/graphs")
    reloaded = read_graph(spark, f"{tmp_path}/graphs/net")
    rows = sorted(reloaded.edges.filter("src != dst").drop("uid").collect())
    assert rows == sorted(
        (e.src, e.dst, e.weight) for e in basics.read_valid_edges(odd_tables)
    )
    assert_rows_equal(
        reloaded.vertices, [(id_,) for id_ in basics.vertices(odd_tables)]
    )


def test_exported_line_format(spark, tmp_path):
    graph = Graph.from_edges(
        create_edge_df(spark, [(5, 9, 0.25), (5, 2, 0.7), (2, 9, float("-inf"))])
    )
    export_adjacency(graph, f"{tmp_path}/text")
    exported_lines = sorted(
        row.value for row in spark.read.text(f"{tmp_path}/text").collect()
    )
    assert exported_lines == ["2:9 (-Infinity)", "5:2 (0.7), 9 (0.25)", "9:"]


def test_forest_partitions_are_readable_independently(spark, tmp_path):
    lines = create_line_df(spark, ["1:2 (1), 3 (5)", "2:3 (2)", "?"], "x")
    write_adjacency_forests(
        lines.union(create_line_df(spark, ["1:3 (7)"], "y")), f"{tmp_path}/out"
    )
    partition_df = spark.read.parquet(f"{tmp_path}/out/forests/graph=x")
    assert_rows_equal(partition_df, [("x", 1, 2, 1.0), ("x", 2, 3, 2.0)])
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").first().line_text == "?"
