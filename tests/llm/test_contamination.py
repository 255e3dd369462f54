"""Tests for positional index search, checked against a brute-force scan."""

from __future__ import annotations

import random

import duckdb
import pytest

from spanwood.llm import phrase_index, queries
from spanwood.llm.contamination import measure_contamination, drop_contaminated
from spanwood.llm.phrase_index import build_index, find_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    create_dataframe,
    generate_text,
    write_tables,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def assert_overlap_matches_sql(spark, tables_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        reference = conn.sql(queries.BENCHMARK_OVERLAP_SQL)
        columns = reference.columns
        expected = reference.fetchall()
    actual = queries.benchmark_overlap(spark, tables_dir)
    assert actual.columns == columns
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(actual, expected)


def expected_matches(words: list[str], window: list[str], slop: int) -> list[tuple]:
    matches = []
    for start in (pos for pos, word in enumerate(words) if word == window[0]):
        nearest = [
            min(
                (
                    (abs(pos - target_pos), pos)
                    for pos, w in enumerate(words)
                    if w == word
                ),
                default=None,
            )
            for target_pos, word in enumerate(window, start)
        ]
        if all(hit and hit[0] <= slop for hit in nearest):
            distances, positions = zip(*nearest)
            matches.append((min(positions), max(positions) + 1, sum(distances)))
    return matches


def test_overlap_matches_sql_on_sample_documents(spark, larger_tables):
    assert_overlap_matches_sql(spark, larger_tables)


def test_overlap_matches_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    leaked_words = generate_text(rng, 30).split()
    items = [
        (9, " ".join(leaked_words)),
        (10, " ".join(leaked_words[5:17])),
        (10, "É é"),
        (None, "Y"),
    ]
    items += [(2, "a " * 12), (3, None), (4, "?!"), (5, "short one"), (5, "short one")]
    texts = [*EDGE_CASE_TEXTS, "a " * 9, "a " * 50, "SHORT, one; short", "one"]
    texts += [
        " ".join(leaked_words[:9]),
        " ".join(leaked_words[9:19]),
        "-".join(leaked_words[2:18] + leaked_words[19:]).upper(),
    ]
    docs = list(enumerate(texts))
    assert_overlap_matches_sql(
        spark, write_tables(tmp_path, documents=docs, benchmark=items)
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches_over_many_segments_and_blocks(
    spark, monkeypatch, slop
):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 400)
    rng = random.Random(slop)
    docs, items = (
        [
            rng.choices("aaabbcdefg", k=rng.randrange(1, length_limit))
            for _ in range(count)
        ]
        for count, length_limit in ((40, 50), (12, 8))
    )
    expected = {
        (doc_id, str(item_id), *match)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        for pos in range(max(len(item) - 3, 1))
        for match in expected_matches(words, item[pos : pos + 4], slop)
    }
    index = build_index(make_documents_df(spark, enumerate(map(" ".join, docs)))).df
    assert index.select("segment").distinct().count() > 5
    items_df = create_dataframe(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual = find_matches(index, items_df, width=4, slop=slop, block_bytes=40)
    per_item = actual.selectExpr(
        "doc_id", "explode(item_ids)", "start", "end", "displaced"
    )
    assert_rows_equal(per_item.distinct(), expected)


def test_persisted_index_handles_null_and_duplicate_ids_and_empty_benchmark(
    spark, tmp_path
):
    long_text = generate_text(random.Random(1), 300_000) + " needle"
    docs = make_documents_df(
        spark, [(None, "needle"), (1, long_text), (1, long_text), (1, "hay")]
    )
    index = spark.read.parquet(build_index(docs, keep_in=str(tmp_path)).folder.path)
    actual = measure_contamination(
        index, create_dataframe(spark, ITEM_SCHEMA, [(7, "Needle")])
    )
    assert_rows_equal(
        actual, [(None, 1, 1, ["7"]), *[(1, 300_001, 1, ["7"])] * 2, (1, 1, 0, [])]
    )
    assert_rows_equal(
        measure_contamination(index, create_dataframe(spark, ITEM_SCHEMA, [])).select(
            "n_hit"
        ),
        [(0,)] * 4,
    )


def test_drops_contaminated_rows_by_text(spark, as_if_huge):
    clean_rows = [(1, "hay"), (1, "hay"), (None, None), (2, "")]
    docs = make_documents_df(
        spark, clean_rows + [(id_, "a needle") for id_ in [None, *range(50)]]
    )
    filtered = drop_contaminated(
        docs, create_dataframe(spark, ITEM_SCHEMA, [(7, "needle")])
    )
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), clean_rows)
