"""Tests for the pipeline from documents to packed sequences, and for queries on empty tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from spanwood.llm import queries
from spanwood.plans.scratch import materialize
from spanwood.sources.tables import read_table
from tests.llm.corpus import edited, generate_text, with_clashing_columns, write_tables
from tests.llm.test_packing import tokenizer
from tests.support import assert_rows_equal

QUERIES = [
    queries.document_languages,
    queries.license_mentions,
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.packed_pieces,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(0)
    original = generate_text(rng, 200)
    return {
        1: original,
        2: original,
        3: edited(rng, original, 2),
        4: None,
        5: "404 !!!",
        6: f"{generate_text(rng, 140)} {generate_text(rng, 90, 'mü')} {generate_text(rng, 62, 'жи')}",
        7: generate_text(rng, 90),
        # Synthetic email address.
        8: f"{generate_text(rng, 40)} jo [at] example.com",
        9: generate_text(rng, 60_000, "mü"),
        None: generate_text(rng, 300, "жи"),
    }


@pytest.fixture(scope="module")
def tables(tmp_path_factory, texts) -> str:
    languages = {1: "ka", 9: "mü", None: "жи"}
    rows = [(id_, text, languages.get(id_)) for id_, text in texts.items()]
    benchmark_text = " ".join(texts[7].split()[30:45])
    tables_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        tables_dir, documents=rows + rows[-1:], benchmark=[(1, benchmark_text)]
    )


def test_each_stage_cleans_documents_and_preserves_schema(spark, tables, texts):
    docs = with_clashing_columns(read_table(spark, tables, "documents"))
    ids_by_stage = [
        [1, 2, 3, 7, 8, 9, None, None],
        [1, 7, 8, 9, None],
        [1, 8, 9, None],
        [1, 8, 9, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        result = stage(spark, docs, tables)
        assert result.dtypes == docs.dtypes
        docs = materialize(result).df
        assert_rows_equal(docs.select("doc_id"), [(id_,) for id_ in expected_ids])
    redacted = [
        texts[id_].replace("jo [at] example.com", "<EMAIL>") for id_ in ids_by_stage[-1]
    ]
    assert_rows_equal(
        docs.select("text", "n_chars"), [(text, len(text)) for text in redacted]
    )


def test_packed_pieces_decode_to_cleaned_documents(spark, tables, texts):
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, tables).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert {
        id_: tokenizer().decode(tokens[:-1]) for id_, tokens in tokens_by_doc.items()
    } == {
        id_: texts[id_].replace("jo [at] example.com", "<EMAIL>")
        for id_ in (1, 8, 9, None)
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
