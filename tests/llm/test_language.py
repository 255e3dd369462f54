"""Tests for language identification: held-out accuracy, mixture proportions and edge cases."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from spanwood.llm import language, queries
from spanwood.llm.language import filter_by_language_share, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    read_column_by_id,
    make_documents_df,
    create_dataframe,
    generate_text,
    write_tables,
)
from tests.support import assert_rows_equal

EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(5)
    ]
    return train_language_model(
        create_dataframe(
            spark, EXAMPLE_SCHEMA, [*rows, rows[0], (None, "xx"), ("a", None)]
        )
    )


def predict_language_mixtures(model, *texts) -> list[dict]:
    return model.mixtures(pa.array(texts, pa.string())).tolist()


def test_identifies_language_of_held_out_documents(spark, larger_tables):
    rows = queries.document_languages(spark, larger_tables).collect()
    labels = read_column_by_id(larger_tables, "documents", "lang")
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_excludes_held_out_documents(spark, tmp_path):
    rng, rows = random.Random(0), []
    for doc_id in range(12):
        lang = "жи" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "ka"
        rows.append((doc_id, generate_text(rng, 30, lang), lang))
    actual = queries.document_languages(spark, write_tables(tmp_path, documents=rows))
    assert_rows_equal(
        actual.select("held_out", "lang_pred").distinct(), [(True, "ka"), (False, "ka")]
    )


@pytest.mark.parametrize(
    "n_words", [(300, 0, 0), (300, 100, 0), (100, 200, 150), (2000, 0, 40)]
)
def test_estimates_language_proportions_in_mixed_text(model, n_words):
    rng = random.Random(1)
    parts = {
        lang: generate_text(rng, n, lang) for lang, n in zip(SYLLABLES, n_words) if n
    }
    text = " ".join(parts.values())
    (prediction,) = predict_language_mixtures(model, text)
    shares = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    assert dict(prediction["mixture"]) == pytest.approx(shares, abs=0.02)
    assert (prediction["lang"], prediction["score"]) == max(
        prediction["mixture"], key=lambda pair: pair[1]
    )


def test_single_foreign_syllable_does_not_add_second_language(model):
    rng = random.Random(2)
    (prediction,) = predict_language_mixtures(
        model, f"{generate_text(rng, 50)} berg {generate_text(rng, 50)}"
    )
    assert prediction["mixture"] == [("ka", 1.0)]


def test_long_text_is_not_truncated(model):
    rng = random.Random(3)
    (prediction,) = predict_language_mixtures(
        model, generate_text(rng, 1000) * 200 + generate_text(rng, 1000, "жи") * 200
    )
    assert prediction["lang"] == "жи"


def test_batch_predictions_match_single_row_predictions(model):
    texts = ["k", "ü", None, "TOKA!", "ж", ""]
    assert predict_language_mixtures(model, *texts) == [
        predict_language_mixtures(model, text)[0] for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ٣ \U0001f333"),
        (None, "kaki"),
        (5, "ЖИ"),
        (5, "ЖИ"),
    ]
    docs = make_documents_df(spark, rows)
    actual = docs.select("doc_id", model.identify("text")["lang"])
    assert_rows_equal(
        actual, [(1, "und"), (2, "und"), (3, "und"), (None, "ka"), (5, "жи"), (5, "жи")]
    )
    filtered = filter_by_language_share(docs, model, min_share=0.0)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), rows[3:])


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_dataframe(spark, EXAMPLE_SCHEMA, [("kaki", "b"), ("kaki", "a")])
    )
    assert predict_language_mixtures(tied_model, "kaki")[0]["lang"] == "a"


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(create_dataframe(spark, EXAMPLE_SCHEMA, []))
    assert predict_language_mixtures(empty_model, "kaki") == [
        {"lang": "und", "score": 0.0, "mixture": []}
    ]
    filtered = filter_by_language_share(
        make_documents_df(spark, [(1, "ж"), (2, "12"), (3, None)]), empty_model, 0.5
    )
    assert_rows_equal(filtered.select("doc_id"), [(1,)])


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        train_language_model(
            create_dataframe(spark, EXAMPLE_SCHEMA, [("x", "a"), ("y", "b")])
        )
