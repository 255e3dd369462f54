"""The toxicity classifier. The insults in the small cases are made up for the tests."""

from __future__ import annotations

import random
import zlib
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pytest

from spanwood.llm import queries
from spanwood.llm.convolution import ConvolutionalNet, EncodedTexts, fit_net
from spanwood.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    create_dataframe,
    generate_text,
    write_tables,
)
from tests.support import assert_rows_equal

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"


def generate_examples(
    seed: int, count: int, toxic: str = "grumpkin", clean: str = ""
) -> list[tuple]:
    """Generate ``(doc_id, text, lang)`` rows, where odd-numbered documents are toxic."""
    rng, rows = random.Random(seed), []
    for id_ in range(count):
        lang = rng.choice(["ka", "жи"])
        phrase = toxic if id_ % 2 else clean
        rows.append(
            (
                id_,
                f"{generate_text(rng, 12, lang)} {phrase} {generate_text(rng, 12, lang)}",
                lang,
            )
        )
    return rows


def encode_examples(rows) -> tuple[EncodedTexts, np.ndarray]:
    return EncodedTexts.of(pa.array([row[1] for row in rows])), np.array(
        [row[0] % 2 for row in rows]
    )


def train_on_edge_case_rows(spark):
    rows = generate_examples(0, 300) + [
        (300, None, None),
        (None, "x", "ka"),
        (1, "", "ka"),
    ]
    labels = [(id_, id_ % 2) for id_ in range(310)] + [
        (None, 1),
        (2, None),
        (3, 1),
        (4, 7),
    ]
    return train_toxicity_model(
        create_dataframe(spark, DOCS, rows), create_dataframe(spark, LABELS, labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_on_edge_case_rows(spark)


def test_classifies_held_out_documents(spark, largest_tables):
    rows = queries.toxicity_scores(spark, largest_tables).collect()
    labels = read_column_by_id(largest_tables, "labels", "toxic")
    assert len(rows) == len(read_column_by_id(largest_tables, "documents", "lang"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.8 and (clean_scores >= 0.5).mean() < 0.02


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(flipped: bool):
        flip_mask = [flipped and zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in range(60)]
        labels = [(id_, (id_ + flip) % 2) for id_, flip in enumerate(flip_mask)]
        tables_dir = tmp_path_factory.mktemp("labels")
        tables = write_tables(
            tables_dir, documents=generate_examples(1, 60), labels=labels
        )
        return queries.toxicity_scores(spark, tables).collect()

    assert_rows_equal(compute_scores(flipped=True), compute_scores(flipped=False))


def test_wider_filters_learn_word_order():
    phrases = {"toxic": "grump kin", "clean": "kin grump"}
    net = fit_net(
        *encode_examples(generate_examples(2, 2000, **phrases)), epochs=10, seed=0
    )
    texts, labels = encode_examples(generate_examples(3, 200, **phrases))
    assert ((net.logits(texts) > 0) == labels).mean() > 0.95


def test_log_loss_gradients_match_finite_differences():
    texts, labels = encode_examples(generate_examples(4, 6))
    params = astuple(fit_net(texts, labels, epochs=1, seed=0))
    net = ConvolutionalNet(*(weights.astype(np.float64) for weights in params))
    embedding_rows, gradients = net.gradients(texts, labels)

    def perturb_and_get_loss(weights: np.ndarray, index: tuple, step: float) -> float:
        weights[index] += step
        return np.logaddexp(0, net.logits(texts) * (1 - 2 * labels)).mean()

    for weights, gradient in zip(vars(net).values(), gradients):
        max_index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        index = (
            (embedding_rows[max_index[0]], max_index[1])
            if weights is net.embeddings
            else max_index
        )
        loss_plus, loss_minus, _ = (
            perturb_and_get_loss(weights, index, step) for step in (1e-3, -2e-3, 1e-3)
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    filler = generate_text(random.Random(5), 24) + " "
    texts = [*EDGE_CASE_TEXTS, filler * 10_000, filler * 10_000 + "GRUMPKIN!"]
    docs = make_documents_df(spark, [(None, text) for text in texts] * 2)
    scored_rows = docs.select("text", model.score("text")).collect()
    scores = dict(scored_rows)
    assert_rows_equal(scored_rows, list(scores.items()) * 2)
    assert [text for text in texts if scores[text] >= 0.5] == texts[-1:]
    assert scores[None] == pytest.approx(scores[""])


def test_applies_per_language_thresholds(spark, model):
    assert set(model.thresholds) == {"und", "ka", "жи"}
    lenient_model = replace(model, thresholds=model.thresholds | {"жи": 1000.0})
    rows = generate_examples(6, 20)
    flagged_df = (
        create_dataframe(spark, DOCS, rows)
        .filter(lenient_model.score("text") >= 0.5)
        .select("doc_id")
    )
    assert_rows_equal(
        flagged_df, [(id_,) for id_, _, lang in rows if id_ % 2 and lang == "ka"]
    )


def test_calibrates_thresholds_on_all_labelled_rows_outside_training_sample(
    spark, caplog
):
    """Each language's mean score matches its toxic rate when a term is toxic in only one."""
    rows = generate_examples(8, 1000)
    labels = [(id_, int(id_ % 2 and lang == "ka")) for id_, _, lang in rows]
    with caplog.at_level("INFO", "spanwood.llm.toxicity"):
        trained_model = train_toxicity_model(
            create_dataframe(spark, DOCS, rows),
            create_dataframe(spark, LABELS, labels),
            max_per_label=20,
        )
    (n_calibration_rows,) = (
        record.args[0] for record in caplog.records if "calibrated" in record.msg
    )
    assert 960 <= n_calibration_rows < 1000
    scored_df = create_dataframe(spark, DOCS, rows).select(
        "lang", trained_model.score("text").alias("score")
    )
    mean_scores = dict(scored_df.groupBy("lang").avg("score").collect())
    toxic_rate = np.mean([id_ % 2 for id_, _, lang in rows if lang == "ka"])
    assert mean_scores == pytest.approx({"ka": toxic_rate, "жи": 0}, abs=0.02)


def test_thresholds_are_unchanged_when_labels_are_not_broadcast(
    spark, model, as_if_huge
):
    assert train_on_edge_case_rows(spark).thresholds == model.thresholds


@pytest.mark.parametrize("bound", [{"max_per_label": 0}, {"max_bytes": 10}])
def test_flags_nothing_when_training_sample_is_empty(spark, bound):
    docs = create_dataframe(spark, DOCS, generate_examples(7, 10))
    labels = create_dataframe(spark, LABELS, [(1, 1), (3, 1)])
    untrained_model = train_toxicity_model(docs, labels, **bound)
    assert not untrained_model.languages.languages
    assert docs.filter(untrained_model.score("text") >= 0.5).isEmpty()
