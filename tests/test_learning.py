"""Test that models avoid data leakage and log their evaluation metrics."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from spanwood.operators.labels import held_out_accuracy, get_training_classes
from spanwood.operators.weight_model import predict_weights
from spanwood.queries import learning
from spanwood.sources.tables import read_edge_table, read_table
from tests.support import assert_rows_equal

LABEL_SCHEMA = "id bigint, vertex_class string, fold string"


def test_training_excludes_test_rows_and_accuracy_excludes_training_ids(spark):
    rows = [(1, "b", "train"), (1, "a", "test"), (2, None, "train")]
    rows += [(2, "c", "test"), (3, "a", "test")]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    assert_rows_equal(get_training_classes(labels), [(1, "b")])
    predictions = spark.range(5).withColumn("predicted_class", F.lit("a"))
    assert held_out_accuracy(predictions, labels) == 0.5


def test_link_weight_does_not_leak_into_its_own_prediction(spark, odd_tables):
    edges = read_edge_table(spark, odd_tables)
    before = {row[:2]: row.predicted_weight for row in predict_weights(edges).collect()}
    for link in [(200, 201), (403, 404)]:
        is_target = F.expr(f"(least(src, dst), greatest(src, dst)) = {link}")
        perturbed = edges.withColumn(
            "weight", F.when(is_target, 1e6).otherwise(F.col("weight"))
        )
        after = {
            row[:2]: row.predicted_weight
            for row in predict_weights(perturbed).collect()
        }
        assert after[link] == before[link]
        assert after != before


def get_logged_metric(caplog, name: str) -> float:
    (record,) = [record for record in caplog.records if record.msg.startswith(name)]
    return record.args[0]


def test_logs_accuracy(spark, odd_tables, caplog):
    caplog.set_level("INFO", "spanwood")
    predictions = learning.predict_vertex_labels(spark, odd_tables)
    accuracy = held_out_accuracy(
        predictions, read_table(spark, odd_tables, "vertex_labels")
    )
    assert 0 < get_logged_metric(caplog, "accuracy") == accuracy


def test_logs_mean_absolute_error(spark, odd_tables, caplog):
    caplog.set_level("INFO", "spanwood")
    rows = learning.predict_link_weights(spark, odd_tables).dropna().collect()
    mae = statistics.mean(abs(row.known_weight - row.predicted_weight) for row in rows)
    assert get_logged_metric(caplog, "mean absolute error") == pytest.approx(mae)
