"""Queries that predict vertex classes and link weights from the graph and ``vertex_labels``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanwood.operators import labels, weight_model
from spanwood.plans.scratch import materialize
from spanwood.queries.catalog import query
from spanwood.sources.tables import read_edge_table, read_graph_tables, read_table

log = logging.getLogger(__name__)

CANDIDATE_THRESHOLDS = (0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5)


@query
def seeded_forest_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each vertex the training seed whose tree reaches it at lowest cost, and its class."""
    seeds = labels.get_training_classes(read_table(spark, tables, "vertex_labels"))
    return labels.propagate_seed_labels(read_graph_tables(spark, tables), seeds)


@query
def learn_cut_threshold(
    spark: SparkSession, tables: str, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Score single-linkage thresholds to find the one that best predicts the test labels."""
    vertex_labels = read_table(spark, tables, "vertex_labels")
    return labels.score_thresholds(
        read_edge_table(spark, tables), vertex_labels, thresholds
    )


@query
def predict_vertex_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a class for every vertex from the training fold and log the test accuracy."""
    vertex_labels = read_table(spark, tables, "vertex_labels")
    graph = read_graph_tables(spark, tables)
    predictions = materialize(
        labels.predict_classes(graph, labels.get_training_classes(vertex_labels))
    ).df
    log.info(
        "accuracy on test ids: %s", labels.held_out_accuracy(predictions, vertex_labels)
    )
    return predictions


@query
def predict_link_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a weight for every link and log the mean absolute error on known weights."""
    predictions = weight_model.predict_weights(read_edge_table(spark, tables))
    scored = materialize(predictions, error="avg(abs(known_weight - predicted_weight))")
    log.info(
        "mean absolute error on links with a known weight: %s", scored.totals["error"]
    )
    return scored.df
