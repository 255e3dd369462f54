"""Label propagation and vertex classification from ``(id, vertex_class, fold)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.graph import Graph
from spanwood.operators.clusters import (
    cut_ladders,
    fill_missing_thresholds,
    forest_up_to,
)
from spanwood.operators.components import label_ends, label_ids, isolated_vertices
from spanwood.operators.edges import argmin, links
from spanwood.operators.forest import LINK_ORDER, spanning_forest
from spanwood.plans.joins import (
    materialize_if_large,
    lookup_join,
    lookup_endpoints,
    with_join_hint,
)
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import materialize

# Smooth a fragment's vote share as if it had this many extra votes for other classes.
SMOOTHING_PSEUDOCOUNT = 2


def get_known_classes(labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``id``, with ``is_test`` and its smallest class in that fold.

    An id labelled in both the 'train' and 'test' folds is treated as a training id.
    """
    valid_labels = labels.dropna(subset=["id", "vertex_class"]).filter(
        "fold IN ('train', 'test')"
    )
    valid_labels = valid_labels.withColumn("is_test", F.col("fold") == "test")
    return argmin(valid_labels, ["id"], ("is_test", "vertex_class"))


def get_training_classes(labels: DataFrame) -> DataFrame:
    """Return ``(id, vertex_class)`` for the training ids, using only the 'train' fold."""
    return get_known_classes(labels.filter("fold = 'train'")).drop("is_test")


def propagate_seed_labels(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Assign each vertex the ``seed_id`` and class of the seed in its tree.

    The trees form the minimum-weight forest with one seed per tree, computed as the minimum
    spanning forest of the graph with all seeds contracted into one vertex.
    """
    seeds = materialize(seeds, fused="coalesce(min(id), 0)")
    seed_flags = seeds.df.selectExpr("id", "true AS seed")
    edges = materialize(links(graph.edges)).df
    flagged_edges = lookup_endpoints(
        edges, seed_flags, ("lo", "hi"), seeds.rows, "left"
    )
    endpoint_exprs = [
        f"if({end}_seed, {seeds.totals['fused']}L, {end})" for end in ("lo", "hi")
    ]
    forest = spanning_forest(
        flagged_edges.filter("lo_seed IS NULL OR hi_seed IS NULL"),
        LINK_ORDER,
        endpoint_exprs,
    )

    trees = label_ids(graph.vertex_ids(), label_ends(forest.edges))
    trees = materialize(trees.toDF("id", "tree")).df
    tree_seeds = trees.join(
        with_join_hint(seeds.df, seeds.rows), "id"
    ).withColumnRenamed("id", "seed_id")
    return lookup_join(trees, tree_seeds, "tree", seeds.rows, "left").drop("tree")


def score_thresholds(
    edges: DataFrame, labels: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Count the test ids that match their cluster's most common training class, per ``threshold``.

    The lowest threshold with the highest ``n_correct`` is flagged as ``chosen``.
    """
    known_classes, forest = run_concurrently(
        edges.sparkSession,
        lambda: materialize(get_known_classes(labels), n_test="count_if(is_test)"),
        lambda: forest_up_to(edges, thresholds),
    )
    labelled = forest.ladders.df.join(
        with_join_hint(known_classes.df, known_classes.rows), "id"
    )
    members = cut_ladders(labelled, forest, thresholds).dropna(subset="cluster")
    class_counts = members.groupBy("threshold", "cluster", "vertex_class").agg(
        F.expr("-count_if(NOT is_test) AS against"),
        F.expr("count_if(is_test) AS n_tested"),
    )
    order = "against", "vertex_class", "n_tested"
    majority_classes = argmin(
        class_counts.filter("against < 0"), ("threshold", "cluster"), order
    )
    scores = majority_classes.groupBy("threshold").agg(
        F.sum("n_tested").alias("n_correct")
    )
    ranking_expr = (
        "sort_array(collect_list(struct(-n_correct AS against, threshold))) AS ranking"
    )
    ranked = fill_missing_thresholds(scores, thresholds).selectExpr(ranking_expr)
    return ranked.selectExpr("posexplode(ranking) AS (place, score)").selectExpr(
        "score.threshold",
        f"{known_classes.totals['n_test']}L AS n_test",
        "-score.against AS n_correct",
        "place = 0 AS chosen",
    )


def predict_classes(graph: Graph, training: DataFrame) -> DataFrame:
    """Return a ``predicted_class`` for every vertex, given ``(id, vertex_class)`` training rows.

    The fragments containing a vertex are neighbourhoods of increasing size, connected by low-weight
    edges. Each predicts its most common training class, and the most confident prediction is used.
    Vertices with no training id in their component fall back to the most common class overall.
    """
    class_counts = (
        training.groupBy("vertex_class")
        .count()
        .orderBy(F.desc("count"), "vertex_class")
    )
    hierarchy, known_classes, most_common = run_concurrently(
        training.sparkSession,
        lambda: spanning_forest(links(graph.edges), LINK_ORDER).ladders,
        lambda: materialize(training),
        class_counts.first,
    )
    majority_votes = materialize_if_large(
        _compute_majority_votes(
            hierarchy.df.join(
                with_join_hint(known_classes.df, known_classes.rows), "id"
            )
        ),
        hierarchy.rows,
    )

    memberships = hierarchy.df.selectExpr("id", "explode(fragments) AS fragment")
    candidates = lookup_join(
        memberships, majority_votes.df, "fragment", majority_votes.rows, "left"
    ).fillna(0.0, "doubt")
    predictions = argmin(candidates, ["id"], ("doubt", "vertex_class")).drop("doubt")
    all_vertices = predictions.unionByName(
        isolated_vertices(graph, hierarchy), allowMissingColumns=True
    )
    fallback = F.lit(most_common["vertex_class"] if most_common else None)
    return all_vertices.select(
        "id", F.coalesce("vertex_class", fallback).alias("predicted_class")
    )


def _compute_majority_votes(labelled_vertices: DataFrame) -> DataFrame:
    """Return each fragment's most common class, with its negated smoothed share as ``doubt``."""
    votes = labelled_vertices.selectExpr(
        "explode(fragments) AS fragment", "vertex_class"
    )
    class_counts = votes.groupBy("fragment", "vertex_class").agg(
        F.expr("-count(*) AS against")
    )
    total_votes = F.expr("-sum(against) AS n_votes")
    majority_classes = argmin(
        class_counts, ["fragment"], ("against", "vertex_class"), also=[total_votes]
    )
    negated_confidence = F.col("against") / (F.col("n_votes") + SMOOTHING_PSEUDOCOUNT)
    return majority_classes.select(
        "fragment", negated_confidence.alias("doubt"), "vertex_class"
    )


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> float | None:
    """Return the accuracy over the test ids in ``predictions``, or None if there are none."""
    test_predictions = predictions.join(
        get_known_classes(labels).filter("is_test"), "id"
    )
    return test_predictions.selectExpr(
        "avg(int(predicted_class <=> vertex_class))"
    ).first()[0]
