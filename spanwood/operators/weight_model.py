"""Link weight prediction from vertex degrees and the weights of neighbouring links.

Links are bucketed (``kind``) by the order of magnitude of their larger endpoint degree. The
prediction is a weight quantile of the link's bucket: the median, shifted according to how often
the other links at its endpoints lie above or below their own medians. Links are hashed into folds,
and each prediction uses only out-of-fold weights. This prevents target leakage, so the error on
known links is a valid estimate of the error on unknown ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.edges import is_finite, canonical_endpoints
from spanwood.operators.edges import drop_self_loops
from spanwood.plans.joins import lookup_endpoints
from spanwood.plans.scratch import materialize

NUM_FOLDS = 5
# Quantiles are computed at 1/20, 2/20, ... 19/20, with a resolution of 1/64 on a log2 scale.
NUM_QUANTILES = 19
BINS_PER_OCTAVE = 64
# A bucket with fewer known weights than this falls back to the global quantiles.
MIN_SUPPORT = 10
ALL_KINDS = -1
# Smooth each vertex's bias towards zero, as if it had this many extra links at their median.
PRIOR_LINK_COUNT = 4


def predict_weights(edges: DataFrame) -> DataFrame:
    """Return ``predicted_weight`` and the minimum finite ``known_weight`` per pair ``lo < hi``."""
    links = _links_with_kind(edges)
    # Safe to broadcast: there are at most 64 buckets, one per bit length of a degree.
    links = links.join(
        F.broadcast(materialize(_compute_out_of_fold_quantiles(links)).df), "kind"
    )

    residual_signs = links.filter("known_weight IS NOT NULL").selectExpr(
        "explode(array(lo, hi)) AS id",
        *(
            f"if(fold = {fold}, NULL, sign(known_weight - quantiles[{fold}][{NUM_QUANTILES // 2}]))"
            f" AS side_{fold}"
            for fold in range(NUM_FOLDS)
        ),
    )
    bias_exprs = [
        f"sum({column}) / (count({column}) + {PRIOR_LINK_COUNT})"
        for column in residual_signs.columns[1:]
    ]
    vertex_biases = materialize(
        residual_signs.groupBy("id").agg(
            F.array(*map(F.expr, bias_exprs)).alias("leaning")
        )
    )

    link_bias = "(coalesce(lo_leaning[fold], 0) + coalesce(hi_leaning[fold], 0)) / 2"
    quantile = f"quantiles[fold][int(round({NUM_QUANTILES // 2} * (1 + {link_bias})))]"
    return lookup_endpoints(
        links, vertex_biases.df, ("lo", "hi"), vertex_biases.rows, "left"
    ).selectExpr(
        "lo", "hi", "known_weight", f"coalesce({quantile}, 0D) AS predicted_weight"
    )


def _links_with_kind(edges: DataFrame) -> DataFrame:
    known_weight = F.min(F.when(is_finite("weight"), F.col("weight"))).alias(
        "known_weight"
    )
    links = materialize(
        drop_self_loops(edges).groupBy(*canonical_endpoints()).agg(known_weight)
    ).df
    degrees = materialize(
        links.selectExpr("explode(array(lo, hi)) AS id").groupBy("id").count()
    )
    bucketed_links = lookup_endpoints(
        links, degrees.df, ("lo", "hi"), degrees.rows
    ).selectExpr(
        *links.columns,
        "length(bin(greatest(lo_count, hi_count))) AS kind",
        f"int(pmod(xxhash64(lo, hi), {NUM_FOLDS})) AS fold",
    )
    return materialize(bucketed_links).df


def _compute_out_of_fold_quantiles(links: DataFrame) -> DataFrame:
    """Compute ``quantiles[fold]`` for each ``kind`` from the known weights in all other folds.

    Quantiles are derived from histograms, which have a bounded number of bins and, unlike a
    quantile sketch, do not depend on row order.
    """
    log_bin = f"floor(log2(abs(known_weight)) * {BINS_PER_OCTAVE})"
    weight_bin = F.expr(f"struct(sign(known_weight), {log_bin}) AS bin")
    histograms = links.groupBy("kind", "fold", weight_bin).agg(
        F.expr("count(known_weight) AS n"), F.expr("min(known_weight) AS value")
    )
    pooled = histograms.withColumn("kind", F.explode(F.array("kind", F.lit(ALL_KINDS))))
    pooled = pooled.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)))
    )
    bins = pooled.groupBy("kind", "target", "bin").agg(
        F.expr("sum(if(fold = target, 0, n)) AS n"),
        F.expr("min(if(fold = target, NULL, value)) AS value"),
    )

    histogram_window = Window.partitionBy("kind", "target")
    cdf = F.try_divide(
        F.sum("n").over(histogram_window.orderBy("value")),
        F.sum("n").over(histogram_window),
    )
    probabilities = [i / (NUM_QUANTILES + 1) for i in range(1, NUM_QUANTILES + 1)]
    quantile_exprs = [f"min(if(share >= {p}D, value, NULL))" for p in probabilities]
    fitted = bins.withColumn("share", cdf).groupBy("kind", "target")
    fitted = fitted.agg(
        F.array(*map(F.expr, quantile_exprs)).alias("own"), F.sum("n").alias("support")
    )

    global_quantiles = F.when(F.col("kind") == ALL_KINDS, F.col("own"))
    fallback = F.max(global_quantiles).over(Window.partitionBy("target"))
    selected_quantiles = F.when(
        F.col("support") >= MIN_SUPPORT, F.col("own")
    ).otherwise(fallback)
    quantiles_by_fold = F.expr(
        "sort_array(collect_list(struct(target, used))).used AS quantiles"
    )
    return (
        fitted.withColumn("used", selected_quantiles)
        .groupBy("kind")
        .agg(quantiles_by_fold)
    )
