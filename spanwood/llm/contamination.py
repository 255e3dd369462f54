"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.llm.phrase_index import build_index, find_matches, indexed_documents
from spanwood.plans.joins import lookup_join
from spanwood.plans.scratch import materialize

WINDOW_WORDS = 10
DOCUMENT_KEY = ["segment", "doc_no"]


def measure_contamination(
    index: DataFrame,
    benchmark_items: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed row.

    ``n_hit`` counts words covered by any match from ``find_matches``, and ``item_ids`` lists the
    matched benchmark items. A document without words, or an empty benchmark, gives no hits or items.
    """
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    matches = find_matches(index, benchmark_items, width, slop).withColumn(
        "n_hit", n_new_hits
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    hits_per_doc = materialize(
        matches.groupBy(DOCUMENT_KEY).agg(
            F.sum("n_hit").alias("n_hit"), item_ids.alias("item_ids")
        )
    )
    joined_df = indexed_documents(index).join(hits_per_doc.df, DOCUMENT_KEY, "left")
    hit_cols = "coalesce(n_hit, 0) AS n_hit", "coalesce(item_ids, array()) AS item_ids"
    return joined_df.selectExpr("doc_id", "n_words", *hit_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark_items: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` matches no benchmark n-gram. Ids are ignored."""
    index = build_index(docs.select(F.xxhash64("text").alias("doc_id"), "text"))
    matches = find_matches(index.df, benchmark_items, width, slop)
    contaminated = materialize(
        matches.select(F.col("doc_id").alias("digest")).distinct()
    )
    index.discard()
    hashed_df = docs.select(
        F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    return lookup_join(
        hashed_df, contaminated.df, "digest", contaminated.rows, "left_anti"
    ).select("row.*")
