"""Cluster near-duplicate documents using the pairs found by the similarity join.

A document is represented by the distinct shingles of its full ``text``, with words split on ASCII
whitespace and A to Z lower-cased. A text with too few words forms a single shingle. A text that is
null or has no words has no shingles and matches nothing, not even its exact duplicates. Every
similar pair is found and verified, although shingles and texts are compared by 64-bit hashes. Only
``doc_id`` and ``text`` are used, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.similarity_join import SLICE_SHINGLES, SimilarityJoin, text_digest
from spanwood.llm.sketches import Similarity
from spanwood.operators.components import label_ends, label_ids
from spanwood.plans.joins import lookup_join, lookup_endpoints
from spanwood.plans.scratch import SizedTable, materialize


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    A row's connected component includes the row itself and is identified by its minimum id.
    Duplicate rows are treated like any other copies, and a null id is used only if the component
    has no other. ``slice_shingles`` limits the work per task and does not affect the result.
    """
    join = SimilarityJoin(docs, similarity, slice_shingles)
    clusters = _non_singleton_clusters(join)
    return lookup_join(
        join.profiles.df, clusters.df, "digest", clusters.rows, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return every similar pair of distinct texts as ``lo``, ``hi`` and ``jaccard``.

    Each text is identified by its minimum ``doc_id``.
    """
    join = SimilarityJoin(docs, similarity, slice_shingles)
    texts = materialize(_distinct_texts(join).select("id", "doc_id"))
    edges = materialize(join.all_links()).df
    id_cols = "digest_doc_id", "partner_doc_id"
    pairs = lookup_endpoints(edges, texts.df, ("digest", "partner"), texts.rows)
    return pairs.select(
        F.least(*id_cols).alias("lo"), F.greatest(*id_cols).alias("hi"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the minimum-id row of each component unchanged, deduplicated by id and text."""
    join = SimilarityJoin(docs, similarity)
    clusters = _non_singleton_clusters(join)
    keyed_docs = docs.select("doc_id", text_digest(), F.struct("*").alias("row"))
    representatives = lookup_join(
        keyed_docs, clusters.df, "digest", clusters.rows, "left"
    ).filter(
        "first_digest IS NULL OR (digest = first_digest AND doc_id <=> component_id)"
    )
    return _drop_exact_duplicates(representatives, join.profiles.df).select("row.*")


def _drop_exact_duplicates(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``digest``, grouping only the texts that have duplicates."""
    counts = profiles.groupBy("doc_id", "digest").count()
    duplicate_digests = materialize(
        counts.filter("count > 1").select("digest").distinct()
    )
    if not duplicate_digests.rows:
        return docs
    unique_docs, duplicate_docs = (
        lookup_join(docs, duplicate_digests.df, "digest", duplicate_digests.rows, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "digest"]))


def _distinct_texts(join: SimilarityJoin) -> DataFrame:
    by_digest = join.profiles.df.filter("n_shingles > 0").groupBy(
        F.col("digest").alias("id")
    )
    return by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))


def _non_singleton_clusters(join: SimilarityJoin) -> SizedTable:
    """Map each ``digest`` in a multi-row component to the component's id, size and first digest."""
    labels = label_ends(join.spanning_links(), ("digest", "partner"))
    texts = label_ids(_distinct_texts(join), labels)
    texts = materialize(texts, n_shared="count_if(n_rows > 1 OR id != component)")
    components = texts.df.groupBy("component").agg(
        F.expr("min(doc_id) AS component_id"),
        F.expr("sum(n_rows) AS component_size"),
        F.expr("min_by(id, struct(doc_id IS NULL, doc_id, id)) AS first_digest"),
    )
    non_singletons = components.filter("component_size > 1")
    members = lookup_join(
        texts.df, non_singletons, "component", texts.totals["n_shared"]
    )
    return materialize(members.selectExpr("id AS digest", *components.columns[1:]))
