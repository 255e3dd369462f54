"""Queries that run each corpus operator over a full table with production settings.

Every query takes a Spark session and a directory of Parquet tables. Large outputs, such as spans
and token ids, are reduced to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.llm.contamination import WINDOW_WORDS, measure_contamination
from spanwood.llm.jobs import corpus_job
from spanwood.llm.language import train_language_model
from spanwood.llm.license_templates import BASE_PHRASES
from spanwood.llm.licenses import scan_licenses
from spanwood.llm.near_duplicates import find_duplicate_clusters
from spanwood.llm.neighbours import nearest_neighbours
from spanwood.llm.packing import pack_pieces
from spanwood.llm.personal_data import DETECTORS, detect_pii_spans
from spanwood.llm.phrase_index import build_index
from spanwood.llm.sharding import SlotMap, with_sharding_columns, with_shard_row_numbers
from spanwood.llm.tokens import tokenize_into_pieces
from spanwood.llm.toxicity import train_toxicity_model
from spanwood.llm.words import ALPHANUMERIC
from spanwood.plans.scratch import materialize, new_output_folder
from spanwood.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


@corpus_job
def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's main language and language mix. Training excludes ``held_out``."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(3, 1)
    model = train_language_model(docs.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "array_join(map_keys(found.mixture), ',') AS languages",
    )


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's license labels and where it mentions MIT, Apache or GPL licenses."""
    base_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(read_table(spark, tables, "documents"))
    base_spans = F.filter("spans", lambda span: span["name"].isin(base_names))
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


@corpus_job
def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find each document's connected component at 75% Jaccard similarity of five-word shingles."""
    return find_duplicate_clusters(read_table(spark, tables, "documents"))


@corpus_job
def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in ten-word benchmark windows, and summarize matching items."""
    index = build_index(read_table(spark, tables, "documents"))
    overlap = measure_contamination(
        index.df, read_table(spark, tables, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
    return materialize(overlap).df


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '{ALPHANUMERIC}+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), {WINDOW_WORDS}) AS width
    FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: {{start: i, phrase: array_to_string(words[i:i + width - 1], ' ')}}),
        max_depth := 2)
    FROM split JOIN widths ON side = 'doc' OR width = least(len(words), {WINDOW_WORDS})
), hits AS (
    SELECT doc.id, coalesce(item.id::varchar, '') AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE doc.side = 'doc' AND item.side = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'doc' GROUP BY id
"""


@corpus_job
def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the PII spans in each document. The counts and digest exclude obfuscated spans."""
    docs = read_table(spark, tables, "documents")
    pii_df = docs.select("doc_id", detect_pii_spans("text").alias("spans"))
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return pii_df.withColumn(
        "plain", F.expr("filter(spans, s -> NOT s.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in DETECTORS
        ),
        f"sha2({spans_sql('plain')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


@corpus_job
def document_shards(
    spark: SparkSession, tables: str, n_shards: int = 24, maps: str | None = None
) -> DataFrame:
    """Assign each document a byte-balanced ``shard`` and a gapless row number in it, ``slot``.

    The slot map is saved to the directory ``maps``, by default a new one in the shared directory.
    """
    docs = with_sharding_columns(read_table(spark, tables, "documents"))
    checksum_expr = "crc32(coalesce(text, '')) AS text_crc32"
    records = materialize(docs.selectExpr("doc_id", "size", "group", checksum_expr)).df
    slot_map = SlotMap.even(n_shards).rebalanced(records)
    slot_map.save(spark, maps or new_output_folder(spark, "slot-maps"))
    return with_shard_row_numbers(slot_map.assign(records), "slot").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


@corpus_job
def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


@corpus_job
def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels that are not ``held_out``."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


@corpus_job
def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's packed sequence and offset, with a checksum of its token ids."""
    docs = read_table(spark, tables, "documents")
    pieces = tokenize_into_pieces(
        docs, SEQUENCE_TOKENS, END_OF_DOCUMENT, tokenizer_file
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
