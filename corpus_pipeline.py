"""Pipeline from raw documents to packed training sequences, built on ``spanwood.llm``.

Each stage takes a Spark session, the output of the previous stage, and the table directory.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.llm.contamination import drop_contaminated
from spanwood.llm.jobs import corpus_job
from spanwood.llm.language import filter_by_language_share, train_language_model
from spanwood.llm.near_duplicates import drop_near_duplicates
from spanwood.llm.packing import pack_documents
from spanwood.llm.personal_data import redact_pii
from spanwood.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from spanwood.plans.scratch import run_with_cleanup, materialize
from spanwood.sources.tables import read_table

# Low enough to keep any bilingual text, and texts with a header and footer in other languages.
MIN_LANGUAGE_SHARE = 0.4


@corpus_job
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including null texts and texts without letters.

    The model is trained on rows with a ``lang`` label. If there are none, only null texts and
    texts without letters are dropped.
    """
    return filter_by_language_share(
        docs, train_language_model(docs), MIN_LANGUAGE_SHARE
    )


@corpus_job
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ``doc_id`` in each group.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


@corpus_job
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole ``benchmark`` item or ten consecutive words of one.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@corpus_job
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as '<EMAIL>' and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return docs.withColumn("text", redact_pii("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


@corpus_job
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids`` and sequence position.

    A null or empty text produces only the end-of-document token.
    """
    packed = pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_with_cleanup(lambda: materialize(stage(spark, docs, sf_dir)).df)
    return docs
