"""Detect license names and notices, including modified ones, by diagonal voting.

Each sliding word n-gram of a document is joined to its occurrences in the templates. A match votes
for its *diagonal*: the document position minus the template position. An exact copy puts all its
votes on one diagonal, while inserted or deleted words shift the remaining votes to a nearby one.
Nearby diagonals are merged, and the span they cover is verified by edit distance.

Only built-in Spark functions are used. Texts are scanned once and never shuffled: each match
carries the few words of context needed to reconstruct its span.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwood.llm.license_templates import TEMPLATES, Template
from spanwood.llm.words import ALPHANUMERIC

# Each template uses the largest of these n-gram widths that fits its word count.
NGRAM_WIDTHS = (4, 2, 1)
# In words: the maximum diagonal shift from one edit, and the maximum context stored with a match.
MAX_DRIFT = 8
REACH = 16
# Minimum fraction of a template's n-grams that a span must match to go on to verification.
MIN_VOTE_SHARE = 0.25
BLOCK_WORDS = 256
# Caps the size of the template n-gram table, which is broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

# List characters individually: Java regex uses a lookup table for them, but tests ranges in turn.
SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(ALPHANUMERIC, chr(code))
)
# The only non-ASCII characters whose lower-case form contains an ASCII letter.
DOTTED_I, KELVIN = "\u0130", "\u212a"

DOCUMENT_COLUMNS = ("doc_id", "digest", "n_words")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified license ``spans`` of each full ``text``.

    A span has a ``start`` and ``end`` (zero-based word offsets, end exclusive), its template's
    ``name`` and ``label``, and its ``similarity`` to that template. Spans are sorted and may
    overlap. Matching is case-insensitive for A to Z only, and ASCII punctuation is treated as a
    word separator.

    A null or empty text has no words and no spans. Rows are deduplicated by id and text, a null id
    is treated like any other id, and other columns are ignored.
    """
    words = [
        re.findall(f"{ALPHANUMERIC}+", _ascii_lower(entry.text)) for entry in templates
    ]
    if not (words and all(words) and sum(map(len, words)) <= MAX_TEMPLATE_WORDS):
        raise ValueError(
            f"templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    templates_df = _template_table(docs.sparkSession, templates, words)
    doc_words = _split_words(
        "text", ascii_templates=all(entry.text.isascii() for entry in templates)
    )
    matches = _match_ngrams(
        docs, doc_words, templates_df, sorted(set(map(_ngram_width, words)))
    )
    verified = _verify_runs(_merge_diagonals(matches), templates_df)
    spans = F.sort_array(F.collect_list("span")).alias("spans")
    return verified.groupBy(*DOCUMENT_COLUMNS).agg(spans).drop("digest")


def _template_table(
    spark: SparkSession, templates: Sequence[Template], words: list[list[str]]
) -> DataFrame:
    rows = [
        F.struct(
            *map(
                F.lit,
                (name, label, " ".join(tokens), float(threshold), _ngram_width(tokens)),
            )
        )
        for (name, label, _, threshold), tokens in zip(templates, words)
    ]
    exploded = spark.range(1, numPartitions=1).select(F.posexplode(F.array(*rows)))
    columns = "template", "name", "label", "wording", "min_similarity", "width"
    return (
        exploded.select("pos", "col.*")
        .toDF(*columns)
        .withColumn("words", F.split("wording", " "))
    )


def _match_ngrams(
    docs: DataFrame, words: Column, templates: DataFrame, widths: list[int]
) -> DataFrame:
    """Return a row per n-gram and matching template ``place``, and at least one per document."""
    template_words = templates.select("*", F.posexplode("words").alias("at", "word"))
    ngram_starts = template_words.filter("at + width <= size(words)")
    template_ngrams = ngram_starts.select(
        F.coalesce(
            *(F.when(F.col("width") == k, _ngram_hash(k)) for k in widths)
        ).alias("gram"),
        "template",
        F.col("at").alias("place"),
        F.expr(
            f"if(min_similarity < 1, least({MAX_DRIFT}, size(words) DIV 2), 0) AS drift"
        ),
    )
    # The shortest n-gram at a position is a prefix of the rest, so one lookup filters all widths.
    prefix_hash = _ngram_hash(min(widths))
    is_candidate = prefix_hash.isin(F.broadcast(ngram_starts.select(prefix_hash)))
    # Rows carry a block of words rather than the whole document, which keeps row size bounded.
    block_starts = f"sequence(0, greatest(n_words - 1, 0), {BLOCK_WORDS})"
    doc_ngrams = (
        docs.select("doc_id", F.xxhash64("text").alias("digest"), words.alias("words"))
        .withColumn("n_words", F.size("words"))
        .selectExpr("*", f"explode({block_starts}) AS start")
        .withColumn("words", F.slice("words", F.col("start") + 1, BLOCK_WORDS + REACH))
        .selectExpr(
            "*", f"posexplode_outer(slice(words, 1, {BLOCK_WORDS})) AS (at, word)"
        )
        .withColumn("position", F.expr("start + coalesce(at, 0)"))
        .filter(is_candidate | (F.col("position") == 0))
        .select("*", F.explode(F.array(*map(_ngram_hash, widths))).alias("gram"))
    )
    joined = doc_ngrams.join(F.broadcast(template_ngrams), "gram", "left")
    # Spark buffers all of a document's matches at once, and a string is smaller than an array.
    context_expr = f"array_join(slice(words, at + 1, {REACH}), ' ')"
    return joined.filter("template IS NOT NULL OR position = 0").selectExpr(
        *DOCUMENT_COLUMNS,
        "template",
        "drift",
        "place",
        "position - place AS diagonal",
        f"nvl2(template, struct(position, {context_expr} AS text), NULL) AS hit",
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge nearby diagonals into runs and collect each run's ``votes`` in document order.

    Diagonals that start at the same template position are separate copies and are not merged.
    """
    diagonals = matches.groupBy(*DOCUMENT_COLUMNS, "template", "drift", "diagonal").agg(
        F.collect_set("hit").alias("votes"), F.min("place").alias("place")
    )
    window = Window.partitionBy(*DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= F.col("drift")
    continues_run = within_drift & (F.col("place") != F.lag("place").over(window))
    flagged = diagonals.withColumn("opens", F.when(continues_run, 0).otherwise(1))
    runs = flagged.withColumn("run", F.sum("opens").over(window))
    votes = F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    return runs.groupBy(*DOCUMENT_COLUMNS, "template", "run").agg(votes)


def _verify_runs(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``span`` of each run, or null if it is not similar enough to its template."""
    matched_text_expr = """array_join(flatten(transform(votes, (vote, i) -> slice(split(vote.text, ' '), 1,
        coalesce(get(votes, i + 1).position - vote.position, width)))), ' ')"""
    similarity_expr = f"""if(
        size(votes) >= {MIN_VOTE_SHARE} * (size(words) - width + 1)
            AND min_similarity * length(found) <= length(wording),
        1 - levenshtein(found, wording) / greatest(length(found), length(wording)), NULL)"""
    span_expr = """struct(votes[0].position AS start, element_at(votes, -1).position + width AS end,
                     name, label, similarity)"""
    return (
        runs.join(F.broadcast(templates), "template", "left")
        .withColumn("found", F.expr(matched_text_expr))
        .withColumn("similarity", F.expr(similarity_expr))
        .selectExpr(
            *DOCUMENT_COLUMNS,
            f"if(similarity >= min_similarity, {span_expr}, NULL) AS span",
        )
    )


def _split_words(text_col: str, ascii_templates: bool) -> Column:
    """Split a text column into words, lower-casing A to Z.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters. That is safe for
    ASCII-only templates as long as those letters stay non-ASCII.
    """
    can_use_lower = F.octet_length(text_col) == F.length(text_col)
    if ascii_templates:
        lowers_to_ascii = F.col(text_col).contains(DOTTED_I) | F.col(text_col).contains(
            KELVIN
        )
        can_use_lower |= F.is_valid_utf8(text_col) & ~lowers_to_ascii
    # Without a collation, lower-casing "I" would depend on the JVM locale.
    unicode_lowered = F.collate(F.lower(F.collate(text_col, "UNICODE")), "UTF8_BINARY")
    ascii_lowered = F.translate(
        text_col, string.ascii_uppercase, string.ascii_lowercase
    )
    lowered = F.coalesce(
        F.when(can_use_lower, unicode_lowered).otherwise(ascii_lowered), F.lit("")
    )
    return F.regexp_extract_all(lowered, F.lit(f"[^{SEPARATORS}]+"), 0)


def _ngram_hash(width: int) -> Column:
    return F.xxhash64(
        "word", *(F.get("words", F.col("at") + offset) for offset in range(1, width))
    )


def _ngram_width(words: list[str]) -> int:
    return next(width for width in NGRAM_WIDTHS if width <= len(words))


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
