"""Language identification for documents that may mix languages.

A text is modelled as a mixture: each short segment is drawn from one language, and a language is a
distribution over hashed byte n-grams. Expectation-maximisation estimates the mixture weights, and
the set of languages is selected by penalised likelihood. Based on Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents", 2014.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.llm.arrays import Batches, lengths_to_offsets, concat_ranges
from spanwood.llm.words import char_class_mask, padded_bytes, chunk_texts

UNDETERMINED = "und"
LETTER = r"\p{L}"
PREDICTION_SCHEMA = "struct<lang: string, score: double, mixture: map<string, double>>"

NGRAM_ORDERS = (2, 4)
BUCKET_BITS = 17
# Sentinel bucket for n-grams that would run past the end of their text. It favours no language.
NO_NGRAM = 1 << BUCKET_BITS
SMOOTHING = 1e-7
# Caps the size of the model, which is sent to every task and takes 0.5 MB per language.
MAX_LANGUAGES = 256

SEGMENT_BYTES = 32
# Maximum log-likelihood ratio, in nats, that a single segment can contribute against a language.
MAX_EVIDENCE = 30.0
EM_STEPS = 8
REFIT_STEPS = 2


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets for each language.

    A text is assigned at most ``max_mixed`` languages. Each must raise its log-likelihood by
    ``penalty`` nats plus half the logarithm of the text length.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    max_mixed: int = 4
    penalty: float = 25.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the dominant ``lang``, its share as ``score``, and the ``mixture``.

        Uses the full text and no other column. If the text is null or has no letters, or the model
        has no languages, the result is 'und' with score 0 and an empty mixture. Ties are broken by
        language name in ascending order.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.mixtures(texts[chunk]) for chunk in chunk_texts(texts)]
            )

        return F.arrow_udf(identify_batch, PREDICTION_SCHEMA)(text)

    def mixtures(self, texts: pa.Array) -> pa.StructArray:
        """Return the same predictions as ``identify`` for an in-memory array of texts."""
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
            shares[:, 1:] = (
                self._select(self._stretches(texts)) * np.asarray(has_letter)
            ).T
        names = pa.array([UNDETERMINED, *self.languages])
        present = shares > 0
        mixture = pa.MapArray.from_arrays(
            lengths_to_offsets(present.sum(axis=1)),
            names.take(present.nonzero()[1]),
            shares[present],
        )
        fields = [names.take(shares.argmax(axis=1)), shares.max(axis=1), mixture]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "mixture"])

    def _stretches(self, texts: pa.Array) -> _SegmentLikelihoods:
        data, offsets = _normalize_texts(texts)
        counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        starts = np.repeat(offsets[:-1], counts) + SEGMENT_BYTES * concat_ranges(
            0, counts
        )
        log_probs = np.zeros((len(self.languages), len(starts)))
        for buckets in _ngram_buckets(data, offsets):
            for total, table in zip(log_probs, self.log_probabilities):
                total += np.add.reduceat(table.take(buckets), starts)
        log_ratios = np.maximum(
            (log_probs - log_probs.max(axis=0)) / len(NGRAM_ORDERS), -MAX_EVIDENCE
        )
        return _SegmentLikelihoods(
            np.exp(log_ratios), np.diff(starts, append=len(data)), counts
        )

    def _select(self, segments: _SegmentLikelihoods) -> np.ndarray:
        """Fit all languages, refit the top 1, 2, ..., and return the best mixture for each text."""
        all_shares = np.ones((len(self.languages), len(segments.counts)))
        all_shares = segments.fit(all_shares, EM_STEPS)
        ranks = np.argsort(-all_shares, axis=0, kind="stable").argsort(axis=0)
        language_penalty = (
            self.penalty + np.log(segments.per_text(segments.lengths)) / 2
        )
        best_shares, best_score = all_shares, -np.inf
        for n_languages in range(1, min(self.max_mixed, len(self.languages)) + 1):
            shares = segments.fit(all_shares * (ranks < n_languages), REFIT_STEPS)
            score = segments.log_likelihood(shares) - n_languages * language_penalty
            best_shares = np.where(score > best_score, shares, best_shares)
            best_score = np.maximum(score, best_score)
        return best_shares


@dataclass(frozen=True)
class _SegmentLikelihoods:
    """Holds ``likelihoods[language, segment]`` for texts with ``counts`` segments each."""

    likelihoods: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def fit(self, shares: np.ndarray, steps: int) -> np.ndarray:
        """Refine ``shares[language, text]`` by expectation-maximisation. Zero shares stay zero."""
        for _ in range(steps):
            joint = self._joint(shares)
            expected_bytes = self.per_text(joint * (self.lengths / joint.sum(axis=0)))
            shares = expected_bytes / expected_bytes.sum(axis=0)
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self._joint(shares).sum(axis=0)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.counts, axis=1) * self.likelihoods


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null in either column are skipped, duplicate rows are all counted, and other columns
    are ignored. Empty input produces a model with no languages.
    """
    labelled = examples.select("text", "lang").dropna()
    language_rows = (
        examples.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)

    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages), "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), NO_NGRAM + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    observed = np.flatnonzero(counts[:, :NO_NGRAM].any(axis=1))
    counts = counts[observed, :NO_NGRAM]
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True) + SMOOTHING).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages[i] for i in observed), np.pad(log_probs, ((0, 0), (0, 1)))
    )


def filter_by_language_share(
    docs: DataFrame, model: LanguageModel, min_share: float
) -> DataFrame:
    """Return the rows, unchanged, where one language's share of ``text`` exceeds ``min_share``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    return docs.filter(model.identify("text")["score"] > min_share)


def _count_ngrams(languages: list[str], batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts per task, so shuffle size does not grow with the task's input."""
    counts = np.zeros((len(languages), NO_NGRAM + 1), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts = counts[languages.index(language.as_py())]
            for chunk in chunk_texts(texts):
                for buckets in _ngram_buckets(*_normalize_texts(texts[chunk])):
                    language_counts += np.bincount(
                        buckets, minlength=len(language_counts)
                    )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.flat[nonzero_indices]})


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased bytes and offsets, collapsing each ASCII non-letter run to a zero byte."""
    data, offsets = padded_bytes(pc.utf8_lower(texts))
    is_letter = char_class_mask(data, r"[a-z\x80-\xFF]")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    dropped_indices = np.flatnonzero(~keep_mask)
    return (data * is_letter)[keep_mask], offsets - np.searchsorted(
        dropped_indices, offsets
    )


def _ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each byte."""
    four_bytes = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=1).copy()
    for order in NGRAM_ORDERS:
        ngrams = (four_bytes << 8 * (4 - order)) + order
        # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
        buckets = (ngrams * 0x9E3779B1 >> 32 - BUCKET_BITS).astype(np.intp)
        n_incomplete = np.minimum(np.diff(offsets), order - 1)
        buckets[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = NO_NGRAM
        yield buckets
