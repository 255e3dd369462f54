"""A small convolutional text classifier in NumPy.

Hashed word embeddings pass through filters of several widths, followed by max-over-time pooling
and a linear layer that produces the logit. Based on Kim, "Convolutional neural networks for
sentence classification", 2014.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spanwood.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)
from spanwood.llm.words import ALPHANUMERIC, Words

NUM_BUCKETS = 1 << 19
# Embedding row 0 is fixed at zero and pads windows that extend past the end of a text.
PADDING = 0
# Each word's embedding includes a prefix embedding, so unseen forms resemble known ones.
STEM_BYTES = 5
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
WINDOW = max(FILTER_WIDTHS)
FILTERS_PER_WIDTH = 16
WINDOW_BATCH_SIZE = 4096
WORD_COUNT_BATCH_SIZE = 1 << 18

TRAIN_BATCH_SIZE = 32
LEARNING_RATE = 0.1
WORD_DROPOUT = 0.1
# Additive smoothing pseudocount (in neutral texts), and the threshold below which a log-ratio is 0.
SMOOTHING_TEXTS = 10
MIN_LOG_RATIO = 0.5


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as (word, stem) hash ``buckets``. Each text ends with one window of padding."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        words = Words.split(texts, ALPHANUMERIC)
        hashes = np.column_stack([words.hashes(), mix64(words.prefixes(STEM_BYTES))])
        n_words = np.diff(words.bounds)
        offsets = lengths_to_offsets(n_words + WINDOW)
        buckets = np.full((offsets[-1], 2), PADDING, np.int32)
        buckets[concat_ranges(offsets[:-1], n_words)] = np.maximum(
            hashes % NUM_BUCKETS, 1
        )
        return cls(buckets, offsets)

    @classmethod
    def joined(cls, parts: list[EncodedTexts]) -> EncodedTexts:
        buckets = [np.empty((0, 2), np.int32), *(part.buckets for part in parts)]
        lengths = [np.empty(0, np.int64), *(np.diff(part.bounds) for part in parts)]
        return cls(np.concatenate(buckets), lengths_to_offsets(np.concatenate(lengths)))

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Return a copy of the texts at ``indices``."""
        lengths = np.diff(self.bounds)[indices]
        return EncodedTexts(
            self.buckets[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def pair_buckets(self) -> np.ndarray:
        """Return the hash bucket of the bigram starting at each word."""
        words = self.buckets[:, 0].astype(np.uint64)
        return (mix64(words * NUM_BUCKETS + np.roll(words, -1)) % NUM_BUCKETS).astype(
            np.int32
        )


@dataclass(frozen=True)
class ConvolutionalNet:
    """Model weights. Narrow filters are stored at full width with trailing rows masked to zero."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: EncodedTexts) -> np.ndarray:
        """Return one logit per untruncated text, batching windows to bound activation memory."""
        pooled = np.full((len(texts.bounds) - 1, len(self.output)), -np.inf, np.float32)
        n_windows = np.diff(texts.bounds) - WINDOW + 1
        starts = concat_ranges(texts.bounds[:-1], n_windows)
        text_indices = parent_indices(lengths_to_offsets(n_windows))
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + WINDOW_BATCH_SIZE)
            responses = self.filters.T @ self._windows(texts, starts[batch]).T
            run_starts = run_offsets(text_indices[batch])[:-1]
            rows = text_indices[batch][run_starts]
            batch_max = np.maximum.reduceat(responses, run_starts, axis=1)
            pooled[rows] = np.maximum(pooled[rows], batch_max.T)
        features = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return features @ self.output + self.output_bias

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding rows to update and the log loss gradient for each weight array."""
        starts = np.arange(len(texts.buckets) - WINDOW + 1)
        windows = self._windows(texts, starts)
        responses = self.filters.T @ windows.T
        spans = pairwise(texts.bounds)
        max_indices = np.array(
            [a + responses[:, a : b - WINDOW + 1].argmax(axis=1) for a, b in spans]
        )
        features = np.maximum(
            responses[np.arange(len(self.output)), max_indices] + self.filter_bias, 0
        )

        grad_logits = (
            sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)
        grad_features = grad_logits[:, None] * self.output * (features > 0)
        grad_filters = np.einsum("tfw,tf->wf", windows[max_indices], grad_features)
        grad_words = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, 1, EMBEDDING_DIM
        )
        buckets = texts.buckets[max_indices[:, :, None] + np.arange(WINDOW)].reshape(
            -1, 2
        )
        rows, inverse = np.unique(buckets, return_inverse=True)
        grad_embeddings = np.zeros((len(rows), EMBEDDING_DIM))
        np.add.at(grad_embeddings, inverse, grad_words)
        grad_embeddings[rows == PADDING] = 0
        dense_grads = (
            grad_filters * _filter_mask(),
            grad_features.sum(axis=0),
            grad_logits @ features,
        )
        return rows, [grad_embeddings, *dense_grads, grad_logits.sum(keepdims=True)]

    def _windows(self, texts: EncodedTexts, starts: np.ndarray) -> np.ndarray:
        """Return the concatenated word embeddings of each window. ``starts`` must be ascending."""
        words, stems = texts.buckets[starts[0] : starts[-1] + WINDOW].T
        embedded = self.embeddings.take(words, axis=0) + self.embeddings.take(
            stems, axis=0
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), WINDOW * EMBEDDING_DIM
        )
        return windows[EMBEDDING_DIM * (starts - starts[0])]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_net(
    texts: EncodedTexts, labels: np.ndarray, epochs: int, seed: int
) -> ConvolutionalNet:
    """Minimise log loss on 0/1 labels with AdaGrad. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    net = _initialize_net(texts, labels, rng)
    params = net.embeddings, net.filters, net.filter_bias, net.output, net.output_bias
    accumulators = [np.full_like(param, 1e-2) for param in params]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for offset in range(0, len(order), TRAIN_BATCH_SIZE):
            batch_indices = order[offset : offset + TRAIN_BATCH_SIZE]
            batch = texts.take(batch_indices)
            batch.buckets[rng.random(len(batch.buckets)) < WORD_DROPOUT] = PADDING
            rows, gradients = net.gradients(batch, labels[batch_indices])
            for param, accumulator, gradient in zip(params, accumulators, gradients):
                index = rows if param is net.embeddings else slice(None)
                accumulator[index] += gradient**2
                param[index] -= LEARNING_RATE * gradient / np.sqrt(accumulator[index])
    return net


def _initialize_net(
    texts: EncodedTexts, labels: np.ndarray, rng: np.random.Generator
) -> ConvolutionalNet:
    """Initialize the network so its filters respond to words more frequent in the positive class.

    Gradients flow only through the windows selected by max pooling. With random initialization,
    the few predictive words in a long text would rarely be selected, and the network would overfit
    to the words that are.
    """
    directions = rng.exponential(2 / EMBEDDING_DIM, (NUM_BUCKETS, EMBEDDING_DIM))
    embeddings = directions * (_salience(texts, labels)[:, None] + 0.005)
    embeddings[PADDING] = 0
    filters = rng.exponential(0.5, _filter_mask().shape) * _filter_mask()
    n_filters = filters.shape[1]
    params = (
        embeddings,
        filters,
        np.zeros(n_filters),
        np.full(n_filters, 2 / n_filters),
        [-2],
    )
    return ConvolutionalNet(*(np.array(param, np.float32) for param in params))


def _salience(texts: EncodedTexts, labels: np.ndarray) -> np.ndarray:
    """Score each bucket by its positive-class unigram log-ratio plus its smoothed bigram gain."""
    slices = chunk_by_size(np.diff(texts.bounds), WORD_COUNT_BATCH_SIZE)
    batch_indices = [np.arange(chunk.start, chunk.stop) for chunk in slices]
    counts = np.zeros((2, 2, NUM_BUCKETS))
    for rows in batch_indices:
        batch = texts.take(rows)
        for total, buckets in zip(
            counts, (batch.buckets, batch.pair_buckets()[:, None])
        ):
            total += _document_frequencies(buckets, batch.bounds, labels[rows])
    unigram_scores, bigram_scores = map(_smoothed_log_ratio, counts)

    total_gains = np.zeros(NUM_BUCKETS)
    smoothed_counts = np.full(NUM_BUCKETS, SMOOTHING_TEXTS)
    for batch in map(texts.take, batch_indices):
        sides = batch.buckets[:, 0], np.roll(batch.buckets[:, 0], -1)
        gains = bigram_scores[batch.pair_buckets()] - np.maximum(
            *(unigram_scores[side] for side in sides)
        )
        total_gains += sum(
            np.bincount(side, gains.clip(min=0), NUM_BUCKETS) for side in sides
        )
        smoothed_counts += np.bincount(sides[0], minlength=NUM_BUCKETS)
    return unigram_scores + total_gains / smoothed_counts


def _document_frequencies(
    buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count the texts containing each bucket, per label."""
    keys = np.sort(parent_indices(offsets)[:, None] * NUM_BUCKETS + buckets, axis=None)
    text_indices, bucket_ids = np.divmod(keys[run_offsets(keys)[:-1]], NUM_BUCKETS)
    return np.bincount(
        labels[text_indices] * NUM_BUCKETS + bucket_ids, minlength=2 * NUM_BUCKETS
    ).reshape(2, -1)


def _smoothed_log_ratio(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log-count ratio minus ``MIN_LOG_RATIO``, floored at 0."""
    prior = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_negative, log_positive = np.log(counts / prior + SMOOTHING_TEXTS)
    return np.maximum(log_positive - log_negative - MIN_LOG_RATIO, 0)


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(WINDOW * EMBEDDING_DIM)[:, None] < widths * EMBEDDING_DIM
