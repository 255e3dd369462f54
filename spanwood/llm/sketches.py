"""Shingle sets and their parity sketches.

In a *parity sketch* each shingle flips the bit indexed by its hash. Shingles common to two sets
cancel out, so the Hamming distance between their sketches is a lower bound on the size of their
symmetric difference, regardless of sketch width. Two widths are used:

- A narrow sketch, about one byte per shingle, prunes candidate pairs before verification.
- A full-width sketch, one bit per possible hash, is partitioned into *blocks*, each stored as the
  XOR of its hashes. Sets that differ in d shingles differ in at most d blocks, so by the pigeonhole
  principle all but d of either set's non-empty blocks match and can be used as join keys.

Sets in the same *size band* use the same block partitioning. A set is also assigned to a higher
band if it could be similar to a set in that band.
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
    concat_ranges,
    run_offsets,
)
from spanwood.llm.words import NON_SPACE, Words

# Each band holds sets of up to 2^6, 2^8, ... shingles and partitions them into that many blocks.
BAND_BITS = np.arange(6, 33, 2)
# Fallback join key for sets with too few non-empty blocks to guarantee a matching block.
SPARSE_KEY = 0


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``percent``% on ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def residual_overlaps(
        self, n_residual: int, size: int, anchor_size: int
    ) -> tuple[int, int]:
        """Return the minimum residual overlaps required for this text to match another.

        A *residual* is a text's symmetric difference with an anchor. Two texts differ exactly as
        much as their residuals, so a text that does not match the anchor can only match a partner
        whose residual overlaps enough with its own. The first bound applies when this text is the
        partner. The second applies when it does not match the anchor, and is positive only then.
        """
        scaled = n_residual * (100 + self.percent)
        slack = 100 - self.percent
        partner_overlap = (scaled + slack * (anchor_size - size)) // (
            200 + 2 * self.percent
        ) + 1
        return partner_overlap, -((slack * (size + anchor_size) - scaled) // 200)


@dataclass(frozen=True)
class BlockKeys:
    """Each sketch's set index, band, join ``keys`` and minimum key overlap with a similar set."""

    owners: np.ndarray
    bands: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle the texts. A text under ``width`` words has one shingle, or none if no words."""
        words = Words.split(texts, NON_SPACE)
        n_words = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
        factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        rolling = sum(
            padded[i : i + padded_offsets[-1]] * factor
            for i, factor in enumerate(factors)
        )

        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = mix64(rolling[concat_ranges(padded_offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = run_offsets(parent_indices(offsets), hashes)[:-1]
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, idx: int) -> np.ndarray:
        return self.hashes[self.bounds[idx] : self.bounds[idx + 1]]

    def n_shared(self, left_idx: int, right_idx: int) -> int:
        """Return the size of the intersection of two sets."""
        merged = np.sort(
            np.concatenate([self[left_idx], self[right_idx]]), kind="stable"
        )
        return np.count_nonzero(merged[1:] == merged[:-1])

    def narrow_sketches(self) -> np.ndarray:
        """Return one row of 64-bit words per set, averaging about eight bits per shingle."""
        n_words = int(self.sizes.mean()) // 8 + 1
        sketches = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_idx = parent_indices(self.bounds) * n_words + (
            (self.hashes >> 6) % n_words
        ).view(np.int64)
        np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (self.hashes & 63))
        return sketches.reshape(-1, n_words)

    def block_keys(self, similarity: Similarity) -> BlockKeys:
        """Build join keys from the non-empty blocks of each set in each of its bands.

        The low 32 bits of a key start with its block index, so they are enough to identify the key
        within a sketch.
        """
        sizes = self.sizes
        max_partner_sizes = sizes * 100 // similarity.percent
        min_band, max_band = np.searchsorted(
            1 << BAND_BITS[:-1], [sizes, max_partner_sizes]
        )
        n_bands = (max_band - min_band + 1) * (sizes > 0)
        set_idx = parent_indices(lengths_to_offsets(n_bands))
        bands = concat_ranges(min_band, n_bands)

        hashes = self.hashes[concat_ranges(self.bounds[set_idx], sizes[set_idx])]
        sketch_idx = parent_indices(lengths_to_offsets(sizes[set_idx]))
        bits = BAND_BITS.astype(np.uint64)[bands][sketch_idx]
        block_starts = run_offsets(sketch_idx, hashes >> (64 - bits))[:-1]
        block_hashes = mix64(
            np.bitwise_xor.reduceat(hashes, block_starts) + bits[block_starts]
        )
        block_mask = 0xFFFFFFFF ^ (0xFFFFFFFF >> bits[block_starts])
        keys = block_hashes & ~block_mask | (hashes[block_starts] >> 32) & block_mask

        n_blocks = np.bincount(sketch_idx[block_starts], minlength=len(set_idx))
        partner_sizes = np.minimum(max_partner_sizes[set_idx], 1 << BAND_BITS[bands])
        min_overlap = n_blocks - similarity.max_difference(
            sizes[set_idx], partner_sizes
        )
        is_sparse = min_overlap < 1
        keys = np.insert(keys, lengths_to_offsets(n_blocks)[1:][is_sparse], SPARSE_KEY)
        return BlockKeys(
            set_idx,
            bands,
            keys,
            lengths_to_offsets(n_blocks + is_sparse),
            np.maximum(min_overlap, 1),
        )
