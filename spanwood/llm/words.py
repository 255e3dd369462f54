"""Split a batch of texts into words on its UTF-8 bytes, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanwood.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    chunk_by_size,
    concat_ranges,
    to_binary,
)

# Word character classes. Both also match every non-ASCII character.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Fixed memory overhead per row, incurred even by empty texts.
BYTES_PER_ROW = 32


def chunk_texts(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch into slices of whole texts so task memory is independent of batch size.

    Unused memory is released first. Python workers are reused, and each allocator would otherwise
    retain its peak allocation from earlier tasks.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + BYTES_PER_ROW, max_bytes
    )


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return bytes and offsets. Nulls become empty."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    padded = pc.binary_join_element_wise(empty, texts.fill_null(empty), empty, space)
    return from_binary(padded, np.uint8)


def char_class_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    pattern = re.compile(char_class)
    table = bytes(bool(pattern.match(chr(byte))) for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, char_class: str) -> Words:
        """Lowercase ASCII letters and split the texts into maximal runs of ``char_class``."""
        data, offsets = padded_bytes(pc.ascii_lower(texts))
        in_word = char_class_mask(data, char_class)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(np.pad(data, (0, 8)), starts, ends, np.searchsorted(starts, offsets))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = to_binary(self.data, boundaries).view(pa.string())
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def prefixes(self, length: int) -> np.ndarray:
        """Pack the first ``length`` bytes (at most eight) of each word into a uint64."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(mix64(self.prefixes(8)) - lengths.view(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        block_idx = concat_ranges(1, n_tail_blocks)
        tail = self._read(
            self.starts[word_idx] + 8 * block_idx,
            np.minimum(lengths[word_idx] - 8 * block_idx, 8),
        )
        tail = mix64(mix64(tail) + block_idx.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & LOW_BYTE_MASKS[lengths]
