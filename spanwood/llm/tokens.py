"""Tokenize whole documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spanwood.llm.arrays import (
    Batches,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from spanwood.llm.words import NON_SPACE, char_class_mask, chunk_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

REMEMBERED_BYTES = 24 << 20
FRAGMENTS_PER_TEXT = 1024

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token
    offset, its ``length``, and ``ids`` as little-endian uint32 values. A document is split only if
    it exceeds ``capacity``, in which case every piece after the first is full.

    A null or empty text yields one piece containing only ``end_id``. Each row is a document, even
    if its id is null or duplicated, and other columns are ignored. ``tokenizer_file`` is a
    ``tokenizers`` file read only on the driver; the default is loaded from ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenize = partial(
        _tokenize_batches, Path(path).read_text(encoding="utf-8"), capacity, end_id
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function that encodes non-null texts into token ids and per-text offsets."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_by_pattern(tokenizer):
        return FragmentEncoder(tokenizer).encode
    return partial(_encode_whole, tokenizer)


class FragmentEncoder:
    """A caching encoder that produces the same ids as the byte-level tokenizer it wraps.

    Such a tokenizer pre-tokenizes with a fixed regex, and no token spans a split. Texts can
    therefore be split at guaranteed boundaries, and the ids of the resulting *fragments* cached.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = {
            id_: token.content
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        sizes = {id_: len(token) for token, id_ in tokenizer.get_vocab().items()}
        sizes |= {id_: len(content.encode()) for id_, content in added_tokens.items()}
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        punctuation = set(string.punctuation).difference(*added_tokens.values())
        self._punctuation = f"[ {re.escape(''.join(sorted(punctuation)))}]"
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(texts, np.uint8)
        is_split = self._sure_splits(data)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = to_binary(data, split_offsets).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        ids, fragment_offsets = from_binary(ids, "<u4")
        return ids, fragment_offsets[np.searchsorted(split_offsets, offsets)]

    def _sure_splits(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of positions where whitespace starts or punctuation follows a letter."""
        non_space = char_class_mask(data, NON_SPACE)
        # Outside ASCII, only characters with these lead bytes can be whitespace.
        maybe_space = np.roll(data == 0xC2, 1) | np.roll(
            (data >= 0xE1) & (data <= 0xE3), 2
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (non_space & ~maybe_space)[:-1] & ~non_space[1:]
        is_split[1:-1] |= (
            char_class_mask(data, "[A-Za-z]")[:-1]
            & char_class_mask(data, self._punctuation)[1:]
        )
        return is_split

    def _recall(self, fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Look up cache entries in the batch so the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._fragments, fragments)
        cache_idx = np.full(len(fragments), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        )
        cache_misses = fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._fragments) + np.arange(len(cache_misses))
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._ask(cache_misses)])
        return self._ids.take(cache_idx)

    def _ask(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments, concatenated at guaranteed boundaries to reduce per-call overhead."""
        data, offsets = from_binary(fragments, np.uint8)
        is_text_boundary = ~self._sure_splits(data)[offsets]
        is_text_boundary[::FRAGMENTS_PER_TEXT] = True
        ids, _ = _encode_whole(
            self._tokenizer,
            to_binary(data, offsets[is_text_boundary]).view(pa.string()),
        )
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _forget(self) -> None:
        self._fragments = self._ids = pa.array([], pa.binary())


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Check that every byte is preserved and only the byte-level regex handles whitespace."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer.use_regex
        and not tokenizer.pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search(r"\s", token.content) for token in added_tokens)
    )


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text per call to stay on this task's core and free large Encoding objects early.
    encodings = (
        tokenizer.encode_batch_fast([t], add_special_tokens=False)
        for t in texts.tolist()
    )
    id_arrays = [np.array(encoding.ids, "<u4") for (encoding,) in encodings]
    return np.concatenate([np.empty(0, "<u4"), *id_arrays]), lengths_to_offsets(
        [len(ids) for ids in id_arrays]
    )


def _tokenize_batches(
    definition: str, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encode = None
    for batch in batches:
        encode = encode or build_encoder(Tokenizer.from_str(definition))
        for chunk in chunk_texts(batch["text"]):
            ids, offsets = encode(batch["text"][chunk].fill_null(""))
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(ids, lengths_to_offsets(lengths)),
                }
            )
