"""Tests for token chunks and sequence packing, checked against the tokenizer and naive best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanwood.llm import queries, tokens
from spanwood.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_slots,
)
from spanwood.llm.tokens import DEFAULT_TOKENIZER, build_encoder
from tests.brute_force.basics import group_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    create_dataframe,
    generate_text,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u1680\u2003\u3000.,'<|!7éあ한s",
    "it",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
    "".join
)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name: str):
    return build_encoder(tokenizer(name))


def encode_text(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_encodes(texts: list[str], name: str = DEFAULT_TOKENIZER):
    ids, offsets = encoder(name)(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode_text(t, name) for t in texts
    ]


def expected_chunks(rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(text), 2], "<u4")
        bounds = pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        chunks += [
            (doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(bounds)
        ]
    return chunks


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def compute_sequence_loads(placements) -> list[int]:
    """Return sorted sequence loads from ``(sequence, (offset, length))`` pairs, asserting no gaps."""
    loads = []
    for spans in group_by_key(placements).values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        loads.append(sum(lengths))
    return sorted(loads)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(TEXTS, max_size=4),
    st.sampled_from([DEFAULT_TOKENIZER, "word_bpe_49k.json"]),
)
def test_encoder_matches_tokenizer(texts, name):
    assert_encodes(texts, name)


def test_encoder_matches_tokenizer_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    rng = random.Random(0)
    for _ in range(6):
        assert_encodes([generate_text(rng, 3000), generate_text(rng, 50, "жи")])


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_packing_plan_matches_best_fit_decreasing(histogram):
    lengths, placements = sorted(Counter(histogram).elements(), reverse=True), []
    for (
        length,
        rank,
        first_sequence,
        n_sequences,
        chunks_per_sequence,
        offset,
    ) in plan_slots(histogram, 24):
        assert rank == len(placements)
        offsets = range(offset, offset + chunks_per_sequence * length, length)
        placements += [
            (first_sequence + i, (pos, length))
            for i in range(n_sequences)
            for pos in offsets
        ]
    assert [length for _, (_, length) in placements] == lengths
    assert compute_sequence_loads(placements) == best_fit_loads(lengths, 24)


def test_packing_plan_size_is_bounded_for_large_counts():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 1025)}
    assert len(list(plan_slots(histogram, 1024))) < 10_000


def test_packs_sample_documents(spark, larger_tables):
    rows = queries.packed_pieces(spark, larger_tables).collect()
    chunks = expected_chunks(
        read_column_by_id(larger_tables, "documents", "text").items(), 1024
    )
    assert_rows_equal(
        (row[:5] for row in rows),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    loads = compute_sequence_loads(
        (row.sequence_id, (row.offset, row.length)) for row in rows
    )
    assert loads == best_fit_loads((chunk[3] for chunk in chunks), 1024)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, as_if_huge):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 14,
        "a" + " a" * 15,
        generate_text(random.Random(1), 20_000),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "y z")]
    packed = pack_documents(make_documents_df(spark, rows), capacity=16, end_id=2)
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_rows_equal(actual, expected_chunks(rows, 16))
    assert max(map(len, sequences.values())) == 4 * 16


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    chunks = create_dataframe(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(chunks, capacity=8)
