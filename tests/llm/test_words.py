"""Tests for byte-level word tokenization and hashing, checked against a regex reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spanwood.llm.arrays import chunk_by_size
from spanwood.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(st.none() | st.text() | st.text("aA .\x00é", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([ALPHANUMERIC, NON_SPACE]))
def test_words_match_regex_and_hash_consistently_without_collisions(texts, alphabet):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
    expected = [tokenize_words(text, alphabet) for text in texts]
    strings = words.strings().tolist()
    hashes = words.hashes().tolist()
    assert strings == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    hashes = Words.split(pa.array([" ".join(variants)]), NON_SPACE).hashes()
    assert len(set(hashes.tolist())) == len(variants)


def test_chunks_respect_size_limit_except_for_single_oversized_row():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([4, 6, 1, 50, 5, 5]), 10)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 6)]
