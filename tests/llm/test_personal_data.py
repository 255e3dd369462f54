"""Personal data, plain and disguised. Every address and number here is made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanwood.llm import queries
from spanwood.llm.deobfuscation import OBFUSCATION_PATTERN, deobfuscate
from spanwood.llm.personal_data import find_spans, redact_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    write_tables,
)
from tests.support import assert_rows_equal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ _(é0",
    "a",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111",
    "1111 1111",
    "+1 555",
    "１",
]
OBFUSCATION_FRAGMENTS = [
    *" .,-@x7é",
    " at ",
    " DOT ",
    "(at)",
    "[.]",
    "one ",
    "FÜNF ",
    "ſıx ",
    "plus ",
    "．",
]

OBFUSCATED_PII_CASES = {
    "write to jo [at] example [dot] com today": "write to <EMAIL> today",
    "jo(AT)example(.)org, or jo @ example.org": "<EMAIL>, or <EMAIL>",
    "mail jo dot ann at mail dot example dot com.": "mail <EMAIL>.",
    "\U0001f333 j\u043eann＠ex\u0430mple．com!": "\U0001f333 <EMAIL>!",
    "é jo\u200b@exam\u00adple.com é": "é <EMAIL> é",
    "host 10[.]0[.]0[.]7 is up": "host <IP> is up",
    "one nine two dot zero dot two dot one": "<IP>",
    "card ４１１１ １１１１ １１１１ １１１１.": "card <CARD>.",
    "Four one one one 1111 1111 one one one one expires": "<CARD> expires",
    "ruf plus vier neun drei null fünf fünf fünf null eins zwei an": "ruf <PHONE> an",
    "+1 555 \u043ene, two, 34567": "<PHONE>",
}
NON_PII_TEXTS = [
    "look at example.com at noon",
    "one or two, three at most",
    "the dot product",
    "un un 411111111111111",
    "Привет, как дела",
]


def is_valid(kind: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def find_plain_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def assert_plain_columns(spark, tables):
    texts = read_column_by_id(tables, "documents", "text")
    rows = queries.personal_data(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_plain_pii_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_plain_pii_spans(text)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(OBFUSCATION_FRAGMENTS), max_size=8).map("".join))
def test_prefilter_matches_every_text_changed_by_deobfuscation(text):
    if deobfuscate(text).text != text:
        assert pc.match_substring_regex(text, OBFUSCATION_PATTERN).as_py()


def test_detects_spans_in_sample_documents(spark, larger_tables):
    assert_plain_columns(spark, larger_tables)


def test_detects_spans_in_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *OBFUSCATED_PII_CASES,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "+30569309025904@a.b 0001.2.3.4",
    ]
    assert_plain_columns(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )


def test_redacts_obfuscated_pii_and_preserves_other_text(spark):
    cases = OBFUSCATED_PII_CASES | {
        text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS
    }
    cases["+30569309025904@a.b, 1.2.3.4"] = "<EMAIL>, <IP>"
    docs = make_documents_df(spark, [(None, text) for text in cases] * 2)
    assert_rows_equal(docs.select("text", redact_pii("text")), list(cases.items()) * 2)


@pytest.mark.parametrize("filler", ["a", "7", "1 ", "a.", "one ", " at x", "ж", "+1 "])
def test_scans_long_repetitive_text_in_linear_time(filler):
    text = filler * 200_000 + "; jo [at] example.com"
    start_time = time.process_time()
    assert find_spans(text) == [("email", len(text) - 19, len(text), True)]
    assert time.process_time() - start_time < 20
