"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors scan both the original and the deobfuscated text. Spans found in the deobfuscated text
are mapped back to source offsets. No shuffle is needed, and the running time is linear in the text
length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spanwood.llm.deobfuscation import OBFUSCATION_PATTERN, deobfuscate

SPANS_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), disguised=pa.bool_())
    )
)


class Span(NamedTuple):
    """A PII match at source code points ``[start, end)``; ``disguised`` is true if obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector:
    """Finds the leftmost non-overlapping matches of a pattern and filters them with ``validator``.

    If the pattern starts with a run of the character class ``opening``, a leftmost match cannot
    begin inside such a run. Skipping those positions avoids quadratic time on long runs.
    """

    def __init__(
        self, pattern: str, validator: Callable[[str], bool] = bool, opening: str = ""
    ):
        self._here = re.compile(pattern)
        self._onward = re.compile(f"(?<!{opening}){pattern}" if opening else pattern)
        self._valid = validator

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._here.match(text, pos) or self._onward.search(text, pos):
            pos = match.end()
            if self._valid(match[0]):
                yield match.span()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DETECTORS = {
    "email": Detector(
        rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        opening=_EMAIL_LOCAL_CHAR,
    ),
    "ip": Detector(r"[0-9]++(?:\.[0-9]++){3}", _is_ip, opening="[0-9]"),
    "card": Detector("[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def detect_pii_spans(text: Column | str) -> Column:
    """Return the PII spans in the full text, sorted by start and then by ``DETECTORS`` order.

    A null or empty text has no spans. Spans of different kinds may overlap, and an obfuscated span
    may contain an unobfuscated one. Each row is processed independently, using only this column.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for row_index, _, spans in _scan(texts):
            spans_by_row[row_index] = spans
        return pa.array(spans_by_row, SPANS_TYPE)

    return F.arrow_udf(detect_batch, from_arrow_type(SPANS_TYPE))(text)


def redact_pii(text: Column | str) -> Column:
    """Replace each span from ``detect_pii_spans`` with a placeholder for its kind, e.g. '<EMAIL>'.

    Overlapping spans are merged into one placeholder. Other text and nulls are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row_index, source, spans in _scan(texts):
            redacted[row_index] = _replace_spans(source, spans)
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return F.arrow_udf(redact_batch, "string")(text)


def find_spans(text: str, may_be_obfuscated: bool = True) -> list[Span]:
    """Return the same spans as ``detect_pii_spans`` for a single string."""
    decoded = deobfuscate(text) if may_be_obfuscated else None
    spans = []
    for kind, detector in DETECTORS.items():
        raw_spans = list(detector.spans(text))
        spans += (Span(kind, *span, False) for span in raw_spans)
        if decoded and decoded.text != text:
            mapped_spans = (
                decoded.source_span(*span) for span in detector.spans(decoded.text)
            )
            spans += (
                Span(kind, *span, True)
                for span in mapped_spans
                if not _is_contained(span, raw_spans)
            )
    return sorted(spans, key=lambda span: span.start)


def _scan(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the rows with PII. A prefilter avoids converting most texts to Python strings."""
    may_be_obfuscated = pc.match_substring_regex(texts, OBFUSCATION_PATTERN)
    is_candidate = pc.or_(
        may_be_obfuscated, pc.match_substring_regex(texts, "@|[0-9][ ().-]*[0-9]")
    )
    for row_index in pc.indices_nonzero(is_candidate).tolist():
        text = texts[row_index].as_py()
        if spans := find_spans(text, may_be_obfuscated[row_index].as_py()):
            yield row_index, text, spans


def _is_contained(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= sorted_spans[index - 1][1]


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
