"""Transducers that deobfuscate identifiers while tracking each character's source offsets.

A transducer takes a text and yields edits. They run in sequence, so layered obfuscation is
handled: a spelled-out digit can itself be written with homoglyphs.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# (start offset, end offset, replacement text)
Edit = tuple[int, int, str]

# Cyrillic and Greek letters, dots and dashes that resemble ASCII but that NFKC does not map to it.
HOMOGLYPHS = {
    **str.maketrans("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    **str.maketrans("АВСЕНІЈКМОРЅТХ", "ABCEHIJKMOPSTX"),
    **str.maketrans("αικορυν", "aikopuv"),
    **str.maketrans("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    **str.maketrans("。‐‒–−", ".----"),
}

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero|null|zéro|cero",
    "one|eins|un|uno",
    "two|zwei|deux|dos",
    "three|drei|trois|tres",
    "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco",
    "six|sechs|seis",
    "seven|sieben|sept|siete",
    "eight|acht|huit|ocho",
    "nine|neun|neuf|nueve",
)

_ANY_DIGIT_WORD = "|".join(DIGIT_WORDS)
_BRACKETED_AT = r"[\[({<] ?(?:at|@) ?[\])}>]"
_BRACKETED_DOT = r"[\[({<] ?(?:dot|\.) ?[\])}>]"
_DOT = rf"(?: ?{_BRACKETED_DOT} ?| dot )"
_DIGIT_SEPARATOR = rf"(?:{_DOT}|[ .,-] ?)"
_NON_LATIN = "[^\\x00-\\x7FÀ-ɏ]"

_NON_LATIN_RUN = re.compile(f"{_NON_LATIN}+")
_NUMBER_PART = rf"\b(?:{_ANY_DIGIT_WORD}|[0-9]++)\b"
_NUMBER = re.compile(
    rf"(\bplus )?{_NUMBER_PART}(?:{_DIGIT_SEPARATOR}{_NUMBER_PART})*+", re.I
)
_DIGIT_GROUPS = "|".join(f"({words})" for words in DIGIT_WORDS)
_SPELLED_DIGIT = re.compile(
    rf"\b(?:{_DIGIT_GROUPS})\b(?:[ ,-] ?(?={_NUMBER_PART}))?", re.I
)
# A bare "at" is a common word, so match it only before a domain with an obfuscated dot.
_AT = rf" ?{_BRACKETED_AT} ?| @ | at (?=[a-z0-9.-]++{_DOT}[a-z])"
_SYMBOL = re.compile(rf"(?<=[a-z0-9])(?:({_AT})|{_DOT})(?=[a-z0-9])", re.I)

# Prefilter: no transducer edits a text without a match. Compatible with the linear-time RE2 engine.
OBFUSCATION_PATTERN = (
    rf"{_NON_LATIN}|(?i:{_BRACKETED_AT}| @ |{_DOT}|\b(?:{_ANY_DIGIT_WORD})"
    rf"[ .,0-9-]+(?:{_ANY_DIGIT_WORD})\b)|[İı]"
)


@dataclass(frozen=True)
class AlignedText:
    """Text whose character ``i`` maps to the source span ``[origins[i, 0], origins[i, 1])``."""

    text: str
    origins: np.ndarray

    @classmethod
    def source(cls, text: str) -> AlignedText:
        return cls(
            text, np.arange(len(text), dtype=np.int32)[:, None] + np.int32([0, 1])
        )

    def edited(self, edits: Iterable[Edit]) -> AlignedText:
        """Apply edits sorted by offset. Each new character maps to the entire replaced span."""
        parts, origins, cursor = [], [], 0
        for start, end, replacement in edits:
            span = self.source_span(start, end)
            parts += self.text[cursor:start], replacement
            origins += self.origins[cursor:start], np.full(
                (len(replacement), 2), span, np.int32
            )
            cursor = end
        parts.append(self.text[cursor:])
        return AlignedText(
            "".join(parts), np.concatenate([*origins, self.origins[cursor:]])
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source offsets corresponding to ``text[start:end]``."""
        return int(self.origins[start, 0]), int(self.origins[end - 1, 1])


def deobfuscate(text: str) -> AlignedText:
    """Normalize homoglyphs, spelled-out digits and obfuscated '@' and '.' symbols."""
    aligned = AlignedText.source(text)
    for transducer in (homoglyph_edits, spelled_digit_edits, symbol_edits):
        aligned = aligned.edited(transducer(aligned.text))
    return aligned


def homoglyph_edits(text: str) -> Iterator[Edit]:
    """Drop invisible characters and replace those with an ASCII equivalent or homoglyph."""
    runs = list(_NON_LATIN_RUN.finditer(text))
    replacements = {
        char: _normalize_char(char) for char in set().union(*(run[0] for run in runs))
    }
    for run in runs:
        for offset, char in enumerate(run[0], run.start()):
            if replacements[char] != char:
                yield offset, offset + 1, replacements[char]


def spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Convert numbers that spell out at least two distinct digits; one alone may be an article."""
    for number in _NUMBER.finditer(text):
        words = list(_SPELLED_DIGIT.finditer(text, *number.span()))
        if len({word.lastindex for word in words}) > 1:
            if number[1]:
                yield *number.span(1), "+"
            yield from ((*word.span(), str(word.lastindex - 1)) for word in words)


def symbol_edits(text: str) -> Iterator[Edit]:
    """Restore '@' and '.' between letters or digits, from forms such as ' [at] ' and ' dot '."""
    return (
        (*match.span(), "@" if match[1] else ".") for match in _SYMBOL.finditer(text)
    )


def _normalize_char(char: str) -> str:
    if unicodedata.category(char) == "Cf":
        return ""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    normalized = unicodedata.normalize("NFKC", char).translate(HOMOGLYPHS)
    return normalized if normalized.isascii() else char
