"""A chat template that round-trips losslessly for any message content."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class Message(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Wraps each message in the opening and closing ``markers`` for its role.

    For any other role, the role name goes between the first two ``other_markers`` and the third
    closes the message. Markers in the text are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents turn injection; ``unescape`` reverses it.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]],
        other_markers: tuple[str, str, str],
        trained_role: str = "assistant",
    ):
        self._markers = dict(markers)
        self._other_markers = other_markers
        self._trained_role = trained_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        all_markers = {*other_markers}.union(*markers.values())
        if len({other_markers[0], *self._roles}) <= len(
            markers
        ) or not _are_unambiguous(all_markers):
            raise ValueError(
                "markers must tell roles apart, and must not overlap one another"
            )
        marker_pattern = "|".join(map(re.escape, sorted(all_markers)))
        self._control = re.compile(f"({marker_pattern})")
        self._to_escape = re.compile(rf"(?=\\|{marker_pattern})(.)", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the trained role's loss spans as code point offsets."""
        parts, loss_spans, length = [], [], 0
        for role, text in messages:
            opening, closing = self._markers_of(role)
            body = self.escape(text)
            start = length + len(opening)
            if role == self._trained_role:
                loss_spans.append((start, start + len(body)))
            parts += opening, body, closing
            length = start + len(body) + len(closing)
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> Iterator[Message]:
        """Parse text produced by ``render`` back into the original messages."""
        _, *parts = self._control.split(formatted)
        sections = zip(parts[0::2], map(self.unescape, parts[1::2]))
        for opening, content in sections:
            if opening in self._roles:
                yield Message(self._roles[opening], content)
            else:
                yield Message(content, next(sections)[1])
            next(sections)

    def _markers_of(self, role: str) -> tuple[str, str]:
        prefix, suffix, closing = self._other_markers
        return self._markers.get(role) or (
            f"{prefix}{self.escape(role)}{suffix}",
            closing,
        )


def _are_unambiguous(markers: set[str]) -> bool:
    """Check that all markers are escapable and none can start inside, or is a prefix of, another."""
    forbidden_chars = {"\\"} | {marker[:1] for marker in markers}
    return all(
        len(marker) > 1
        and marker[0] != "\\"
        and forbidden_chars.isdisjoint(marker[1:])
        and not marker.startswith(tuple(markers - {marker}))
        for marker in markers
    )


INSTRUCT = ChatTemplate(
    {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other_markers=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
