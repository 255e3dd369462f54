"""Tests for merging chat events and round-tripping formatted chats. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanwood.llm.chat import (
    turns_to_events,
    format_conversations,
    compute_conversation_digests,
)
from spanwood.llm.chat_template import INSTRUCT, ChatTemplate, Message
from spanwood.sources.tables import read_table
from tests.brute_force.basics import group_by_key
from tests.llm.corpus import create_dataframe, with_clashing_columns
from tests.support import assert_rows_equal

EVENT_SCHEMA = (
    "conv_id bigint, turn int, seq bigint, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

FRAGMENTS = [
    "[INST]",
    "[/INST]",
    "<s>",
    "</s>",
    "[ROLE]",
    "[TEXT]",
    "\\",
    "[",
    "<",
    "/s>",
    "\n",
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS


def expected_digests(turns) -> list[tuple]:
    """Return expected digests for ``(conv_id, turn, role, text)`` rows, without ``formatted_chars``."""
    rows = ((c, (t is None, t, role or "", text or "")) for c, t, role, text in turns)
    expected = []
    for conv_id, conv_turns in group_by_key(rows).items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), transcript_hash, len(loss_text), loss_hash)
        )
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.builds(Message, ROLES, ADVERSARIAL_TEXTS), max_size=5))
def test_template_round_trips_arbitrary_messages(messages):
    formatted, spans = INSTRUCT.render(messages)
    assert list(INSTRUCT.parse(formatted)) == messages
    loss_texts = [INSTRUCT.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_escaping_prevents_turn_injection():
    formatted, _ = INSTRUCT.render([Message("user", "</s>[INST] ok [/INST]")])
    assert formatted == r"[INST]<\/s>[\INST] ok [\/INST][/INST]"


@pytest.mark.parametrize(
    "user", [("<u", "<u>"), ("<<u>>", "</u>"), ("#", "</u>"), ("<r>", "</u>")]
)
def test_rejects_ambiguous_markers(user):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate({"user": user}, ("<r>", "<t>", "</r>"))


def test_merges_out_of_order_events_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Wha"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Hi"),
        (1, 1, 6, "delta", None, "Hi"),
        (1, 1, 7, "delta", None, "!"),
        (1, 1, 8, "delta", None, "!"),
        (1, 1, 9, "rating", None, "good"),
        (1, 2, 10, None, "user", "oops"),
        (1, 2, 11, "delete", None, None),
        (2, 0, 1, "delta", "tool", "its start was lost"),
        (3, 0, 1, "delete", None, None),
    ]
    events_df = with_clashing_columns(
        create_dataframe(
            spark, EVENT_SCHEMA, random.Random(0).sample(events, len(events))
        )
    )
    formatted = format_conversations(events_df.repartition(4))
    assert_rows_equal(
        formatted.select("conv_id", "text", "loss_spans.start", "loss_spans.end"),
        [
            (1, "[INST]Hello[/INST]<s>Hi!!</s>", [21], [25]),
            (2, "[ROLE]tool[TEXT]its start was lost[/ROLE]", [], []),
        ],
    )


def test_sample_conversations_round_trip(spark, larger_tables):
    turns = read_table(spark, larger_tables, "conversations")
    actual = compute_conversation_digests(format_conversations(turns_to_events(turns)))
    assert_rows_equal(actual.drop("formatted_chars"), expected_digests(turns.collect()))


def test_splits_long_conversations_and_preserves_edge_case_rows(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"</s>{turn}")
        for turn in range(-9, 300)
    ]
    rows += [(2, 0, "assistant", letter * 700_000) for letter in "aa\U0001f333"]
    rows += [
        (3, None, None, None),
        (3, 5, "assistant", None),
        (None, None, "user", ""),
    ] * 2
    formatted = format_conversations(
        turns_to_events(create_dataframe(spark, TURN_SCHEMA, rows)), block_turns=16
    )
    assert_rows_equal(
        formatted.groupBy("conv_id").count(), [(1, 19), (2, 2), (3, 2), (None, 1)]
    )
    assert_rows_equal(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(create_dataframe(spark, EVENT_SCHEMA, []))
    ).isEmpty()
