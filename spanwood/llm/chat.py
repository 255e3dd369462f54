"""Reconstruct conversations from an event log and format them for training.

An *event* is a row ``(conv_id, turn, seq, kind, role, text)``, applied per turn in ``seq`` order:

- ``message`` starts a message from ``role`` with ``text``;
- ``delta`` appends ``text`` to the turn's latest message, as in a streamed response;
- ``edit`` and ``regenerate`` replace that message's text with ``text``;
- ``delete`` removes that message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanwood.llm.arrays import Batches
from spanwood.llm.chat_template import INSTRUCT, ChatTemplate, Message

# Tie-break order for events with the same turn and seq.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

CHARS_PER_PART = 1 << 20
# Fixed overhead per row or message, since even empty ones use memory.
CHARS_PER_ITEM = 256
ROW_BATCH_SIZE = 1024


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert complete messages ``(conv_id, turn, role, text)`` to events, keeping duplicates."""
    literal_cols = "bigint(NULL) AS seq", "'message' AS kind"
    return turns.selectExpr("conv_id", "turn", *literal_cols, "role", "text")


def format_conversations(
    events: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = 256
) -> DataFrame:
    """Replay events into final messages and render them as ``text`` with ``loss_spans``.

    Most conversations produce one row. Longer ones are partitioned across tasks in blocks of
    ``block_turns`` turn numbers, and each block is split into parts of about a million characters.
    A conversation's row order is given by ``block`` and ``part``, and messages never span rows.

    A null text or role is treated as empty, a null kind as ``message``, and events of unknown kinds
    are ignored. Null turns and seqs sort last, with ties broken by kind, role and text. Events are
    deduplicated unless their seq is null. A text update to a turn without a message starts one.
    Null is treated as a regular id, and extra columns are ignored.
    """
    kind = F.coalesce("kind", F.lit("message"))
    valid_df = events.where(kind.isin(*EVENT_KINDS)).select(
        F.col("conv_id").cast("bigint"),
        F.expr(f"coalesce(turn DIV {block_turns}, {2**63 - 1}) AS block"),
        "turn",
        "seq",
        kind.alias("kind"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    tie_breakers = (
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")),
        "role",
        "text",
    )
    sorted_df = valid_df.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id",
        "block",
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("seq"),
        *tie_breakers,
    )
    return sorted_df.mapInArrow(
        partial(_format_batches, template), from_arrow_schema(FORMATTED_SCHEMA)
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute content digests per formatted conversation, for reconciling with another source.

    ``turns_sha256`` covers role, newline, text, newline of each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. SHA-256 is
    sequential, so a single task streams all rows of a conversation, one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return sorted_df.mapInArrow(
        partial(_digest_batches, template), from_arrow_schema(DIGEST_SCHEMA)
    )


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    def render_rows() -> Iterator[tuple]:
        for key, events in groupby(_rows(batches), itemgetter("conv_id", "block")):
            turns = groupby(events, itemgetter("turn"))
            messages = (
                message
                for _, turn_events in turns
                for message in _apply_events(turn_events)
            )
            for part, chunk in enumerate(
                _chunk_by_chars(messages, lambda message: len(message.text))
            ):
                yield *key, part, *template.render(chunk)

    for chunk in _chunk_by_chars(render_rows(), lambda row: len(row[-2])):
        yield pa.record_batch(list(zip(*chunk)), FORMATTED_SCHEMA)


def _apply_events(events: Iterable[dict]) -> Iterator[Message]:
    """Apply one turn's events in order and yield the resulting messages."""
    role, texts, previous = None, [], None
    for event in events:
        if event == previous and event["seq"] is not None:
            continue
        previous, kind = event, event["kind"]
        if kind == "message" and role is not None:
            yield Message(role, "".join(texts))
        if kind == "delete":
            role = None
        elif kind == "message" or role is None:
            role, texts = event["role"], [event["text"]]
        elif kind == "delta":
            texts.append(event["text"])
        else:
            texts = [event["text"]]
    if role is not None:
        yield Message(role, "".join(texts))


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    def compute_digests(conv_id: int | None, rows: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            formatted_chars += len(row["text"])
            for role, text in template.parse(row["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in row["loss_spans"]:
                loss_text = template.unescape(row["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    for chunk in _chunk_by_chars(
        (compute_digests(*group) for group in conversations), lambda _: 0
    ):
        yield pa.record_batch(list(zip(*chunk)), DIGEST_SCHEMA)


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch[offset : offset + ROW_BATCH_SIZE].to_pylist()


def _chunk_by_chars(items: Iterable, count_chars) -> Iterator[list]:
    """Group consecutive items into chunks, flushing each once it reaches ``CHARS_PER_PART``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += CHARS_PER_ITEM + count_chars(item)
        if chunk_size >= CHARS_PER_PART:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
