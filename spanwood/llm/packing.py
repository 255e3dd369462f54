"""Best-fit packing of token pieces into training sequences.

Best-fit decreasing treats pieces of equal length as interchangeable, so the plan is computed from
the length histogram, whose size is independent of the corpus. Pieces are then assigned to the
planned slots by their rank within each length. The result matches a single global pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.llm.tokens import tokenize_into_pieces
from spanwood.plans.joins import with_join_hint
from spanwood.plans.ordering import with_row_number, with_rank


class SlotRange(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` pieces of the same length.

    The slots start at ``first_offset`` in each sequence. Pieces are ranked by descending length and
    fill these slots starting from ``first_rank``.
    """

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout share one range. Each length splits or opens at most three
    ranges, and a range loses over half its free space whenever it is used, so the plan has
    O(c log c) entries for a capacity of c.
    """
    ranges_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    ranges_by_free_space[capacity].append(range(sum(histogram.values())))
    rank = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while remaining:
            while not ranges_by_free_space[free_space]:
                free_space += 1
            sequences = ranges_by_free_space[free_space].pop()
            # The best-fit sequence remains the best fit until no further piece fits.
            per_seq = min(free_space // length, remaining)
            used = sequences[: remaining // per_seq]
            unused = sequences[remaining // per_seq :]
            yield SlotRange(
                length, rank, used.start, len(used), per_seq, capacity - free_space
            )
            ranges_by_free_space[free_space - per_seq * length].append(used)
            if unused:
                ranges_by_free_space[free_space].append(unused)
            rank = rank + per_seq * len(used)
            remaining = remaining - per_seq * len(used)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset``.

    Expects rows like those from ``tokenize_into_pieces``. Pieces of equal ``length`` are assigned
    slots in ``doc_id``, ``piece`` order, and each duplicate row gets its own slot. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    indexed = with_rank(rows, name="row_id")
    # Token ids are too large to sort and materialize again, so they are joined back by row_id.
    payload_col = "row_id" if "ids" in pieces.columns else "row"
    keys = indexed.df.selectExpr(
        payload_col, "row.length", "row.doc_id", "row.piece", "row_id AS tie"
    )
    histogram = dict(keys.groupBy("length").count().limit(capacity + 1).collect())
    if any(length not in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan_rows = [slots._asdict() for slots in plan_slots(histogram, capacity)]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan_rows, schema))

    ranked = with_row_number(
        keys, (F.desc("length"), "doc_id", "piece", "tie"), "rank"
    ).df
    candidates = ranked.join(F.broadcast(plan), "length").selectExpr(
        "*", "rank - first_rank AS nth"
    )
    assignments = candidates.filter(
        "nth >= 0 AND nth < n_sequences * per_sequence"
    ).selectExpr(
        payload_col,
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )
    if payload_col == "row_id":
        assignments = indexed.df.join(
            with_join_hint(assignments, indexed.rows), "row_id"
        )
    return assignments.select("row.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, adding ``sequence_id`` and ``offset`` to each piece.

    The other columns come from ``tokenize_into_pieces``. Every row's token ids are packed exactly
    once, even if its ``text`` is null, empty or duplicated. Empty input produces no rows.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, capacity, end_id, tokenizer_file), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the ordered ``ids`` and the pieces' ``doc_ids`` and ``lengths`` per ``sequence_id``.

    Sequences are not padded. A trainer needs the lengths to mask attention across documents.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
