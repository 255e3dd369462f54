"""Global ranks, row numbers and running totals without a single-partition window.

Rows are range-partitioned and sorted, values are computed within each partition, and the totals of
preceding partitions are added as offsets. The sort must define a total order, which prevents
skewed partitions and keeps task retries deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.functions import kernels
from spanwood.plans.joins import materialize_if_large, is_broadcastable, with_join_hint
from spanwood.plans.scratch import SizedTable, materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id stores the row number in its low 33 bits and the partition id above.
ROW_BITS = 33
# Unique ids that differ only in their low 20 bits form a *slice*, which fits a window partition.
SLICE_BITS = 20
# Each bitmap row encodes 256 consecutive ranks in four 64-bit words.
BITMAP_WORDS = 4


def with_rank(
    df: DataFrame, order: SortOrder = (), name: str = "rank", keep_in: str | None = None
) -> SizedTable:
    """Materialize ``df`` with unique, non-consecutive 64-bit ids that follow ``order`` if given."""
    ordered = df.orderBy(*order) if order else df
    return materialize(
        ordered.withColumn(name, F.monotonically_increasing_id()), keep_in
    )


def flag_ranks(ranked: DataFrame, ranks: SizedTable, name: str) -> DataFrame:
    """Flag rows whose non-negative ``rank`` is in ``ranks``, and make ``rank`` the first column.

    Ranks are nearly contiguous, so a bitmap stays broadcastable for far more ranks than a list
    would, which avoids shuffling the ranked rows.
    """
    flagged = _with_bitmap_flag(
        ranked, "rank", _build_bitmap(ranks, "rank", "bit_or"), name
    )
    return flagged.select("rank", *ranked.drop("rank").columns, name)


def try_flag_with_bitmap(
    df: DataFrame, keys: SizedTable, name: str, pairs_cancel: bool = False
) -> DataFrame | None:
    """Flag rows that have a match in ``keys``, a table with a single bigint key column.

    Never shuffles ``df``. Returns None if the keys are too numerous or too sparse to broadcast as
    a bitmap. With ``pairs_cancel``, a key that appears twice is treated as absent.
    """
    (column,) = keys.df.columns
    if not is_broadcastable(df, math.ceil(keys.rows / (64 * BITMAP_WORDS))):
        return None
    bitmap = _build_bitmap(keys, column, "bit_xor" if pairs_cancel else "bit_or")
    return (
        _with_bitmap_flag(df, column, bitmap, name)
        if is_broadcastable(df, bitmap.rows)
        else None
    )


def prefilter_with_bitmap(df: DataFrame, keys: SizedTable) -> DataFrame:
    """Drop rows with no match in ``keys`` ahead of a join, if the bitmap can be broadcast."""
    flagged = try_flag_with_bitmap(df, keys, "_listed")
    return df if flagged is None else flagged.filter("_listed").drop("_listed")


def _bitmap_position(column: str) -> tuple[Column, str, str]:
    word_index = f"shiftrightunsigned({column}, 6)"
    block = F.expr(f"{word_index} DIV {BITMAP_WORDS} AS _block")
    return (
        block,
        f"int({word_index} % {BITMAP_WORDS})",
        f"shiftleft(1L, int({column} & 63))",
    )


def _build_bitmap(keys: SizedTable, column: str, agg_func: str) -> SizedTable:
    block, word_index, bit_mask = _bitmap_position(column)
    words = ", ".join(
        f"{agg_func}(if({word_index} = {i}, {bit_mask}, 0))"
        for i in range(BITMAP_WORDS)
    )
    return materialize_if_large(
        keys.df.groupBy(block).agg(F.expr(f"array({words}) AS _words")), keys.rows
    )


def _with_bitmap_flag(
    df: DataFrame, column: str, bitmap: SizedTable, name: str
) -> DataFrame:
    block, word_index, bit_mask = _bitmap_position(column)
    joined = df.select("*", block).join(
        with_join_hint(bitmap.df, bitmap.rows), "_block", "left"
    )
    is_member = F.expr(f"(coalesce(_words[{word_index}], 0) & {bit_mask}) != 0").alias(
        name
    )
    return joined.select(*df.columns, is_member)


def with_row_number(
    df: DataFrame, order: SortOrder, name: str, start: int = 0
) -> SizedTable:
    """Materialize ``df`` with consecutive row numbers in ``order``, beginning at ``start``."""
    ranked = with_rank(df, order, name)
    (offset,) = _compute_partition_offsets(ranked.df, name, [F.count("*")])
    row_number = F.expr(f"({name} & {(1 << ROW_BITS) - 1}) + {start}") + offset
    return replace(ranked, df=ranked.df.withColumn(name, row_number))


def with_running_totals(
    df: DataFrame, order: SortOrder, **sum_exprs: str
) -> SizedTable:
    """Materialize ``df`` with inclusive running totals of the integer SQL ``sum_exprs``."""
    names = list(sum_exprs)
    ordered = df.orderBy(*order).selectExpr(
        "*",
        *(f"CAST({sql} AS BIGINT) AS {name}" for name, sql in sum_exprs.items()),
        "monotonically_increasing_id() AS _rank",
    )
    local_sums = materialize(
        ordered.mapInArrow(partial(kernels.running_sums, names=names), ordered.schema)
    )
    offsets = _compute_partition_offsets(
        local_sums.df, "_rank", [F.max_by(name, "_rank") for name in names]
    )
    totals = {name: F.col(name) + offset for name, offset in zip(names, offsets)}
    return replace(local_sums, df=local_sums.df.withColumns(totals).drop("_rank"))


def _compute_partition_offsets(
    df: DataFrame, rank_col: str, aggregates: list[Column]
) -> list[Column]:
    """Return one column per aggregate with its sum over all preceding partitions.

    Collects one row per partition to the driver and embeds the offsets in the plan as array literals.
    """
    partition_id = F.shiftright(rank_col, ROW_BITS).cast("int")
    totals_by_partition = {
        pid: values
        for pid, *values in df.groupBy(partition_id).agg(*aggregates).collect()
    }
    dense_totals = [
        totals_by_partition.get(pid, [0] * len(aggregates))
        for pid in range(max(totals_by_partition, default=0) + 1)
    ]
    # Serialize each array as a string so it reaches the JVM in one call, regardless of length.
    serialized_offsets = (
        ",".join(map(str, accumulate(column, initial=0)))
        for column in zip(*dense_totals)
    )
    return [
        F.split(F.lit(text), ",").cast("array<bigint>")[partition_id]
        for text in serialized_offsets
    ]
