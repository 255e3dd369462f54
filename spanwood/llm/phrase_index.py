"""A positional inverted index over a corpus, with phrase and proximity search.

The corpus is indexed in *segments* of whole documents. The index is a table with one row per
segment and ``term``, holding the term's posting list for that segment. This bounds even the most
frequent term's list by the segment size, and lets the index be built without a shuffle. A search
reads only the posting lists of its terms, groups them by segment, and intersects them rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanwood.llm.arrays import (
    Batches,
    lengths_to_offsets,
    contiguous,
    from_binary,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    to_binary,
)
from spanwood.llm.words import ALPHANUMERIC, Words, chunk_texts
from spanwood.plans.scratch import SizedTable, materialize

INDEX_SCHEMA = (
    "segment long, term string, gaps binary, doc_ids array<long>, sizes array<long>"
)
# Sentinel term, never a real word. Its row stores a segment's ``doc_ids`` and their ``sizes``.
DIRECTORY_TERM = ""
MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("segment", "doc_no", "doc_id", "start", "end", "displaced"), pa.int64()
        ),
        "item_ids": pa.list_(pa.string()),
    }
)

SEGMENT_BYTES = 8 << 20
CHUNKS_PER_SEGMENT = 8
CANDIDATE_BATCH_SIZE = 1 << 18
# A posting is packed into one integer: the position in these low bits, the term id above them.
POSITION_BITS = 32


def build_index(docs: DataFrame, keep_in: str | None = None) -> SizedTable:
    """Index every word of ``text`` into a scratch table, or persist it to directory ``keep_in``.

    Only A to Z are case-folded, and ASCII punctuation is just a word delimiter. Each row is a
    separate document, even if its ``doc_id`` is null or duplicated. A null text has no words, and
    other columns are ignored.
    """
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return materialize(input_df.mapInArrow(_index_segments, INDEX_SCHEMA), keep_in)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, segment-local ``doc_no``, ``doc_id`` and ``n_words``."""
    directories = index.where(F.col("term") == DIRECTORY_TERM)
    exploded = directories.select(
        "segment", F.posexplode(F.arrays_zip("doc_ids", "sizes"))
    )
    return exploded.selectExpr(
        "segment",
        "bigint(pos) AS doc_no",
        "col.doc_ids AS doc_id",
        "col.sizes AS n_words",
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    width: int,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find all matches of each *window*: ``width`` consecutive words of an item, or all if fewer.

    A match identifies its document as in ``indexed_documents``, and has ``start`` and ``end`` word
    offsets and the string ``item_ids`` of the items containing the window. Each word may be up to
    ``slop`` positions from its expected position relative to the first word; ``displaced`` is the
    sum of these distances, and is 0 for an exact phrase.

    Items ``(item_id, text)`` are searched in blocks of about ``block_bytes``, which bounds the data
    sent to a task. A window that occurs in several blocks is matched once per block. An item with
    no words matches nothing, and a null ``item_id`` becomes the empty string.
    """
    normalized = items.selectExpr("coalesce(string(item_id), '') AS item_id", "text")
    size_expr = "coalesce(sum(octet_length(item_id) + octet_length(text)), 0)"
    unique_items = materialize(
        normalized.where("text != ''").distinct(), size=size_expr
    )
    n_blocks = max(-(-unique_items.totals["size"] // block_bytes), 1)

    def search_block(block: int) -> DataFrame:
        block_df = unique_items.df.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        )
        windows = _Windows.of(block_df.toArrow(), width, slop)
        terms = index.sparkSession.createDataFrame(
            pa.table({"term": windows.vocabulary})
        )
        segments = index.join(F.broadcast(terms), "term", "left_semi").groupBy(
            "segment"
        )
        return segments.applyInArrow(
            lambda rows: windows.search(rows), from_arrow_schema(MATCH_SCHEMA)
        )

    return reduce(
        DataFrame.union, (materialize(search_block(i)).df for i in range(n_blocks))
    )


def _index_segments(batches: Batches) -> Batches:
    for segment, chunks in groupby(_iter_segment_chunks(batches), itemgetter(0)):
        doc_ids, sizes, words = zip(*(_tokenize_documents(docs) for _, docs in chunks))
        tokens = pa.chunked_array(words).dictionary_encode().combine_chunks()
        del words
        n_terms = len(tokens.dictionary)
        nulls = pa.nulls(n_terms, pa.list_(pa.int64()))
        postings = (
            np.full(n_terms, segment),
            tokens.dictionary,
            _delta_encode_positions(tokens.indices),
            nulls,
            nulls,
        )
        doc_columns = map(pa.concat_arrays, (doc_ids, sizes))
        directory = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in doc_columns
        ]
        for columns in (postings, ([segment], [DIRECTORY_TERM], [b""], *directory)):
            yield pa.record_batch(
                list(columns), ["segment", "term", "gaps", "doc_ids", "sizes"]
            )


def _iter_segment_chunks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a partition's documents in small chunks, each paired with its segment id."""
    first_segment = TaskContext.get().partitionId() << 32
    n_bytes = 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"], SEGMENT_BYTES // CHUNKS_PER_SEGMENT):
            yield first_segment + n_bytes // SEGMENT_BYTES, batch[chunk]
            n_bytes += batch[chunk].nbytes


def _tokenize_documents(docs: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    words = Words.split(docs["text"], ALPHANUMERIC)
    # Copy the ids, since a view would keep the whole batch, including its texts, in memory.
    return (
        pa.concat_arrays([docs["doc_id"]]),
        pa.array(np.diff(words.bounds)),
        words.strings(),
    )


def _delta_encode_positions(term_ids: pa.Array) -> pa.Array:
    """Encode each term's positions as the first position followed by gaps, which compress well."""
    bounds = lengths_to_offsets(np.bincount(term_ids.to_numpy()))
    postings = np.left_shift(term_ids.to_numpy(), POSITION_BITS, dtype="<i8")
    positions = postings.view("<u4")[::2]
    positions[:] = np.arange(len(postings), dtype=np.uint32)
    postings.sort()
    gaps = np.ediff1d(positions, to_begin=positions[:1])
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    return to_binary(gaps, bounds)


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a block of items, stored as rows of term ids padded with -1."""

    vocabulary: pa.Array
    terms: np.ndarray
    item_ids: pa.ListArray
    slop: int

    @classmethod
    def of(cls, items: pa.Table, width: int, slop: int) -> _Windows:
        words = Words.split(contiguous(items["text"]), ALPHANUMERIC)
        tokens = words.strings().dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        item_idx = parent_indices(lengths_to_offsets(window_counts))
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        term_ids = np.pad(tokens.indices.to_numpy(), (0, width))[positions]
        term_ids[positions >= words.bounds[item_idx + 1, None]] = -1

        window_items = np.unique(
            np.column_stack([term_ids, item_idx.astype(np.int32)]), axis=0
        )
        bounds = run_offsets(*window_items.T[:-1])
        flat_item_ids = (
            contiguous(items["item_id"]).cast(pa.string()).take(window_items[:, -1])
        )
        vocabulary = pa.concat_arrays([tokens.dictionary, pa.array([DIRECTORY_TERM])])
        item_ids = pa.ListArray.from_arrays(bounds, flat_item_ids)
        return cls(vocabulary, window_items[bounds[:-1], :-1], item_ids, slop)

    def search(self, index_rows: pa.Table) -> pa.Table:
        """Find the matches in one segment, given its directory and the vocabulary's postings."""
        doc_ids = pc.list_flatten(index_rows["doc_ids"])
        doc_bounds = lengths_to_offsets(pc.list_flatten(index_rows["sizes"]).to_numpy())
        postings, matches = self._postings(index_rows), []
        for window, doc, first, last, displacement in self._intersect(
            postings, doc_bounds
        ):
            doc_cols = (
                np.full(len(doc), index_rows["segment"][0].as_py()),
                doc,
                doc_ids.take(doc),
            )
            span = first - doc_bounds[doc], last + 1 - doc_bounds[doc], displacement
            matches.append(
                pa.table(
                    [*doc_cols, *span, self.item_ids.take(window)], schema=MATCH_SCHEMA
                )
            )
        return pa.concat_tables([MATCH_SCHEMA.empty_table(), *matches])

    def _postings(self, index_rows: pa.Table) -> np.ndarray:
        """Decode all posting lists into one ascending array, terminated by a sentinel posting."""
        term_ids = (
            pc.index_in(index_rows["term"], self.vocabulary).to_numpy().astype(np.int64)
        )
        order = np.argsort(term_ids)
        gaps, bounds = from_binary(index_rows["gaps"].take(order), "<u4")
        prefix_sums = lengths_to_offsets(gaps)
        bases = (term_ids[order] << POSITION_BITS) - prefix_sums[bounds[:-1]]
        postings = prefix_sums[1:] + np.repeat(bases, np.diff(bounds))
        return np.append(postings, len(self.vocabulary) << POSITION_BITS)

    def _intersect(
        self, postings: np.ndarray, doc_bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield match arrays with rows: window, document, first and last position, displacement."""
        list_bounds = np.searchsorted(
            postings, np.arange(len(self.vocabulary)) << POSITION_BITS
        )
        # Order terms rarest first. Padding sorts last and is remapped to the window's first word.
        lengths = np.append(np.diff(list_bounds), len(postings))
        offsets = np.argsort(lengths[self.terms], axis=1)
        offsets[np.take_along_axis(self.terms, offsets, axis=1) < 0] = 0
        term_ids = np.take_along_axis(self.terms, offsets, axis=1).astype(np.int64)

        shifts = np.arange(-self.slop, self.slop + 1)
        for chunk in chunk_by_size(
            lengths[term_ids[:, 0]] * len(shifts), CANDIDATE_BATCH_SIZE
        ):
            rarest = term_ids[chunk, 0]
            window = chunk.start + parent_indices(lengths_to_offsets(lengths[rarest]))
            hits = postings[concat_ranges(list_bounds[rarest], lengths[rarest])] % (
                1 << POSITION_BITS
            )
            starts = ((hits - offsets[window, 0])[:, None] + shifts).clip(
                0, doc_bounds[-1] - 1
            )
            candidates = np.sort((window[:, None] << POSITION_BITS) + starts, axis=None)
            window, start = np.divmod(
                candidates[run_offsets(candidates)[:-1]], 1 << POSITION_BITS
            )
            doc = np.searchsorted(doc_bounds, start, "right") - 1
            matches = np.array([start, window, doc, start, start, np.zeros_like(start)])
            for term_id, offset in zip(term_ids.T, offsets.T):
                matches = self._narrow(matches, term_id, offset, postings, doc_bounds)
            yield matches[1:]

    def _narrow(
        self,
        matches: np.ndarray,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        postings: np.ndarray,
        doc_bounds: np.ndarray,
    ) -> np.ndarray:
        """Keep the matches whose next term occurs within ``slop`` of its expected position."""
        start, window, doc, first, last, displacement = matches
        base = term_ids[window] << POSITION_BITS
        target = start + offsets[window]
        slop = self.slop * (offsets[window] > 0)
        low = np.maximum(target - slop, doc_bounds[doc])
        high = np.minimum(target + slop, doc_bounds[doc + 1] - 1)
        next_idx = np.searchsorted(postings, base + np.minimum(target, high))
        adjacent = postings[[next_idx - 1, next_idx]] - base
        distances = np.where(
            (low <= adjacent) & (adjacent <= high),
            abs(adjacent - target),
            self.slop + 1,
        )
        nearest = np.choose(distances.argmin(axis=0), adjacent)
        distance = distances.min(axis=0)
        extended = (
            np.minimum(first, nearest),
            np.maximum(last, nearest),
            displacement + distance,
        )
        return np.array([start, window, doc, *extended])[:, distance <= self.slop]
