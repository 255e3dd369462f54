"""Verify candidate pairs within a *tile*: a bounded batch of texts and their blocking keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanwood.llm.arrays import (
    lengths_to_offsets,
    contiguous,
    parent_indices,
    concat_ranges,
)
from spanwood.llm.sketches import ShingleSets, Similarity

LINK_SCHEMA = pa.schema(
    {"digest": pa.int64(), "partner": pa.int64(), "jaccard": pa.float64()}
)
ANCHOR_COMPARISON_SCHEMA = pa.schema(
    [
        *LINK_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("anchor", "n_shingles", "as_partner", "as_stray")
        ),
        ("residual", pa.list_(pa.int64())),
    ]
)


class Tile:
    """Finds near-duplicate links among ``(digest, text, keys, probes, n_slices)`` rows.

    A text is compared only with texts that share a key with it, or with all if it has no keys.
    """

    def __init__(self, rows: pa.Table, similarity: Similarity):
        self._similarity = similarity
        self._is_whole_group = rows["n_slices"][0].as_py() == 1
        self._digests = rows["digest"].to_numpy()
        self._probes = rows["probes"].to_numpy()
        self._sets = ShingleSets.of(contiguous(rows["text"]), similarity.words)
        self._sizes = self._sets.sizes
        self._sketches = self._sets.narrow_sketches()
        self._key_bounds = lengths_to_offsets(
            pc.list_value_length(rows["keys"]).to_numpy()
        )
        keys = contiguous(pc.list_flatten(rows["keys"]))
        self._keys = keys.dictionary_encode().indices.to_numpy()
        self._holders = parent_indices(self._key_bounds)[np.argsort(self._keys)]
        self._n_holders = np.bincount(self._keys)
        self._holder_bounds = lengths_to_offsets(self._n_holders)

    def around_anchor(self) -> pa.Table:
        """Return a spanning forest of a tile whose probe text is the group's anchor.

        Unless the tile is the whole group, each row also includes its ``residual`` against the
        anchor and the minimum residual overlaps for a match: ``as_partner`` and, for texts not
        connected to the anchor, ``as_stray``.
        """
        anchor_idx, rows = self._probes.argmax(), []
        for text_idx, partner_idx, jaccard, reaches_anchor in self._floods(
            across=False
        ):
            row = dict(
                zip(
                    LINK_SCHEMA.names,
                    (self._digests[text_idx], self._digests[partner_idx], jaccard),
                )
            )
            if not self._is_whole_group:
                row |= self._residual(text_idx, anchor_idx, reaches_anchor)
            rows.append(row)
        return pa.Table.from_pylist(rows, ANCHOR_COMPARISON_SCHEMA)

    def spanning_links(self) -> pa.Table:
        """Return a spanning forest of the links between probe and non-probe texts."""
        return self._table(link for *link, _ in self._floods(across=True))

    def all_links(self) -> pa.Table:
        """Return every link from a probe text to a non-probe text with a greater digest."""
        return self._table(
            (text_idx, *link)
            for text_idx in np.flatnonzero(self._probes)
            for link in self._links(
                text_idx, ~self._probes & (self._digests > self._digests[text_idx])
            )
        )

    def _floods(self, across: bool) -> Iterator[tuple[int, int, float, bool]]:
        """Search breadth-first, yielding ``(text_idx, parent_idx, jaccard, root_is_probe)``.

        Searches start from probe texts first, and a root is its own parent. Visited texts are no
        longer candidates, so a cluster of near-duplicates takes linear time. With ``across``, only
        pairs of one probe and one non-probe text are compared.
        """
        unvisited = np.ones(len(self._digests), bool)
        for root in np.argsort(~self._probes, kind="stable"):
            if not unvisited[root] or (across and not self._probes[root]):
                continue
            unvisited[root] = False
            queue = [(root, root, 1.0)]
            for text_idx, _, _ in queue:
                eligible = (
                    unvisited & (self._probes != self._probes[text_idx])
                    if across
                    else unvisited
                )
                for match_idx, jaccard in self._links(text_idx, eligible):
                    unvisited[match_idx] = False
                    queue.append((match_idx, text_idx, jaccard))
            yield from ((*link, self._probes[root]) for link in queue)

    def _links(
        self, text_idx: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        if not eligible.any():
            return
        keys = self._keys[self._key_bounds[text_idx] : self._key_bounds[text_idx + 1]]
        shares_key = np.full(len(eligible), not len(keys))
        shares_key[
            self._holders[
                concat_ranges(self._holder_bounds[keys], self._n_holders[keys])
            ]
        ] = True
        candidates = np.flatnonzero(shares_key & eligible)

        max_distance = self._similarity.max_difference(
            self._sizes[text_idx], self._sizes[candidates]
        )
        hamming = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[text_idx]
        ).sum(axis=1)
        for candidate in candidates[hamming <= max_distance]:
            intersection_size = self._sets.n_shared(text_idx, candidate)
            union_size = (
                self._sizes[text_idx] + self._sizes[candidate] - intersection_size
            )
            if 100 * intersection_size >= self._similarity.percent * union_size:
                yield candidate, intersection_size / union_size

    def _residual(self, text_idx: int, anchor_idx: int, reaches_anchor: bool) -> dict:
        residual = np.setxor1d(
            self._sets[text_idx], self._sets[anchor_idx], assume_unique=True
        )
        overlaps = self._similarity.residual_overlaps(
            len(residual), *self._sizes[[text_idx, anchor_idx]]
        )
        return {
            "anchor": self._digests[anchor_idx],
            "n_shingles": self._sizes[text_idx],
            "as_partner": overlaps[0],
            "as_stray": None if reaches_anchor else overlaps[1],
            # Salt with the anchor digest so residuals against different anchors do not match.
            "residual": residual.view(np.int64) ^ self._digests[anchor_idx],
        }

    def _table(self, links: Iterable[tuple]) -> pa.Table:
        rows = [
            (self._digests[x], self._digests[y], jaccard)
            for x, y, jaccard in links
            if x != y
        ]
        return (
            pa.table(list(zip(*rows)), schema=LINK_SCHEMA)
            if rows
            else LINK_SCHEMA.empty_table()
        )
