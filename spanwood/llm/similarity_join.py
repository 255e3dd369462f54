"""An exact self-join of texts on the Jaccard similarity of their word shingles.

Texts are keyed by a 64-bit ``digest``, so exact duplicates count as one text. The steps are:

1. Sketch every text and drop the blocks that no other text has. A text left with fewer blocks than
   it would share with a similar text cannot have a match. This prunes most texts.
2. Apply prefix filtering: keep only each text's rarest blocks, just enough that two similar texts
   still share one. Boilerplate then only makes texts candidates if they contain little else.
3. Map each block to a *group*, identified by the lowest ``oddness`` (outlier score) of its texts,
   and send each text to the groups of its blocks. Near-duplicates are thus compared a few times
   rather than once per block.
4. Split each group into task-sized *slices*, where pairs are filtered by Hamming distance and
   verified. Candidate pairs are never materialized or shuffled.
5. Replicate each group's most typical text, the *anchor*, to all its slices. Texts connected to it
   need not be compared with each other. The unmatched texts (``as_stray``) repeat steps 2 to 4 on
   each text's *residual*, its difference from the anchor, which cancels out what the group shares.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanwood.llm.arrays import Batches, run_offsets
from spanwood.llm.jobs import release_shuffles
from spanwood.llm.shared_keys import (
    PACKED_SCHEMA,
    bucket_count,
    pack_postings,
    shared_postings,
)
from spanwood.llm.sketches import BlockKeys, ShingleSets, Similarity
from spanwood.llm.tiles import ANCHOR_COMPARISON_SCHEMA, LINK_SCHEMA, Tile
from spanwood.llm.words import chunk_texts
from spanwood.plans.joins import lookup_join
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize

PROFILE_SCHEMA = """doc_id bigint, digest bigint, n_shingles bigint,
    sketches array<struct<owner: bigint, n_keys: bigint, needed: bigint>>"""

CHUNK_BYTES = 2 << 20
# Target shingles per slice. A text counts as at least MIN_WEIGHT, so at most 1,000 texts fit.
SLICE_SHINGLES = 500_000
MIN_WEIGHT = 500
# Anchor slices are not compared with each other, so smaller ones add parallelism at no cost.
TEXTS_PER_ANCHOR = 128


def text_digest() -> Column:
    """Return the hash of the ``text`` column that serves as the join key."""
    return F.xxhash64("text").alias("digest")


class SimilarityJoin:
    """Builds candidate groups from ``(doc_id, text)`` rows, and verifies them on demand.

    ``profiles`` has one row per input row, with its ``doc_id``, ``digest`` and ``n_shingles``.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        slice_shingles: int = SLICE_SHINGLES,
    ):
        self._similarity = similarity
        self._slice_shingles = slice_shingles
        hashed_docs = docs.select(F.col("doc_id").cast("bigint"), text_digest(), "text")
        profiles = hashed_docs.mapInArrow(
            partial(_profile_batches, similarity), PROFILE_SCHEMA
        )
        self.profiles = materialize(profiles, n_shingles="coalesce(sum(n_shingles), 0)")

        texts = hashed_docs.drop("doc_id")
        sketches = self._viable_sketches(texts)
        release_shuffles(docs.sparkSession)
        members = _group_members(sketches)
        self._groups, self._texts = run_concurrently(
            docs.sparkSession,
            partial(self._size_groups, members),
            partial(_fetch_member_texts, texts, members),
        )
        self._members = lookup_join(
            members.df, self._groups.df, "group", self._groups.rows
        )

    def spanning_links(self) -> DataFrame:
        """Return enough verified links ``(digest, partner, jaccard)`` to span every component."""
        columns = (
            "group",
            "n_slices",
            "digest",
            "keys",
            "probes",
            F.lit(0).alias("strip"),
        )
        anchors = self._groups.df.selectExpr(
            "*", "anchor AS digest", "array() AS keys", "true AS probes"
        )
        members = self._members.where("digest != anchor")
        tiles = members.select(
            *columns, F.explode(_hash_bucket("n_slices")).alias("slice")
        ).union(anchors.select(*columns, F.explode(_all_buckets("n_slices"))))
        comparisons = self._search(tiles, Tile.around_anchor, ANCHOR_COMPARISON_SCHEMA)
        comparisons = materialize(comparisons, has_strays="any(as_stray > 0)")
        links = comparisons.df.select(LINK_SCHEMA.names)
        if comparisons.totals["has_strays"]:
            tiles = self._tiles_across(
                _group_members(_residual_sketches(comparisons.df)).df
            )
            links = links.union(self._search(tiles, Tile.spanning_links, LINK_SCHEMA))
        return links.where("digest != partner")

    def all_links(self) -> DataFrame:
        """Return every link between distinct texts once. The cost is quadratic in group size."""
        sides = self._members.withColumn(
            "probes", F.explode(F.lit([True, False]))
        ).drop("n_slices")
        return self._search(
            self._tiles_across(sides), Tile.all_links, LINK_SCHEMA
        ).distinct()

    def _viable_sketches(self, texts: DataFrame) -> SizedTable:
        """Return the sketches with enough shared blocks to match, with those blocks as ``keys``."""
        n_buckets = bucket_count(self.profiles.totals["n_shingles"])
        # Sorting lets a task skip duplicates, and keeps chunking deterministic across retries.
        packed = texts.sortWithinPartitions("digest").mapInArrow(
            partial(_pack_blocks, self._similarity, n_buckets), PACKED_SCHEMA
        )
        shared = (
            shared_postings(packed)
            .groupBy("owner")
            .agg(F.collect_set("key").alias("keys"))
        )
        sketches = self.profiles.df.select(
            "digest", "n_shingles", F.inline("sketches")
        ).distinct()
        candidates = shared.join(sketches, "owner").where("size(keys) >= needed")
        outlier_score = _jittered_score_expr("(n_keys - size(keys)) * 1024 DIV n_keys")
        return materialize(candidates.selectExpr("*", outlier_score, "false AS probes"))

    def _size_groups(self, members: SizedTable) -> SizedTable:
        """Return each ``group`` that has multiple texts, with its ``n_slices`` and ``anchor``.

        A large cluster forms many overlapping groups. To give them all the same anchor, a
        multi-slice group uses the anchor of the largest group containing its own most typical text.
        """
        n_slices = F.greatest(
            self._slices_for("true"), F.ceil(F.count("*") / TEXTS_PER_ANCHOR)
        )
        groups = members.df.groupBy("group").agg(
            F.count("*").alias("n_members"),
            n_slices.alias("n_slices"),
            F.max_by("digest", "typicality").alias("anchor"),
        )
        groups = materialize(
            groups.where("n_members > 1"), n_cut="count_if(n_slices > 1)"
        )
        sliced = groups.df.where("n_slices > 1")
        n_sliced = groups.totals["n_cut"]
        anchor_map = lookup_join(members.df, sliced, "group", n_sliced).groupBy(
            F.col("digest").alias("anchor")
        )
        anchor_map = anchor_map.agg(
            F.expr("max(struct(n_members, anchor)).anchor AS home")
        )
        remapped = sliced.join(anchor_map, "anchor").select(
            "group", "n_members", "n_slices", "home"
        )
        return (
            materialize(groups.df.where("n_slices = 1").union(remapped))
            if n_sliced
            else groups
        )

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Tile each group, pairing each *strip* of probe-side members with each slice of others."""
        groups = members.groupBy("group").agg(
            self._slices_for("probes").alias("n_strips"),
            self._slices_for("NOT probes").alias("n_slices"),
            F.expr("min(digest) != max(digest) AS several"),
        )
        groups = materialize(groups.where("n_strips > 0 AND n_slices > 0 AND several"))
        tiles = lookup_join(members, groups.df, "group", groups.rows)
        for axis, replicate in (
            ("slice", F.col("probes")),
            ("strip", ~F.col("probes")),
        ):
            buckets = F.when(replicate, _all_buckets(f"n_{axis}s")).otherwise(
                _hash_bucket(f"n_{axis}s")
            )
            tiles = tiles.withColumn(axis, F.explode(buckets))
        return tiles

    def _slices_for(self, condition: str) -> Column:
        weight_expr = (
            f"sum(greatest(n_shingles, {MIN_WEIGHT})) FILTER (WHERE {condition})"
        )
        return F.ceil(F.expr(weight_expr) / self._slice_shingles)

    def _search(
        self, tiles: DataFrame, search_fn: Callable[[Tile], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        similarity = self._similarity
        rows = tiles.select(
            "group", "slice", "strip", "n_slices", "probes", "digest", "keys"
        )
        return (
            rows.join(self._texts.df, "digest")
            .groupBy("group", "slice", "strip")
            .applyInArrow(
                lambda tile: search_fn(Tile(tile, similarity)),
                from_arrow_schema(schema),
            )
        )


def _group_members(sketches: SizedTable) -> SizedTable:
    """Return one row per sketch and ``group``, with the sketch's rarest ``keys`` in that group.

    Two similar texts share at least ``needed`` keys, so the rarest shared key is followed by
    ``needed - 1`` others in both. Prefix filtering can therefore drop that many of a text's most
    frequent keys. A text's ``typicality`` is the average document frequency of its keys.
    """
    postings = sketches.df.select("owner", "oddness", F.explode("keys").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.expr("count(*) AS n"),
        F.expr("min(oddness) AS group"),
        F.expr("max(oddness) AS oddest"),
    )
    key_counts = materialize(key_counts.where("group != oddest").drop("oddest"))
    with_counts = lookup_join(
        postings.drop("oddness"), key_counts.df, "key", key_counts.rows
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct("n", "key", "group"))).alias(
        "rated"
    )
    ranked = (
        with_counts.groupBy("owner")
        .agg(sorted_keys)
        .join(sketches.df.drop("keys"), "owner")
    )
    sketch_cols = "owner", "digest", "n_shingles", "probes"
    prefix_keys = ranked.selectExpr(
        *sketch_cols,
        "aggregate(rated.n, 0L, (total, n) -> total + n) / n_shingles AS typicality",
        "slice(rated, 1, greatest(size(rated) - needed + 1, 0)) AS rarest",
    ).selectExpr(*sketch_cols, "typicality", "inline(rarest)")
    agg_exprs = F.collect_list("key").alias("keys"), F.max("typicality").alias(
        "typicality"
    )
    members = materialize(prefix_keys.groupBy(*sketch_cols, "group").agg(*agg_exprs))
    key_counts.discard()
    sketches.discard()
    return members


def _residual_sketches(df: DataFrame) -> SizedTable:
    """Sketch the residuals: a build-side sketch per text, and a probe-side one if unmatched."""
    sides = df.selectExpr(
        "*", "stack(2, false, as_partner, true, as_stray) AS (probes, needed)"
    )
    sketches = sides.where("needed BETWEEN 1 AND size(residual)").selectExpr(
        "xxhash64(anchor, digest, probes) AS owner",
        "digest",
        "n_shingles",
        "probes",
        "needed",
        "residual AS keys",
        "size(residual) AS n_keys",
        _jittered_score_expr("size(residual)"),
    )
    return materialize(sketches.dropDuplicates(["owner"]))


def _jittered_score_expr(score_expr: str) -> str:
    """Return SQL that ranks texts by ``score_expr``, capped at 1,024, breaking ties by digest."""
    return f"shiftleft(least({score_expr}, 1024L), 52) + (digest >>> 12) AS oddness"


def _fetch_member_texts(texts: DataFrame, members: SizedTable) -> SizedTable:
    """Return the ``text`` of each member, deduplicated by digest."""
    member_digests = members.df.select("digest").distinct()
    member_texts = lookup_join(
        texts, member_digests, "digest", members.rows, "left_semi"
    )
    return materialize(member_texts.dropDuplicates(["digest"]))


def _all_buckets(count_col: str) -> Column:
    return F.expr(f"sequence(0L, {count_col} - 1)")


def _hash_bucket(count_col: str) -> Column:
    return F.array(F.pmod("digest", count_col))


def _profile_batches(similarity: Similarity, batches: Batches) -> Batches:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        shingle_sets = ShingleSets.of(rows["text"], similarity.words)
        blocks = shingle_sets.block_keys(similarity)
        fields = _sketch_ids(rows, blocks), np.diff(blocks.bounds), blocks.needed
        sketches = pa.ListArray.from_arrays(
            np.searchsorted(blocks.owners, np.arange(len(rows) + 1)),
            pa.StructArray.from_arrays(fields, ["owner", "n_keys", "needed"]),
        )
        columns = [rows["doc_id"], rows["digest"], shingle_sets.sizes, sketches]
        yield pa.record_batch(columns, ["doc_id", "digest", "n_shingles", "sketches"])


def _pack_blocks(similarity: Similarity, n_buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            rows = batch[chunk].take(
                run_offsets(batch["digest"][chunk].to_numpy())[:-1]
            )
            blocks = ShingleSets.of(rows["text"], similarity.words).block_keys(
                similarity
            )
            owners = _sketch_ids(rows, blocks).repeat(np.diff(blocks.bounds))
            yield from pack_postings(owners, blocks.keys, n_buckets)


def _sketch_ids(rows: pa.RecordBatch, blocks: BlockKeys) -> np.ndarray:
    """Return an id for each sketch, used as the ``owner`` of its postings."""
    return rows["digest"].to_numpy()[blocks.owners] ^ (blocks.bands << 58)
