"""Tests for the similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spanwood.llm import queries
from spanwood.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    find_similar_pairs,
)
from spanwood.llm.shared_keys import pack_postings, shared_postings
from spanwood.llm.similarity_join import SLICE_SHINGLES, SimilarityJoin
from spanwood.llm.sketches import ShingleSets, Similarity
from spanwood.llm.words import NON_SPACE
from tests.brute_force.basics import UnionFind
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    edited,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows_equal


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tokenize_words(text, NON_SPACE)
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def expected_similar_pairs(
    texts: dict, similarity: Similarity = Similarity()
) -> list[tuple]:
    sets = {
        id_: shingle_set
        for id_, text in texts.items()
        if (shingle_set := shingles(text, similarity.words))
    }
    pairs = ((x, y, len(sets[x] & sets[y])) for x, y in combinations(sorted(sets), 2))
    pair_sizes = (
        (x, y, overlap, len(sets[x]) + len(sets[y]) - overlap)
        for x, y, overlap in pairs
    )
    return [
        (x, y, n / union)
        for x, y, n, union in pair_sizes
        if 100 * n >= similarity.percent * union
    ]


def expected_duplicate_groups(texts: dict) -> list[tuple]:
    components = UnionFind()
    for x, y, _ in expected_similar_pairs(texts):
        components.join(x, y)
    sizes = Counter(map(components.find, texts))
    return [
        (x, len(shingles(texts[x])), components.find(x), sizes[components.find(x)])
        for x in texts
    ]


def generate_edge_case_texts(seed: int) -> dict:
    """Generate pairs near the threshold and band limits, edit chains, dense clusters and boilerplate."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2 + [
        "a b",
        "A\tB\n",
        "b a",
        "a " * 5,
        "a " * 900,
        "é b",
        "É b",
    ]
    for n_words in (5, 6, 7, 10, 16, 30, 52, 64, 68, 80, 200, 256, 262, 300):
        words = generate_text(rng, 2 * n_words).split()
        lengths = n_words, 4 + (n_words - 4) * 4 // 3, 5 + (n_words - 4) * 4 // 3
        texts += [" ".join(words[:length]) for length in lengths]
        texts += [edited(rng, texts[-1], n_words // 30) for _ in range(2)]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 9))
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    texts += [edited(rng, base_text, rng.randrange(9)) for _ in range(60)]
    texts += [
        f"{generate_text(rng, rng.randrange(8, 70))} {boilerplate}" for _ in range(50)
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(2, 20), Similarity(1, 100)]
)
def test_sketches_never_prune_similar_pairs(similarity):
    texts = dict(enumerate(generate_edge_case_texts(seed=0).values()))
    sets = ShingleSets.of(pa.array(texts.values()), similarity.words)
    assert sets.sizes.tolist() == [
        len(shingles(text, similarity.words)) for text in texts.values()
    ]
    blocks = sets.block_keys(similarity)
    narrow_sketches = sets.narrow_sketches()
    sketches = [{} for _ in texts]
    for i, (doc_index, band) in enumerate(zip(blocks.owners, blocks.bands)):
        keys = blocks.keys[blocks.bounds[i] : blocks.bounds[i + 1]]
        sketches[doc_index][band] = (
            set(keys.astype(np.uint32).tolist()),
            blocks.needed[i],
        )

    for x, y, _ in expected_similar_pairs(texts, similarity):
        difference = sets.sizes[x] + sets.sizes[y] - 2 * sets.n_shared(x, y)
        assert (
            np.bitwise_count(narrow_sketches[x] ^ narrow_sketches[y]).sum()
            <= difference
        )
        assert difference <= similarity.max_difference(sets.sizes[x], sets.sizes[y])
        band = max(min(sketches[x]), min(sketches[y]))
        (x_keys, x_min_overlap), (y_keys, y_min_overlap) = (
            sketches[x][band],
            sketches[y][band],
        )
        assert len(x_keys & y_keys) >= max(x_min_overlap, y_min_overlap)


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(1, 50)])
def test_residual_filter_never_prunes_similar_pairs_of_outliers(similarity):
    texts = generate_edge_case_texts(seed=0)
    sets = {id_: shingles(text, similarity.words) for id_, text in texts.items()}
    edges = [
        pair
        for x, y, _ in expected_similar_pairs(texts, similarity)
        for pair in ((x, y), (y, x))
    ]
    for anchor in list(sets.values())[-135::9]:
        residuals = {id_: shingle_set ^ anchor for id_, shingle_set in sets.items()}
        for x, y in edges:
            (_, outlier_min_overlap), (partner_min_overlap, _) = (
                similarity.residual_overlaps(
                    len(residuals[id_]), len(sets[id_]), len(anchor)
                )
                for id_ in (x, y)
            )
            is_outlier = 100 * len(sets[x] & anchor) < similarity.percent * len(
                sets[x] | anchor
            )
            assert is_outlier == (outlier_min_overlap > 0)
            assert not is_outlier or len(residuals[x] & residuals[y]) >= max(
                outlier_min_overlap, partner_min_overlap
            )


def test_postings_keep_only_shared_keys_and_distribute_hot_keys(spark):
    doc_ids = np.arange(1000)
    hot_key = 7 << 32
    pair_key = 5
    keys = np.append((doc_ids << 32) + 1000 + doc_ids, np.full(1000, hot_key)).astype(
        np.uint64
    )
    keys[0] = pair_key
    batches = [
        *pack_postings(np.tile(doc_ids, 2), keys, 16),
        *pack_postings(
            np.array([1000, 1000]), np.array([pair_key, hot_key], np.uint64), 16
        ),
        *pack_postings(doc_ids[1:9], keys[1:9], 16),
    ]
    packed = spark.createDataFrame(pa.Table.from_batches(batches))
    assert packed.selectExpr("max(length(owners)) / 8").first()[0] < 100
    expected = [
        (0, pair_key),
        (1000, pair_key),
        *((doc_id, hot_key) for doc_id in range(1001)),
    ]
    assert_rows_equal(shared_postings(packed), expected)


def test_components_match_brute_force_on_sample_documents(spark, larger_tables):
    expected = expected_duplicate_groups(
        read_column_by_id(larger_tables, "documents", "text")
    )
    assert_rows_equal(queries.near_duplicate_components(spark, larger_tables), expected)


@pytest.mark.parametrize("slice_shingles", [1500, SLICE_SHINGLES])
def test_components_are_independent_of_slice_size(spark, slice_shingles):
    texts = generate_edge_case_texts(seed=1)
    actual = find_duplicate_clusters(
        make_documents_df(spark, texts.items()), slice_shingles=slice_shingles
    )
    assert_rows_equal(actual, expected_duplicate_groups(texts))


def test_components_on_skewed_data_without_broadcasts(spark, as_if_huge):
    texts = generate_edge_case_texts(seed=2) | dict.fromkeys(
        range(2000, 2120), "the very same text"
    )
    actual = find_duplicate_clusters(
        make_documents_df(spark, texts.items()), slice_shingles=5000
    )
    assert_rows_equal(actual, expected_duplicate_groups(texts))


@pytest.mark.parametrize("kind", ["one long passage", "a crowd with outliers"])
def test_large_disconnected_group_avoids_cross_joining_slices(spark, monkeypatch, kind):
    rng = random.Random(5)
    tile_row_counts = []
    original_search = SimilarityJoin._search
    common_words = generate_text(rng, 150).split()

    def generate_variant() -> str:
        if kind == "one long passage":
            return " ".join([*common_words, generate_text(rng, rng.randrange(40, 70))])
        edit_positions = rng.sample(range(150), rng.randrange(9))
        return " ".join(
            str(rng.random()) if pos in edit_positions else w
            for pos, w in enumerate(common_words)
        )

    def search_spy(join, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_search(join, tiles, *args)

    monkeypatch.setattr(SimilarityJoin, "_search", search_spy)
    texts = [generate_variant() for _ in range(1000)]
    texts = dict(enumerate(texts + [f"{text} more" for text in texts[:5]]))
    actual = find_duplicate_clusters(
        make_documents_df(spark, texts.items()), slice_shingles=5000
    )
    assert_rows_equal(actual, expected_duplicate_groups(texts))
    # Replicating each outlier to every slice of its groups (up to 100) would exceed 400,000 rows.
    assert sum(tile_row_counts) < 60_000


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = generate_edge_case_texts(seed=3)
    similarity = Similarity(words=3, percent=60)
    min_id_by_text = {text: id_ for id_, text in sorted(texts.items(), reverse=True)}
    expected = expected_similar_pairs(
        {id_: text for text, id_ in min_id_by_text.items()}, similarity
    )
    assert_rows_equal(
        find_similar_pairs(make_documents_df(spark, texts.items()), similarity, 8000),
        expected,
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 200_000)
    expected = [
        (1, long_text),
        (3, "a b"),
        (None, "c"),
        (5, None),
        (6, None),
        (7, long_text[:700_000]),
    ]
    duplicates = [
        (2, edited(rng, long_text, 500)),
        (3, "a b"),
        (None, "a  b"),
        (None, "c"),
        (4, "A B"),
    ]
    docs = make_documents_df(spark, expected + duplicates)
    actual = drop_near_duplicates(docs)
    assert actual.columns == docs.columns
    assert_rows_equal(actual.select("doc_id", "text"), expected)
