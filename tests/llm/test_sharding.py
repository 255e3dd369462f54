"""Tests for shard balance, duplicate co-location and rebalancing with minimal data movement."""

from __future__ import annotations

import random
import re
import zlib

import pytest

from spanwood.llm import queries
from spanwood.llm.sharding import (
    SlotMap,
    with_sharding_columns,
    with_shard_row_numbers,
    write_shards,
)
from tests.brute_force.basics import group_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [(id_, generate_text(rng, rng.randint(5, 40))) for id_ in range(3000)]


def shard_bytes(slot_map, records) -> list[int]:
    return [
        row[1]
        for row in slot_map.assign(records).groupBy("shard").sum("size").collect()
    ]


def assert_contiguous_positions(positions):
    assert all(
        sorted(group) == list(range(len(group)))
        for group in group_by_key(positions).values()
    )


def test_sample_documents_are_sharded_evenly(spark, larger_tables, tmp_path):
    result = queries.document_shards(spark, larger_tables, maps=str(tmp_path))
    actual = result.collect()
    texts = read_column_by_id(larger_tables, "documents", "text")
    encoded = {id_: text.encode() for id_, text in texts.items()}
    expected = [
        (id_, len(data) + 8, zlib.crc32(data), "bytes") for id_, data in encoded.items()
    ]
    assert_rows_equal((row[:4] for row in actual), expected)
    assert_contiguous_positions((row.shard, row.slot) for row in actual)

    sizes = {
        shard: sum(row_sizes)
        for shard, row_sizes in group_by_key((r.shard, r.size) for r in actual).items()
    }
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    saved_map = SlotMap.load(spark, str(tmp_path))
    assert all(saved_map.shards[row.virtual_slot] == row.shard for row in actual)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(result)
    )


@pytest.mark.parametrize(("n_shards", "least_moved"), [(8, 0), (9, 1 / 9), (7, 1 / 8)])
def test_resharding_keeps_data_movement_near_minimum(
    spark, rows, n_shards, least_moved
):
    records = with_sharding_columns(make_documents_df(spark, rows))
    before = SlotMap.even(8).rebalanced(records)
    after = before.rebalanced(records, n_shards)
    shard_sizes = shard_bytes(after, records)
    slot_sizes = after.slot_bytes(records)
    assert len(shard_sizes) == n_shards and max(shard_sizes) < 1.01 * min(shard_sizes)
    moved_bytes = sum(
        size
        for size, old, new in zip(slot_sizes, before.shards, after.shards)
        if old != new
    )
    assert moved_bytes <= 1.05 * least_moved * sum(slot_sizes)


def test_oversized_duplicate_group_is_split_across_shards(spark, rows, as_if_huge):
    duplicates = [(id_, "one and the same text " * 7) for id_ in range(5000, 6500)]
    records = with_sharding_columns(make_documents_df(spark, rows + duplicates))
    slot_map = SlotMap.even(8).rebalanced(records)
    sizes = shard_bytes(slot_map, records)
    assert len(slot_map.spread_groups) == 1 and max(sizes) < 1.01 * min(sizes)
    assert_contiguous_positions(
        with_shard_row_numbers(slot_map.assign(records))
        .select("shard", "place")
        .collect()
    )


def test_slot_map_versions_are_retained_and_immutable(spark, tmp_path):
    maps_dir = str(tmp_path)
    first = SlotMap.even(3, n_slots=6)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, maps_dir)
    second = first.rebalanced(
        with_sharding_columns(make_documents_df(spark, [])), n_shards=2
    )
    assert second == SlotMap(1, 2, [0, 1, 0, 0, 1, 1], [])
    for slot_map in (first, second):
        slot_map.save(spark, maps_dir)
    assert [SlotMap.load(spark, maps_dir, version) for version in (0, None)] == [
        first,
        second,
    ]
    with pytest.raises(FileExistsError):
        second.save(spark, maps_dir)
    with pytest.raises(ValueError, match="6 slots"):
        SlotMap.even(7, n_slots=6)


def test_writes_all_edge_case_rows(spark, tmp_path):
    edge_cases = [
        (id_, text)
        for id_ in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 300_000]
    ]
    write_shards(
        make_documents_df(spark, edge_cases), SlotMap.even(4), str(tmp_path / "shards")
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(id_, text, len((text or "").encode()) + 8) for id_, text in edge_cases]
    assert_rows_equal(output_df.select("doc_id", "text", "size"), expected)
    assert output_df.where("shard != virtual_slot % 4").isEmpty()
    assert_contiguous_positions(
        with_shard_row_numbers(output_df).select("shard", "place").collect()
    )


def test_slot_map_load_ignores_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("rebalanced on Monday")
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, str(tmp_path))
    SlotMap.even(3).save(spark, str(tmp_path))
    assert SlotMap.load(spark, str(tmp_path)) == SlotMap.even(3)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, str(tmp_path), version=7)
