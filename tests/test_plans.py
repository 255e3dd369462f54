"""Test scratch tables, skew-safe joins, global ordering, pointers and range aggregation."""

from __future__ import annotations

import os
import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spanwood.operators.edges import argmin
from spanwood.plans import limits, pointers
from spanwood.plans.joins import split_into_tiles, hot_keys, lookup_join, tiled_join
from spanwood.plans.ordering import with_row_number, with_running_totals
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.pointers import follow_pointers
from spanwood.plans.ranges import aggregate_covering, aggregate_ranges
from spanwood.plans.scratch import (
    run_with_cleanup,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support import assert_rows_equal, get_executed_plan


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with scratch_scope():
        temporary = materialize(spark.range(5), top="max(id)")
        persistent = materialize(spark.range(5), keep_in=str(tmp_path))
        assert (temporary.rows, temporary.totals) == (5, {"top": 4})
        assert temporary.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not os.path.exists(temporary.folder.path)
    assert persistent.df.count() == 5


def test_cleanup_retains_only_tables_read_by_result(spark):
    tables = []

    def compute():
        tables.append(materialize(spark.range(5)))
        tables.append(materialize(tables[0].df.filter("id > 1")))
        return tables[1].df.selectExpr("sum(id)")

    with scratch_scope():
        assert run_with_cleanup(compute).first()[0] == 9
        assert [os.path.exists(table.folder.path) for table in tables] == [False, True]
    assert not os.path.exists(tables[1].folder.path)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_join_broadcasts_only_within_row_limit(spark, settings):
    settings(
        {limits.BROADCAST_ROWS_KEY: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    df = spark.range(100)
    assert "Broadcast" in get_executed_plan(lookup_join(df, spark.range(10), "id", 10))
    assert "Broadcast" not in get_executed_plan(
        lookup_join(df, spark.range(11), "id", 11)
    )


def test_lookup_join_uses_hash_join_only_within_task_row_limit(spark, as_if_huge):
    df = spark.range(1000)
    max_rows = 40 * limits.get_shuffle_partitions(spark)
    assert "ShuffledHashJoin" in get_executed_plan(
        lookup_join(df, spark.range(max_rows), "id", max_rows)
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(df, spark.range(max_rows + 1), "id", max_rows + 1)
    )


def test_concurrent_steps_inherit_scratch_scope_and_finish_before_error_is_raised(
    spark,
):
    tables = []
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(
            spark, lambda: 1 / 0, lambda: tables.append(materialize(spark.range(3)))
        )
    assert tables[0].rows == 3
    assert not os.path.exists(tables[0].folder.path)
    assert run_concurrently(spark, spark.range(1).count, spark.range(2).count) == [1, 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge, how):
    df = spark.range(3000).selectExpr("id", "nullif(if(id < 2000, 7, id), 2500) AS key")
    lookup = spark.range(2800).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup, "key", 2800, how)
    assert_rows_equal(joined, df.join(lookup, "key", how).collect())
    assert largest_partition_share(joined) < 0.35


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    duplicates = spark.range(3000, numPartitions=30).selectExpr("7L AS id")
    assert (
        largest_partition_share(lookup_join(duplicates, spark.range(10), "id", 10))
        < 0.35
    )


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, as_if_huge):
    left, right = (
        spark.range(90).selectExpr(f"id AS {name}", "id DIV 80 AS key") for name in "xy"
    )
    joined = tiled_join(left, right, ["key"])
    assert_rows_equal(joined, left.join(right, "key").collect())
    assert largest_partition_share(joined) < 0.35


def test_tiled_join_distributes_keys_skewed_on_one_side(spark, as_if_huge):
    left = spark.range(602).selectExpr("id AS x", "id DIV 600 AS key")
    right = spark.range(603).selectExpr("id AS y", "1 - id DIV 600 AS key")
    for other in (right, right.filter("key = 0")):
        joined = tiled_join(left, other, ["key"])
        assert_rows_equal(joined, left.join(other, "key").collect())
        assert largest_partition_share(joined) < 0.35


def test_hot_key_salt_count_is_proportional_to_row_count(spark, settings):
    settings({limits.TASK_ROWS_KEY: 100, limits.BROADCAST_ROWS_KEY: 500})
    explode_expr = "explode(sequence(1, if(id < 400, 20 + id % 3 * 40, 3))) AS copy"
    df = spark.range(1000).selectExpr("id", explode_expr)
    hashes = spark.range(1000).withColumn("_hash", F.xxhash64("id"))
    salts = hot_keys(df, [["id"]]).df.join(hashes, "_hash").select("id", "_salts")
    assert_rows_equal(salts, [(id_, 2 + id_ % 3 * 4) for id_ in range(400)])
    assert_rows_equal(lookup_join(df, spark.range(1000), "id", 1000), df.collect())


def test_hot_key_table_is_bounded_and_retains_skewed_keys(spark, as_if_huge):
    df = spark.range(6000).selectExpr("if(id < 2000, -1, id DIV 10) AS key")
    assert_rows_equal(hot_keys(df, [["key"]]).df.select("_salts"), [(32,)])


def test_tile_count_depends_on_rows_per_key_not_partition_count(spark, settings):
    left, right = (spark.range(n).selectExpr("id", "7 AS key") for n in (10_000, 1_000))
    settings({"spark.sql.shuffle.partitions": 20_000})
    tiled_left, tiled_right = split_into_tiles(left, right, ["key"])
    assert tiled_left.count() == 10_000 and 2_000 <= tiled_right.count() <= 4_000


def test_salting_rejects_mismatched_join_key_types(spark, as_if_huge):
    df = spark.range(100).selectExpr("id", "1 AS key")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(df, spark.range(5).toDF("key"), "key", 5)


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, as_if_huge, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    df = spark.range(500).repartition(5)
    numbered = with_row_number(df, [F.desc("id")], "place", start=1).df
    assert_rows_equal(numbered, [(id_, 500 - id_) for id_ in range(500)])
    running_totals = with_running_totals(df, ["id"], total="id - 100").df
    assert_rows_equal(running_totals, enumerate(accumulate(range(-100, 400))))
    assert len(running_totals.inputFiles()) > 1


@pytest.mark.parametrize("broadcast_rows", [300, 10_000])
def test_pointers_resolve_across_multiple_levels(spark, settings, broadcast_rows):
    settings({limits.BROADCAST_ROWS_KEY: broadcast_rows})
    rng = random.Random(0)
    node_ids = rng.sample(range(-5000, 5000), 1200)
    rows = [(node_ids[0], node_ids[0], 0), (node_ids[1], 99_999, 4)]
    expected = {}
    rows += [
        (node_ids[i], node_ids[i - rng.choice([2] * 9 + [1])], i)
        for i in range(2, 1200)
    ]
    for node, target, cost in rows:
        root, remaining_cost = expected.get(target, (target, 0))
        expected[node] = root, cost + remaining_cost
    nodes = materialize(
        spark.createDataFrame(rows, "node bigint, next bigint, cost bigint")
    )
    resolved = follow_pointers(nodes.df, nodes.rows, ["cost"])
    assert_rows_equal(resolved.df, [(node, *rest) for node, rest in expected.items()])
    assert resolved.totals["n_ends"] == 1


@pytest.mark.parametrize("length", [2, 3])
def test_pointer_cycle_raises_instead_of_looping_forever(spark, monkeypatch, length):
    monkeypatch.setattr(pointers, "MAX_LEVELS", 3)
    cycle = spark.range(length).selectExpr("id AS node", f"(id + 1) % {length} AS next")
    with pytest.raises(ValueError, match="cycle"):
        follow_pointers(cycle, length)


def test_range_aggregations_match_exactly_the_points_in_range(spark):
    points = spark.range(19).selectExpr(
        "0 AS line", "id AS position", "19 AS span", "1L << id AS bit"
    )
    intervals = [(first, last) for first in range(19) for last in range(first, 19)]
    ranges = spark.createDataFrame([*intervals, (5, 4)], "first bigint, last bigint")
    ranges = ranges.selectExpr("*", "0 AS line", "100 * last + first AS name")

    sums = aggregate_ranges(ranges, points, ["first", "last"], bit="sum")
    assert_rows_equal(
        sums, [(first, last, (2 << last) - (1 << first)) for first, last in intervals]
    )
    sliding_ranges = ranges.filter("last = first + 6 AND last < 17")
    minimums = aggregate_covering(points, sliding_ranges, ["position"], name="min")
    assert_rows_equal(minimums, [(pos, 101 * max(pos, 6) - 6) for pos in range(17)])
    counts = aggregate_covering(
        points, ranges.withColumn("n", F.lit(1)), ["position"], n="sum"
    )
    assert_rows_equal(counts, [(pos, (pos + 1) * (19 - pos)) for pos in range(19)])


def test_argmin_selects_whole_row_and_uses_partial_aggregation(spark):
    rows = [(1, 0.5, 9), (1, 0.7, 2), (1, 0.5, 8), (2, 1.0, 3)]
    result = argmin(spark.createDataFrame(rows, ["g", "w", "x"]), ["g"], ["w", "x"])
    assert_rows_equal(result, [(1, 0.5, 8), (2, 1.0, 3)])
    assert "partial_min" in get_executed_plan(result)
