"""Skew-safe joins for data where one key, such as a hub vertex or giant component, may dominate."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from spanwood.plans.limits import (
    broadcast_rows,
    get_shuffle_partitions,
    get_max_task_rows,
)
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize

SAMPLED_ROWS_PER_HOT_KEY = 100
SALTS_PER_PARTITION = 4
# Join output is streamed, so a task can emit many more rows than it can hold in memory.
MATCHES_PER_TASK_ROW = 16
# Approximate memory cost of a row with a struct or string key, relative to a numeric key.
WIDE_KEY_ROWS = 4


def is_broadcastable(df: DataFrame, max_rows: int) -> bool:
    """Return whether a table of at most ``max_rows`` rows is within the broadcast threshold."""
    return max_rows <= broadcast_rows(df.sparkSession)


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint the cheapest join strategy for a table with no hot keys and at most ``max_rows`` rows.

    Small tables are broadcast. If each shuffle partition fits in a task, a shuffle hash join avoids
    sorting the other side. Larger tables fall back to a sort-merge join, which can spill.
    """
    spark = df.sparkSession
    if is_broadcastable(df, max_rows):
        return F.broadcast(df)
    if max_rows <= get_max_task_rows(spark) * get_shuffle_partitions(spark):
        return df.hint("shuffle_hash")
    return df


def materialize_if_large(df: DataFrame, max_rows: int) -> SizedTable:
    """Materialize a join input if its upper bound ``max_rows`` exceeds the broadcast threshold.

    Small tables stay lazy. Materializing avoids recomputation and replaces the bound with the exact
    row count, which may still allow a broadcast.
    """
    return (
        SizedTable(df, max_rows) if is_broadcastable(df, max_rows) else materialize(df)
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a table of at most ``max_lookup_rows`` rows.

    A small lookup table is broadcast. Otherwise, hot keys are detected in a first pass over
    ``rows`` and salted. Set ``costly_rows`` to materialize ``rows`` first and avoid recomputation.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df, max_lookup_rows):
        return rows.join(F.broadcast(lookup_df), keys, how)
    if costly_rows:
        rows = materialize(rows).df
    return _salted_join(
        rows, SizedTable(lookup_df, max_lookup_rows), keys, how, hot_keys(rows, [keys])
    )


def lookup_endpoints(
    edges: DataFrame,
    lookup_df: DataFrame,
    endpoints: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Join both endpoints of each edge to a lookup table keyed by ``id``, as in ``lookup_join``.

    Each non-key column ``x`` is added once per endpoint, as ``<endpoint>_x``. Passing ``degrees``
    as ``(id, degree)`` rows avoids scanning the edges for hot keys. Lookup rows for the
    highest-degree vertices are then broadcast, and only the other endpoints are shuffled.

    Compare the added columns with ``<=>``. With ``=``, Spark infers null filters that can differ
    between the endpoints, and then shuffles the lookup table once for each.
    """
    if is_broadcastable(lookup_df, max_lookup_rows):
        salt_counts = None
    elif degrees is None:
        salt_counts = hot_keys(edges, [[endpoint] for endpoint in endpoints])
    elif (hot_vertices := _get_hot_vertices(degrees)) is not None:
        return _lookup_hot_endpoints_first(
            edges, SizedTable(lookup_df, max_lookup_rows), endpoints, hot_vertices, how
        )
    else:
        load = F.col("degree") / _rows_per_salt(edges.sparkSession)
        salt_counts = _compute_salt_counts(
            degrees.select(F.xxhash64("id").alias("_hash"), load.alias("load"))
        )
    for endpoint in endpoints:
        edges = _salted_join(
            edges,
            SizedTable(_prefix_endpoint_columns(lookup_df, endpoint), max_lookup_rows),
            [endpoint],
            how,
            salt_counts,
        )
    return edges


def cogroup_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> PandasCogroupedOps:
    """Cogroup by ``key``, salting hot keys in ``rows`` and replicating their lookup rows."""
    salt_counts = hot_keys(rows, [[key]], get_max_task_rows(rows.sparkSession))
    keys = [key]
    if salt_counts.rows:
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, [key], salt_counts, "_salt")
        keys.append("_salt")
    return rows.groupBy(*keys).cogroup(lookup_df.groupBy(*keys))


def semi_join(df: DataFrame, keys: DataFrame, max_key_rows: int) -> DataFrame:
    """Semi-join a uniquely keyed table to ``keys``, which may contain many duplicates."""
    filter_keys = keys if is_broadcastable(keys, max_key_rows) else keys.distinct()
    return df.join(with_join_hint(filter_keys, max_key_rows), keys.columns, "left_semi")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two tables whose join keys may be skewed on both sides."""
    tiled_left, tiled_right = split_into_tiles(left, right, on)
    salt_cols = [name for name in ("_row", "_column") if name in tiled_left.columns]
    return tiled_left.join(tiled_right, [*on, *salt_cols]).drop(*salt_cols)


def split_into_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Return both inputs of ``tiled_join``, salted for the shuffle.

    Each key's cross product is split into a grid of tiles, with each side divided in proportion to
    its row count. A row is replicated across its grid row or column, once per few thousand matches.
    """
    spark = left.sparkSession
    tile_size = math.isqrt(MATCHES_PER_TASK_ROW * get_max_task_rows(spark))
    hot_key_jobs = (partial(hot_keys, side, [on], tile_size) for side in (left, right))
    left_salt_counts, right_salt_counts = run_concurrently(spark, *hot_key_jobs)
    if left_salt_counts.rows:
        left, right = _salt_hot_keys(left, right, on, left_salt_counts, "_row")
    if right_salt_counts.rows:
        right, left = _salt_hot_keys(right, left, on, right_salt_counts, "_column")
    return [left, right]


def hot_keys(
    rows: DataFrame, keys: Sequence[Sequence[str]], rows_per_salt: int | None = None
) -> SizedTable:
    """Return the ``_hash`` and salt count (``_salts``) of each hot value in any of ``keys``.

    A value gets one salt per ``rows_per_salt`` rows, by default a tenth of the task row limit.
    Counts are estimated from a sample, which affects only partitioning, never the join result.
    """
    rows_per_salt = rows_per_salt or _rows_per_salt(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / rows_per_salt)
    hashes = F.explode(F.array(*(F.xxhash64(*key) for key in keys))).alias("_hash")
    sampled = rows.sample(fraction, seed=0).select(hashes).groupBy("_hash")
    return _compute_salt_counts(
        sampled.agg((F.count("*") / (fraction * rows_per_salt)).alias("load"))
    )


def _rows_per_salt(spark: SparkSession) -> int:
    return max(get_max_task_rows(spark) // 10, 2)


def _compute_salt_counts(loads: DataFrame) -> SizedTable:
    """Compute the salt count of each ``_hash`` from its ``load`` (row count / rows per salt).

    The result can always be broadcast. If there are too many hot keys, the only ones dropped are
    smaller than a quarter of an average shuffle partition, and so do not need salting.
    """
    spark = loads.sparkSession
    hot_loads = materialize(loads.where("load > 1"), load="coalesce(sum(load), 0)")
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    max_keys = max(broadcast_rows(spark), max_salts)
    min_load = hot_loads.totals["load"] / max_keys if hot_loads.rows > max_keys else 0
    keys_to_salt = hot_loads.df.where(F.col("load") >= min_load)
    salt_count_expr = f"int(least(ceil(load), {max_salts})) AS _salts"
    return replace(
        hot_loads,
        df=keys_to_salt.selectExpr("_hash", salt_count_expr),
        rows=min(hot_loads.rows, max_keys),
    )


def _get_hot_vertices(degrees: DataFrame) -> DataFrame | None:
    """Return the highest-degree ids that fit in a broadcast, or None if that omits a hot vertex."""
    spark = degrees.sparkSession
    capacity = broadcast_rows(spark) // (
        1 if dict(degrees.dtypes)["id"] == "bigint" else WIDE_KEY_ROWS
    )
    if not capacity:
        return None
    # Safe to collect: there are fewer than 2 * sqrt(edge count) distinct degrees.
    degree_counts = sorted(degrees.groupBy("degree").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in degree_counts)
    cutoff_degree = next(
        (
            degree
            for (degree, _), n in zip(degree_counts, cumulative_counts)
            if n > capacity
        ),
        0,
    )
    if cutoff_degree > _rows_per_salt(spark):
        return None
    return degrees.where(F.col("degree") > cutoff_degree).select("id")


def _lookup_hot_endpoints_first(
    edges: DataFrame,
    lookup: SizedTable,
    endpoints: Sequence[str],
    hot_vertices: DataFrame,
    how: str,
) -> DataFrame:
    """Broadcast lookup rows for ``hot_vertices``, and shuffle each edge once per other endpoint."""
    src, dst = endpoints
    hot_lookup = lookup.df.join(
        F.broadcast(hot_vertices), "id", "left_semi"
    ).withColumn("_busy", F.lit(1))
    for endpoint in endpoints:
        edges = edges.join(
            F.broadcast(_prefix_endpoint_columns(hot_lookup, endpoint)),
            endpoint,
            "left",
        )

    def filter_by_hot(*hot_endpoints: str) -> DataFrame:
        # A single predicate on both endpoints cannot be pushed down, so the broadcast is reused.
        mask_expr = f"coalesce({src}__busy, 0) + 2 * coalesce({dst}__busy, 0)"
        expected_mask = (src in hot_endpoints) + 2 * (dst in hot_endpoints)
        return edges.where(f"{mask_expr} = {expected_mask}").drop(
            f"{src}__busy", f"{dst}__busy"
        )

    def join_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        prefixed = _prefix_endpoint_columns(lookup.df, endpoint)
        return df.drop(*prefixed.drop(endpoint).columns).join(
            with_join_hint(prefixed, lookup.rows), endpoint, how
        )

    missing_dst = join_endpoint(filter_by_hot(), src).unionByName(filter_by_hot(src))
    return (
        join_endpoint(missing_dst, dst)
        .unionByName(join_endpoint(filter_by_hot(dst), src))
        .unionByName(filter_by_hot(src, dst))
    )


def _prefix_endpoint_columns(df: DataFrame, endpoint: str) -> DataFrame:
    return df.toDF(
        *(endpoint if name == "id" else f"{endpoint}_{name}" for name in df.columns)
    )


def _salted_join(
    rows: DataFrame,
    lookup: SizedTable,
    keys: list[str],
    how: str,
    salt_counts: SizedTable | None,
) -> DataFrame:
    if not (salt_counts and salt_counts.rows):
        return rows.join(with_join_hint(lookup.df, lookup.rows), keys, how)
    salted, replicated = _salt_hot_keys(rows, lookup.df, keys, salt_counts, "_salt")
    return salted.join(
        with_join_hint(replicated, lookup.rows), [*keys, "_salt"], how
    ).drop("_salt")


def _salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_counts: SizedTable,
    salt_col: str,
) -> list[DataFrame]:
    """Distribute each hot key's rows across its salts, and replicate its lookup rows to every salt.

    Salts hash the row content and partition id, so duplicates spread out and task retries match.
    """
    _check_key_types(rows, lookup_df, keys)

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.withColumn("_hash", F.xxhash64(*keys)).join(
            F.broadcast(salt_counts.df), "_hash", "left"
        )
        return joined.withColumn(salt_col, salt_fn(F.col("_salts"))).drop(
            "_hash", "_salts"
        )

    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.hash(*hashable_cols, F.spark_partition_id())
    return [
        add_salt(rows, lambda n: F.when(n.isNull(), 0).otherwise(F.pmod(row_hash, n))),
        add_salt(
            lookup_df,
            lambda n: F.explode(F.sequence(F.lit(0), F.coalesce(n - 1, F.lit(0)))),
        ),
    ]


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, which hash differently and would salt only one side."""
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )
