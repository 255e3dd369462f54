"""Operators over a change feed of links, with the schema ``CHANGE_SCHEMA``.

A *link state* is ``(lo, hi, weight, changed_at, change_id)``. A deleted link is kept as a tombstone
with a null weight, so that an older, late-arriving upsert cannot restore it. A link that has never
changed has a null ``changed_at`` and ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.edges import finite_sum, canonical_endpoints
from spanwood.operators.contraction import merge_fragments, picked_ranks
from spanwood.operators.edges import links, get_valid_edges
from spanwood.operators.forest import LINK_ORDER, spanning_forest
from spanwood.operators.paths import with_bottleneck
from spanwood.plans.joins import lookup_endpoints, with_join_hint
from spanwood.plans.ordering import flag_ranks, with_row_number
from spanwood.plans.overlap import run_concurrently
from spanwood.plans.scratch import SizedTable, materialize

CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, logged_at timestamp_ntz, op string, "
    "src bigint, dst bigint, weight double"
)
STATE_SCHEMA = (
    "lo bigint, hi bigint, weight double, changed_at timestamp_ntz, change_id bigint"
)


def _rejection_reason() -> Column:
    return F.expr("""CASE WHEN changed_at IS NULL THEN 'null_time'
                WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
                WHEN src = dst THEN 'self_loop'
                WHEN op = 'delete' THEN NULL
                WHEN NOT op <=> 'upsert' THEN 'unknown_op'
                WHEN weight IS NULL THEN 'null_weight'
                WHEN isnan(weight) THEN 'nan_weight' END""")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection ``reason``."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def upserted_links(changes: DataFrame) -> DataFrame:
    """Return the upserts of valid links with ``lo`` and ``hi`` added, regardless of timestamp."""
    return get_valid_edges(changes.filter("op = 'upsert'"))


def initial_states(edges: DataFrame) -> DataFrame:
    """Return the state of each link in ``edges`` before any change is applied."""
    return links(edges).selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS changed_at", "bigint(NULL) AS change_id"
    )


def latest_states(changes: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the state set by the latest valid change, grouped by link and any ``group_cols``."""
    state = "struct(changed_at, change_id, if(op = 'upsert', weight, NULL) AS weight)"
    valid = changes.filter(_rejection_reason().isNull())
    latest = valid.groupBy(*canonical_endpoints(), *group_cols).agg(
        F.expr(f"max({state}) AS last")
    )
    return latest.select(
        *latest.columns[:-1], "last.weight", "last.changed_at", "last.change_id"
    )


def newer_states(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest states from ``changes`` that are newer than ``states``; empty on replay."""
    version = "struct(changed_at, change_id)"
    applied = states.filter("change_id IS NOT NULL").selectExpr(
        "lo", "hi", f"{version} AS decided"
    )
    latest = latest_states(changes).join(applied, ["lo", "hi"], "left")
    return latest.filter(f"decided IS NULL OR {version} > decided").drop("decided")


def active_links(states: DataFrame) -> DataFrame:
    """Return the links that are not deleted."""
    return states.filter("weight IS NOT NULL").drop("changed_at")


def with_first_connected_time(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``connected_at``, the time upserted links first connected each ``src`` and ``dst``.

    This is the pair's bottleneck (minimax path) value, using timestamps as weights.
    """
    upserts = upserted_links(changes).filter("changed_at IS NOT NULL")
    first_seen = upserts.groupBy("lo", "hi").agg(F.min("changed_at").alias("since"))
    forest = spanning_forest(first_seen, ("since", "lo", "hi"))
    return with_bottleneck(pairs, forest, connected_at="since")


def weekly_forests(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the link count, forest size and finite forest weight at the end of each changed week.

    Links guaranteed to be in every week's forest are counted once and contracted. Any other static
    link can be in a weekly forest only if it is in the spanning forest of the static links. So only
    that forest and the changing links are replicated per week, and all weeks are solved in one run.
    """
    week_start = F.expr(
        "date_sub(date(changed_at), weekday(date(changed_at))) AS week_start"
    )
    states = materialize(latest_states(changes, week_start)).df
    changed_keys = (
        states.select("lo", "hi").distinct().withColumn("touched", F.lit(True))
    )
    weeks, initial = run_concurrently(
        edges.sparkSession,
        lambda: with_row_number(
            states.select("week_start").distinct(), ["week_start"], "week"
        ),
        lambda: materialize(links(edges).join(changed_keys, ["lo", "hi"], "left")).df,
    )
    versions = states.join(with_join_hint(weeks.df, weeks.rows), "week_start").select(
        *LINK_ORDER, "week"
    )
    versions = versions.union(initial.filter("touched").selectExpr(*LINK_ORDER, "-1"))
    changing = materialize(
        _validity_intervals(versions, weeks.rows).filter("since < until")
    )
    static = initial.filter("touched IS NULL").selectExpr(
        *LINK_ORDER, "0L", f"{weeks.rows}L"
    )
    intervals = with_row_number(
        changing.df.union(static), (*LINK_ORDER, "since"), "rank"
    )
    is_stable = f"(since = 0 AND until = {weeks.rows})"
    common_links, contracted = _contract_stable_links(intervals, is_stable)

    stable_forest = spanning_forest(
        contracted.filter(is_stable), LINK_ORDER
    ).edges.drop("rank")
    weekly_links = _explode_weeks(
        contracted.filter(f"NOT {is_stable}").unionByName(stable_forest)
    )
    # Fragment ids are small enough to encode (fragment, week) in a single long.
    endpoints = [f"{endpoint} * {weeks.rows} + week" for endpoint in ("lo", "hi")]
    forests = spanning_forest(weekly_links, (*LINK_ORDER, "week"), endpoints).edges
    aggs = F.expr("count(*) AS n_forest_edges"), finite_sum("weight").alias(
        "total_weight"
    )
    common_totals = common_links.agg(*aggs).first().asDict()
    stats = weeks.df.join(
        _explode_weeks(changing.df).groupBy("week").count(), "week", "left"
    )
    stats = stats.join(forests.groupBy("week").agg(*aggs), "week", "left").fillna(0)
    return stats.select(
        "week_start",
        (F.col("count") + (intervals.rows - changing.rows)).alias("n_links"),
        *((F.col(name) + total).alias(name) for name, total in common_totals.items()),
    )


def _contract_stable_links(
    intervals: SizedTable, is_stable: str
) -> tuple[DataFrame, DataFrame]:
    """Return links common to all weekly forests, and the link intervals between their fragments.

    A link is contracted if it is valid in all weeks (the SQL condition ``is_stable``) and is the
    lightest link that one of its endpoints ever has.
    """
    # A vertex whose lightest link is not stable points to itself, using a unique edge id.
    adjacency = intervals.df.selectExpr(
        "*", "stack(2, lo, hi, 1, hi, lo, 2) AS (id, other, side)"
    )
    candidates = adjacency.selectExpr(
        "id",
        f"if({is_stable}, other, id) AS target",
        f"3 * rank + if({is_stable}, 0, side) AS name",
    )
    aggs = "min(name) AS exit", "min_by(target, name) AS nearest", "count(*) AS degree"
    merges = merge_fragments(candidates.groupBy("id").agg(*map(F.expr, aggs)))
    picked = SizedTable(
        picked_ranks(merges.df).selectExpr("rank DIV 3 AS rank"), merges.rows
    )

    labels, degrees = (
        merges.df.select("id", column) for column in ("fragment", "degree")
    )
    relabelled = lookup_endpoints(
        intervals.df, labels, ("lo", "hi"), merges.rows, degrees=degrees
    )
    endpoints = (
        "least(lo_fragment, hi_fragment) AS lo",
        "greatest(lo_fragment, hi_fragment) AS hi",
    )
    crossing = relabelled.selectExpr(*endpoints, "since", "until", "weight").filter(
        "lo != hi"
    )
    lightest = crossing.groupBy("lo", "hi", "since", "until").agg(
        F.min("weight").alias("weight")
    )
    return (
        flag_ranks(intervals.df, picked, "certain").filter("certain"),
        materialize(lightest).df,
    )


def _validity_intervals(versions: DataFrame, n_weeks: int) -> DataFrame:
    """Return each weight of a link with its validity interval ``[since, until)`` in weeks."""
    # A link has at most one version per week, however often it changes.
    until = F.lead("week", default=n_weeks).over(
        Window.partitionBy("lo", "hi").orderBy("week")
    )
    intervals = versions.select(
        *LINK_ORDER, F.expr("greatest(week, 0) AS since"), until.alias("until")
    )
    return intervals.filter("weight IS NOT NULL")


def _explode_weeks(intervals: DataFrame) -> DataFrame:
    week_expr = "explode(sequence(since, until - 1)) AS week"
    return intervals.filter("since < until").selectExpr(*LINK_ORDER, week_expr)
