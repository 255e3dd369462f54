from __future__ import annotations

from tests.brute_force.basics import (
    Edge,
    first_column_values,
    sum_finite_weights,
    forest,
    group_by_key,
    is_number,
    lightest_per_link,
    build_adjacency_list,
    rounds,
    to_edge_rows,
    read_valid_edges,
    valid_edges_from_rows,
    vertices,
)
from tests.support import rows_of


def spanning_forest(tables):
    return [(e.uid, e.src, e.dst, e.weight) for e in forest(read_valid_edges(tables))]


def spanning_forest_restart(tables):
    return to_edge_rows(forest(read_valid_edges(tables)))


def forest_weight_report(tables):
    rows = rows_of(tables, "graph_edges")
    forest_edges = forest(read_valid_edges(tables))
    n_rejected = sum(None in row[1:3] or not is_number(row[3]) for row in rows)
    total = sum((e.weight for e in forest_edges), 0.0)
    return [
        (
            len(rows),
            len(rows_of(tables, "graph_vertices")),
            n_rejected,
            len(forest_edges),
            total,
        )
    ]


def forest_round_metrics(tables):
    edges = read_valid_edges(tables)
    for round_no, (selected, roots) in enumerate(
        rounds(edges, vertices(tables)), start=1
    ):
        remaining_links = {
            frozenset((roots[e.lo], roots[e.hi]))
            for e in edges
            if roots[e.lo] != roots[e.hi]
        }
        yield round_no, len(selected), len(set(roots.values())), len(remaining_links)


def maximum_spanning_forest(tables):
    return to_edge_rows(
        forest(read_valid_edges(tables), key=lambda e: (-e.weight, e.lo, e.hi, e.uid))
    )


def forest_with_pinned_edges(tables):
    edges = read_valid_edges(tables)
    pinned = first_column_values(tables, "pinned_edges")
    forest_edges = forest(edges, key=lambda e: (e.uid not in pinned, e))
    result_edges = set(forest_edges) | {e for e in edges if e.uid in pinned}
    return [(*row, row[0] in pinned) for row in to_edge_rows(result_edges)]


def backup_forests(tables):
    unused = set(lightest_per_link(read_valid_edges(tables)))
    for layer in (1, 2, 3):
        forest_edges = forest(unused)
        unused -= set(forest_edges)
        yield from ((e.lo, e.hi, e.weight, layer) for e in forest_edges)


def mutual_reachability_forest(tables, count=3):
    links = lightest_per_link(read_valid_edges(tables))
    core_distance = {
        id_: neighbours[:count][-1][1].weight
        for id_, neighbours in build_adjacency_list(links).items()
    }
    reachability = {
        e: max(e.weight, core_distance[e.lo], core_distance[e.hi]) for e in links
    }
    forest_edges = forest(links, key=lambda e: (reachability[e], e.lo, e.hi))
    return [(e.lo, e.hi, e.weight, reachability[e]) for e in forest_edges]


def forest_repair(tables):
    edges = read_valid_edges(tables)
    retired = first_column_values(tables, "retired_edges")
    before = set(forest(edges))
    after = set(forest(e for e in edges if e.uid not in retired))
    yield from ((*row, "removed") for row in to_edge_rows(before - after))
    yield from ((*row, "added") for row in to_edge_rows(after - before))


def plan_audit(tables):
    edges = read_valid_edges(tables)
    optimal_weights = [e.weight for e in forest(edges)]
    for name, listed_uids in group_by_key(rows_of(tables, "edge_plans")).items():
        uids = set(listed_uids) - {None}
        plan = [e for e in edges if e.uid in uids]
        n_forest_edges = len(forest(plan))
        violation_counts = (
            len(uids) - len(plan),
            len(plan) - n_forest_edges,
            len(optimal_weights) - n_forest_edges,
        )
        is_minimum = (
            not any(violation_counts) and [e.weight for e in plan] == optimal_weights
        )
        if name is not None:
            yield name, len(plan), *violation_counts, sum_finite_weights(
                plan
            ), is_minimum


def _groups(tables) -> dict:
    groups_by_id = group_by_key(
        row for row in rows_of(tables, "vertex_groups") if None not in row
    )
    return {id_: min(groups) for id_, groups in groups_by_id.items()}


def group_backbone_forest(tables):
    groups = _groups(tables)
    contracted_edges = [
        e._replace(
            lo=min(groups[e.lo], groups[e.hi]), hi=max(groups[e.lo], groups[e.hi])
        )
        for e in read_valid_edges(tables)
        if e.lo in groups and e.hi in groups
    ]
    return [
        (e.uid, e.lo, e.hi, e.src, e.dst, e.weight) for e in forest(contracted_edges)
    ]


def forest_within_groups(tables):
    groups = _groups(tables)
    edges_by_group = group_by_key(
        (groups[e.lo], e)
        for e in read_valid_edges(tables)
        if groups.get(e.lo, "none") == groups.get(e.hi)
    )
    return [
        (group, *row)
        for group, edges in edges_by_group.items()
        for row in to_edge_rows(forest(edges))
    ]


def supplier_part_forest(tables):
    edges = [
        Edge(price, ("supplier", supplier), ("part", part))
        for _, part, supplier, price in rows_of(tables, "lineitem")
        if None not in (part, supplier) and is_number(price)
    ]
    return [(e.lo[1], e.hi[1], e.weight) for e in forest(edges)]


def nation_trade_forest(tables):
    table_names = "orders", "customer", "supplier", "nation"
    orders, customers, suppliers, regions = (
        dict(rows_of(tables, name)) for name in table_names
    )
    trades = []
    for order, _, supplier, price in rows_of(tables, "lineitem"):
        nations = customers.get(orders.get(order)), suppliers.get(supplier)
        if all(nation in regions for nation in nations) and is_number(price):
            trades.append(Edge(price, *sorted(nations)))
    regional_trades = [e for e in trades if regions[e.lo] == regions[e.hi]]
    for scope, edges in (("all", trades), ("region", regional_trades)):
        yield from ((scope, e.lo, e.hi, e.weight) for e in forest(edges))


def attributed_forest_graph(tables):
    label_rows = rows_of(tables, "vertex_labels")
    adjacency = build_adjacency_list(forest(read_valid_edges(tables)))
    endpoints = {
        endpoint for row in rows_of(tables, "graph_edges") for endpoint in row[1:3]
    }
    unlabelled_rows = [
        (id_, None, None)
        for id_ in endpoints - {None} - first_column_values(tables, "vertex_labels")
    ]
    return [
        (*row, len(adjacency.get(row[0], ()))) for row in label_rows + unlabelled_rows
    ]


def halve_stored_graph(tables):
    rows = rows_of(tables, "graph_edges")
    forward_rows = [row for row in rows if None not in row[1:3] and row[1] < row[2]]
    before, after = (
        {e[1:3]: e.weight for e in lightest_per_link(valid_edges_from_rows(edge_rows))}
        for edge_rows in (rows, forward_rows)
    )
    row_counts = (
        len(rows_of(tables, "graph_vertices")),
        len(forward_rows),
        len(rows) - len(forward_rows),
    )
    n_heavier = sum(weight > before[link] for link, weight in after.items())
    return [(*row_counts, len(after), len(before) - len(after), n_heavier)]
