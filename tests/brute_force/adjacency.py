from __future__ import annotations

import re
from collections import Counter

from tests.brute_force.basics import (
    forest,
    group_by_key,
    is_number,
    valid_edges_from_rows,
)
from tests.support import rows_of


def _id(token: str) -> int:
    token = token.strip(" \t")
    if not re.fullmatch("[+-]?[0-9]+", token) or not -(2**63) <= int(token) < 2**63:
        raise ValueError(token)
    return int(token)


def _parse_entry(token: str) -> tuple[int, float]:
    vertex, rest = token.rstrip(" \t").split("(")
    weight = rest.removesuffix(")").strip(" \t")
    if not rest.endswith(")") or not re.fullmatch(
        "[-+0-9.eE]+|[+-]?(Infinity|NaN)", weight
    ):
        raise ValueError(token)
    return _id(vertex), float(weight)


def parse(text: str) -> tuple[int, list[tuple[int, float]]] | None:
    """Parse an adjacency line into ``(vertex, entries)``, or return None if it is malformed."""
    vertex, _, body = text.partition(":")
    tokens = body.split(",")
    if not tokens[-1].strip(" \t"):
        tokens.pop()
    try:
        return _id(vertex), [_parse_entry(token) for token in tokens]
    except ValueError:
        return None


def rejected(lines) -> list[tuple]:
    return [line for line in lines if line[2].strip(" \t") and not parse(line[2])]


def stored_edges(lines):
    for _, name, text in lines:
        if parsed := parse(text):
            src, entries = parsed
            yield from ((name, src, *entry) for entry in entries or [(src, 0.1)])


def ingest_summary(lines):
    for name, graph_lines in group_by_key((line[1], line) for line in lines).items():
        edges = list(stored_edges(graph_lines))
        ids = {id_ for edge in edges for id_ in edge[1:3]}
        yield name, len(graph_lines), len(rejected(graph_lines)), len(edges), len(ids)


def adjacency_vertices(tables):
    n_lines, n_entries = Counter(), Counter()
    for _, name, text in rows_of(tables, "adjacency_lines"):
        if parsed := parse(text):
            src, entries = parsed
            n_lines.update({(name, dst): 0 for dst, _ in entries})
            n_lines[name, src] += 1
            n_entries[name, src] += len(entries)
    return [(*key, n_lines[key], n_entries[key]) for key in n_lines]


def adjacency_forests(tables):
    edges = stored_edges(rows_of(tables, "adjacency_lines"))
    for name, rows in group_by_key((name, (0, *row)) for name, *row in edges).items():
        yield from (
            (name, e.lo, e.hi, e.weight) for e in forest(valid_edges_from_rows(rows))
        )


def claimed_totals_check(tables):
    weights = group_by_key((row[0], row[3]) for row in adjacency_forests(tables))
    claimed_totals = group_by_key(rows_of(tables, "claimed_totals"))
    graphs = {line[1] for line in rows_of(tables, "adjacency_lines")}
    for name in (graphs | set(claimed_totals)) - {None}:
        total = sum(weights[name], 0.0)
        claimed_total = min(filter(is_number, claimed_totals[name]), default=None)
        if name not in graphs:
            yield name, None, claimed_total, "no_graph"
        elif claimed_total is None:
            yield name, total, claimed_total, "unclaimed"
        else:
            is_close = total == claimed_total or abs(total - claimed_total) <= 0.00005
            yield name, total, claimed_total, "match" if is_close else "mismatch"
