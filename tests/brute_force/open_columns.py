"""Checks for exact results with one implementation-defined column: ids, messages or formatting."""

from __future__ import annotations

from tests.brute_force import adjacency
from tests.brute_force.basics import (
    group_by_key,
    lightest_per_link,
    read_valid_edges,
    vertices,
)
from tests.support import assert_rows_equal, rows_of


def adjacency_rejects(rows, tables):
    assert_rows_equal(
        (row[:3] for row in rows),
        adjacency.rejected(rows_of(tables, "adjacency_lines")),
    )
    assert all(row[3] for row in rows)


def export_adjacency_files(rows, tables, per_line=1000):
    outgoing = group_by_key(
        (e.src, (e.dst, e.weight)) for e in read_valid_edges(tables)
    )
    expected = []
    for id_ in vertices(tables):
        entries = sorted(outgoing[id_])
        for line_no, start in enumerate(range(0, len(entries) or 1, per_line), start=1):
            line = entries[start : start + per_line]
            expected.append(
                (id_, line_no, len(line), line[0][0] if line else None, (id_, line))
            )
    assert sorted((*row[:4], adjacency.parse(row[4])) for row in rows) == sorted(
        expected
    )


def symmetrize_graph(rows, tables):
    links = lightest_per_link(read_valid_edges(tables))
    expected = [
        (*endpoints, e.weight)
        for e in links
        for endpoints in ((e.lo, e.hi), (e.hi, e.lo))
    ]
    assert_rows_equal((row[:3] for row in rows), expected)
    assert len({row[3] for row in rows} - {None}) == len(rows)
