"""Small tables, all made up for the tests, with every kind of odd row that the jobs must bear."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
SCHEMAS = {
    "graph_edges": {"uid": LONG, "src": LONG, "dst": LONG, "weight": DOUBLE},
    "graph_vertices": {"id": LONG},
    "adjacency_lines": {"line_id": LONG, "graph_name": TEXT, "line_text": TEXT},
    "claimed_totals": {"graph_name": TEXT, "claimed_total": DOUBLE},
    "edge_changes": {
        "change_id": LONG,
        "changed_at": TIME,
        "logged_at": TIME,
        "op": TEXT,
        "src": LONG,
        "dst": LONG,
        "weight": DOUBLE,
    },
    "vertex_groups": {"id": LONG, "group_id": LONG},
    "retired_edges": {"uid": LONG},
    "pinned_edges": {"uid": LONG},
    "edge_plans": {"plan_name": TEXT, "uid": LONG},
    "vertex_pairs": {"pair_id": LONG, "src": LONG, "dst": LONG},
    "vertex_labels": {"id": LONG, "vertex_class": TEXT, "fold": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "lineitem": {
        "l_orderkey": LONG,
        "l_partkey": LONG,
        "l_suppkey": LONG,
        "l_extendedprice": DOUBLE,
    },
    "orders": {"o_orderkey": LONG, "o_custkey": LONG},
    "customer": {"c_custkey": LONG, "c_nationkey": pa.int32()},
    "supplier": {"s_suppkey": LONG, "s_nationkey": pa.int32()},
    "nation": {"n_nationkey": pa.int32(), "n_regionkey": pa.int32()},
}

LEAST, GREATEST = -(2**63), 2**63 - 1
EDGE_CASE_IDS = [LEAST, -1, 0, 2**53, 2**53 + 1, GREATEST]
WEIGHTS = [0.05, 0.1, 0.1, 0.15, 0.2, 0.25, 0.25, 0.3, 0.4, 0.5, 0.7, 1.0, 30.0]
EDGE_CASE_WEIGHTS = [0.0, -0.0, -0.5, inf, nan, None]

VALID_LINES = [
    "5:9 (0.25), 2 (0.7)",
    "5: 9 (0.25), 2 (0.7),",
    " \t+007 :\t-3( .5 ) ,2(1.)\t, ",
    "2:9 (2.5E-3), 2 (2e3), 11 (NaN), 12 (-NaN), 13 (-1.e+1)",
    "14:15 (+Infinity), 16 (1e999)",
    f"{GREATEST}:{LEAST} (1), 000{GREATEST} (-0), -0 (0)",
    "8",
    "8:",
    "-000: \t",
]
BLANK_LINES = ["", " \t "]
# Synthetic, deliberately malformed input.
MALFORMED_LINES = [
    "5:,",
    "5:9 (0.25),,",
    "5:9 (0.25),, 2 (1)",
    "5:9 (0.25) 2 (1)",
    "5:9 (0.25)6:2 (1)",
    "5::",
    "5:9",
    "5:9 ()",
    "5:9 (0,25)",
    "5:9 (.)",
    "5:9 (1e)",
    "5:9 (1d)",
    "5:9 (nan)",
    "5:9 (0x1p3)",
    "5:9 (1 0)",
    "5:9 (0.2",
    "5 5",
    "- 5",
    "+",
    ":",
    "5.0:",
    "5:\n",
    "5:9 (1)\r",
    "# comment",
    f"{GREATEST + 1}:",
    f"5:{LEAST - 1} (1)",
    f"5:9 (1), {10 * GREATEST} (1)",
    "٥:9 (1)",
    "5: 9 (1)",
    "﻿5:9 (1)",
]


def write_tables(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, leaving tables missing from ``rows`` empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    edges = _generate_edges(rng)
    ids = sorted({endpoint for edge in edges for endpoint in edge[1:3]} - {None}) + [
        None,
        9001,
        9002,
    ]
    uids = [edge[0] for edge in edges] + [None, 123456]
    lines = _generate_adjacency_lines(rng)
    return {
        "graph_edges": edges,
        "graph_vertices": [
            (id_,) for id_ in [*rng.choices(ids[:-1], k=120), None, 9001, 9001]
        ],
        "adjacency_lines": lines,
        "claimed_totals": [
            ("forms", inf),
            ("FORMS", 1.0),
            ("pair", 0.50004),
            ("pair", 7.0),
            ("pair", nan),
            ("a/b c+%41", 1.0),
            ("broken", 0.0),
            ("", nan),
            ("absent", None),
            (None, 2.0),
        ],
        "edge_changes": _generate_changes(rng, edges, ids),
        "vertex_groups": [
            (rng.choice(ids), rng.choice([None, LEAST, 0, 3, 3, 3, *range(9)]))
            for _ in range(260)
        ],
        "retired_edges": [(uid,) for uid in [*rng.choices(uids, k=130), None]],
        "pinned_edges": [(uid,) for uid in [*rng.choices(uids, k=90), None]],
        "edge_plans": [
            *(
                (rng.choice(["a", "a", "A", "a ", None]), rng.choice(uids))
                for _ in range(300)
            ),
            ("only null", None),
        ],
        "vertex_pairs": [
            (pair_id, *pair)
            for pair_id, pair in enumerate(
                [tuple(rng.choices(ids, k=2)) for _ in range(200)] * 2
                + [(id_, id_) for id_ in ids]
            )
        ],
        "vertex_labels": [
            (
                rng.choice(ids),
                rng.choice(["a", "a", "B", "é", "\U0001f333", "～", None]),
                rng.choice(["train", "train", "test", "test", "Train", None]),
            )
            for _ in range(90)
        ],
        "embeddings": _generate_embeddings(rng),
        "lineitem": [
            (
                rng.randrange(45),
                rng.choice([None, LEAST, *range(15)]),
                rng.choice([None, GREATEST, *range(12)]),
                _generate_weight(rng),
            )
            for _ in range(150)
        ],
        "orders": [(key, rng.choice([None, *range(12)])) for key in range(40)],
        "customer": [(key, rng.choice([None, *range(9)])) for key in range(11)],
        "supplier": [(key, rng.choice([None, *range(9)])) for key in range(11)],
        "nation": [(key, key % 3) for key in range(8)],
    }


def _generate_weight(rng: random.Random) -> float | None:
    return rng.choice(EDGE_CASE_WEIGHTS if rng.random() < 0.1 else WEIGHTS)


def _generate_edges(rng: random.Random) -> list[tuple]:
    """Generate edge rows covering a range of graph structures.

    Includes a random core with a hub, a path with increasing weights, an equal-weight cycle,
    low-weight triangles, small disconnected components and invalid rows.
    """
    core = EDGE_CASE_IDS + rng.sample(range(1, 100), 54)
    path = [core[7], *rng.sample(range(100, 200), 35)]
    edges = [(*rng.choices(core, k=2), _generate_weight(rng)) for _ in range(75)]
    edges += [(core[9], rng.choice(core), _generate_weight(rng)) for _ in range(50)]
    edges += [(path[i], path[i + 1], 0.01 * i) for i in range(35)]
    edges += [(path[20], path[28], 2.0), (path[25], path[33], 1.5)]
    edges += [(200 + i, 200 + (i + 1) % 9, 0.25) for i in range(9)]
    for base_id in range(400, 460, 3):
        triangle_weight = rng.uniform(0.01, 0.6)
        edges += [
            (base_id + i, base_id + (i + 1) % 3, triangle_weight) for i in range(3)
        ]
        edges += [(base_id, rng.randrange(base_id - 6, base_id), rng.uniform(0.3, 0.9))]
    edges += [(300, 301, inf), (302, 303, -3.0), (303, 304, 1e-300), (305, 306, nan)]
    edges += [(307, None, 0.5), (None, 308, None), (None, None, 1.0), (309, 309, 0.1)]
    rows = []
    for src, dst, weight in edges:
        reverse_edges = [(dst, src, rng.choice([weight] * 9 + [_generate_weight(rng)]))]
        rows += [(src, dst, weight)] * rng.choice(
            [1, 1, 1, 2]
        ) + reverse_edges * rng.choice([0, 1, 1, 3])
    rows += [(core[0], core[1], 0.3), (core[1], core[0], 0.3)] * 6
    uids = [LEAST, GREATEST, *rng.sample(range(-1000, 10_000), len(rows) - 2)]
    return rng.sample([(uid, *row) for uid, row in zip(uids, rows)], len(rows))


def _generate_adjacency_lines(rng: random.Random) -> list[tuple]:
    rows = [("forms", text) for text in VALID_LINES * 2 + BLANK_LINES + MALFORMED_LINES]
    rows += [("broken", text) for text in reversed(MALFORMED_LINES)]
    rows += [("pair", "0:1 (0.5)"), ("", "5:9 (3)"), ("01", "7:")]
    rows += [("café", "1:2 (0.5)"), ("cafè", "1:2 (0.25)")]
    for vertex in range(30):
        entries = (
            f"{rng.randrange(35)} ({rng.choice(WEIGHTS)})" for _ in range(vertex % 5)
        )
        rows.append(("a/b c+%41", f"{vertex}:{', '.join(entries)}"))
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_changes(rng: random.Random, edges: list[tuple], ids: list) -> list[tuple]:
    vertex_pairs = [edge[1:3] for edge in edges[:60]] + [
        tuple(rng.choices(ids, k=2)) for _ in range(50)
    ]
    rows = []
    for change_id in rng.sample(range(-50, 1000), 300):
        day = rng.choice([0, 6, 6, 7, 21])
        event_time = datetime(2025, 3, 3) + timedelta(
            days=day, minutes=30 * rng.randrange(7)
        )
        delay = timedelta(
            microseconds=rng.choice([0, 3_600_000_000, 3_600_000_001, 9 * 10**11])
        )
        op = rng.choice(["upsert"] * 12 + ["delete"] * 4 + ["UPSERT", "delete ", None])
        changed_at = None if rng.random() < 0.05 else event_time
        endpoints = rng.sample(rng.choice(vertex_pairs), 2)
        rows.append(
            (
                change_id,
                changed_at,
                event_time + delay,
                op,
                *endpoints,
                _generate_weight(rng),
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    centroids = [[rng.gauss(0, 20) for _ in range(6)] for _ in range(5)]
    points = [[x + rng.gauss(0, 1) for x in rng.choice(centroids)] for _ in range(500)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [nan] * 6,
        [inf] * 6,
        [1.0, None, 1.0, 1.0, 1.0, 1.0],
    ]
    return list(enumerate(points + [points[0]] * 300 + invalid_vectors, start=-3))
