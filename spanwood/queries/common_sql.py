"""Common table expressions (CTEs) shared by the reference SQL queries."""

VALID_EDGES_CTE = """usable AS (
    SELECT *, least(src, dst) AS lo, greatest(src, dst) AS hi
    FROM graph_edges WHERE src <> dst AND NOT isnan(weight)
)"""

LINKS_CTE = f"""{VALID_EDGES_CTE},
links AS (SELECT lo, hi, min(weight) AS weight FROM usable GROUP BY lo, hi)"""

EDGE_ORDER = "weight, lo, hi, uid"
LINK_ORDER = "weight, lo, hi"

VERTICES_CTE = """vertices AS (
    SELECT id FROM (
        SELECT id FROM graph_vertices
        UNION SELECT src FROM graph_edges
        UNION SELECT dst FROM graph_edges
    ) WHERE id IS NOT NULL
)"""


def build_components_cte(
    edge_table: str, vertex_table: str, name: str = "components"
) -> str:
    """Build a recursive CTE ``name(id, component)`` propagating minimum IDs along ``(lo, hi)``."""
    return f"""{name}(id, component) USING KEY (id) AS (
    SELECT id, id FROM {vertex_table}
    UNION ALL
    SELECT arcs.head, min(fresh.component)
    FROM {name} fresh
    JOIN (SELECT lo AS tail, hi AS head FROM {edge_table} UNION SELECT hi, lo FROM {edge_table}) arcs
      ON arcs.tail = fresh.id
    JOIN recurring.{name} known ON known.id = arcs.head
    WHERE fresh.component < known.component
    GROUP BY arcs.head
)"""


def build_forest_ctes(
    edge_table: str,
    order_by: str,
    name: str = "forest",
    ends: tuple[str, str] = ("lo", "hi"),
) -> str:
    """Build CTEs that define ``name`` as the spanning forest of ``edge_table`` under ``order_by``.

    In each step, a tree merges along its first-ranked outgoing edge if the target tree has a lower
    hash and its own target has a higher one, so the target stays fixed. The hash is reseeded every
    step. The merging tree's representative vertex records the selected edge.
    """
    return f"""{name}_rows AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS nth FROM {edge_table}),
{name}_arcs AS (
    SELECT {ends[0]} AS tail, {ends[1]} AS head, nth FROM {name}_rows
    UNION ALL SELECT {ends[1]}, {ends[0]}, nth FROM {name}_rows
),
{name}_trees(id, tree, noted, step) USING KEY (id) AS (
    SELECT DISTINCT tail, tail, NULL::BIGINT, 0 FROM {name}_arcs
    UNION ALL (
        WITH exits AS (
            SELECT a.tree, arg_min(b.tree, nth) AS target, min(nth) AS nth,
                   (SELECT max(step) + 1 FROM {name}_trees) AS step
            FROM {name}_arcs
            JOIN recurring.{name}_trees a ON a.id = tail
            JOIN recurring.{name}_trees b ON b.id = head
            WHERE a.tree <> b.tree GROUP BY a.tree
        )
        SELECT member.id, own.target, coalesce(member.noted, own.nth), own.step
        FROM exits own JOIN exits other ON other.tree = own.target
        JOIN recurring.{name}_trees member ON member.tree = own.tree
        WHERE hash(own.tree, own.step) > hash(own.target, own.step)
          AND hash(other.tree, own.step) < hash(other.target, own.step)
    )
),
{name} AS (SELECT * EXCLUDE (nth) FROM {name}_rows SEMI JOIN {name}_trees ON nth = noted)"""
