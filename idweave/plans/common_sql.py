"""Shared DuckDB SQL fragments for the reference queries that compute the jobs' expected results.

Each rule is implemented as simply as possible, using a different approach from the Spark code.
"""

from __future__ import annotations

VALID_LINK_CONDITION = """left_type <> '' AND left_value <> '' AND right_type <> '' AND right_value <> ''
    AND NOT contains(left_type || right_type, ':')"""
VALID_IDENTIFIER_CONDITION = (
    "id_type <> '' AND id_value <> '' AND NOT contains(id_type, ':')"
)
NODE_KEY_EXPR = "id_type || '::' || id_value"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + final_select


def utc_day(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def links_arrived_before(day: str) -> str:
    """Return a subquery for the ``id_links`` rows that arrived before a UTC day."""
    return f"(SELECT * FROM id_links WHERE {utc_day('arrived_at')} < DATE '{day}')"


def links_cte(source: str = "id_links", name: str = "links") -> str:
    """Build a CTE of the valid rows in ``source``, with endpoint keys ``a`` and ``b`` in canonical order."""
    return f"""{name} AS (
    SELECT *, left_type || '::' || left_value AS left_key, right_type || '::' || right_value AS right_key,
           (left_type, left_value) <= (right_type, right_value) AS in_order,
           if(in_order, left_key, right_key) AS a, if(in_order, right_key, left_key) AS b,
           if(in_order, left_type, right_type) AS a_type, if(in_order, left_value, right_value) AS a_value,
           if(in_order, right_type, left_type) AS b_type, if(in_order, right_value, left_value) AS b_value
    FROM {source} WHERE {VALID_LINK_CONDITION})"""


def nodes_cte(source: str = "links", name: str = "nodes", extra: str = "") -> str:
    """Build a CTE of (node, id_type, id_value, weight) per identifier, with ``extra`` aggregates over its rows."""
    return f"""{name} AS (
    SELECT node, id_type, id_value, 10 * count(*) AS weight, {extra}
    FROM (SELECT a AS node, a_type AS id_type, a_value AS id_value, * FROM {source}
          UNION ALL SELECT b, b_type, b_value, * FROM {source})
    GROUP BY node, id_type, id_value)"""


def arcs_cte(edges: str = "links", name: str = "arcs") -> str:
    """Build a CTE of the distinct edges (a, b) in both directions, excluding self-loops."""
    return f"{name} AS (SELECT a, b FROM {edges} WHERE a <> b UNION SELECT b, a FROM {edges} WHERE a <> b)"


def components_cte(
    edges: str = "links", vertices: str = "nodes", name: str = "components"
) -> str:
    """Build CTEs that compute (node, component) by propagating the minimum node key until convergence."""
    return f"""{arcs_cte(edges, f"{name}_arcs")},
{name}(node, component) USING KEY (node) AS (
    SELECT node, node FROM {vertices}
    UNION
    SELECT arc.b, min(sender.component)
    FROM {name} sender JOIN {name}_arcs arc ON arc.a = sender.node JOIN recurring.{name} held ON held.node = arc.b
    WHERE sender.component < held.component GROUP BY arc.b)"""


def members(
    edges: str = "links",
    vertices: str = "nodes",
    name: str = "members",
    priority: str = "weight",
) -> str:
    """Build CTEs that assign each vertex its component and an identity_id derived from the representative."""
    return f"""{components_cte(edges, vertices, f"{name}_components")},
{name} AS (
    SELECT *, md5(first_value({NODE_KEY_EXPR}) OVER by_standing) AS identity_id
    FROM {vertices} JOIN {name}_components USING (node)
    WINDOW by_standing AS (PARTITION BY component ORDER BY {priority}, id_value, id_type))"""


def resolution_ctes(source: str = "id_links", prefix: str = "") -> str:
    """Build the ``links``, ``nodes`` and ``members`` CTEs for default resolution, adding ``prefix`` to each name."""
    edges = f"{prefix}links"
    vertices = f"{prefix}nodes"
    return ",\n".join(
        [
            links_cte(source, edges),
            nodes_cte(edges, vertices),
            members(edges, vertices, f"{prefix}members"),
        ]
    )


def profiles_cte(source: str = "members", name: str = "profiles") -> str:
    """Build a CTE with one (identity_id, id_map) row per identity."""
    return f"""{name} AS (
    SELECT identity_id, map(list(id_type ORDER BY id_type), list(id_values ORDER BY id_type)) AS id_map
    FROM (SELECT identity_id, id_type, list(DISTINCT id_value ORDER BY id_value) AS id_values FROM {source} GROUP BY ALL)
    GROUP BY identity_id)"""


def threshold_pairs_cte(threshold: int, name: str = "strong") -> str:
    """Build a CTE of the pairs (a, b) with a total weight of at least ``threshold``, excluding self-loops."""
    return f"{name} AS (SELECT a, b FROM links WHERE a <> b GROUP BY a, b HAVING 10 * count(*) >= {threshold})"


SELECT_MEMBERS = "SELECT id_type, id_value, identity_id FROM members"
SELECT_PROFILES = (
    "SELECT identity_id, id_map, '20240701' AS generate_date FROM profiles"
)
DEGREES_CTE = "degrees AS (SELECT node, count(b) AS degree FROM nodes LEFT JOIN arcs ON a = node GROUP BY node)"

UNBLOCKED_MEMBERS_CTES = f"""{links_cte()}, {nodes_cte()},
unblocked AS (SELECT * FROM nodes ANTI JOIN blocked_ids USING (id_type, id_value)),
open_links AS (
    SELECT a, b FROM links WHERE a IN (SELECT node FROM unblocked) AND b IN (SELECT node FROM unblocked)),
{members("open_links", "unblocked")}"""

EVENTS_CTES = f"""{resolution_ctes()},
events AS (
    SELECT event.*, {NODE_KEY_EXPR} AS node, coalesce(identity_id, md5({NODE_KEY_EXPR})) AS identity_id,
           {utc_day("occurred_at")} AS activity_day
    FROM (SELECT DISTINCT * FROM id_activity WHERE {VALID_IDENTIFIER_CONDITION}) event
    LEFT JOIN members USING (id_type, id_value))"""

PARSED_LINES_CTE = r"""parsed AS (
    SELECT f[1] AS left_type, f[2] AS left_value, f[3] AS right_type, f[4] AS right_value, f[5] AS link_label,
           f[6] AS extra_json, f[7] AS link_date, f[8] AS link_group, f[9] AS source_name
    FROM (SELECT [nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')
                  FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)] AS f
          FROM link_lines WHERE NOT regexp_full_match(line_text, '[[:space:]]*')))"""

_MONTHS = {f"month_{month}_": f"2024-{month:02d}-01" for month in range(2, 8)}
_MONTHLY_SELECTS = (
    f"SELECT *, DATE '{day}' AS day FROM {prefix}members"
    for prefix, day in _MONTHS.items()
)

MONTHLY_SNAPSHOTS_CTES = f"""{", ".join(resolution_ctes(links_arrived_before(day), prefix) for prefix, day in _MONTHS.items())},
snapshots AS ({" UNION ALL ".join(_MONTHLY_SELECTS)})"""
