"""DuckDB queries that reproduce the results of :mod:`idweave.plans.structure`."""

from idweave.plans.common_sql import (
    DEGREES_CTE,
    arcs_cte,
    components_cte,
    links_cte,
    nodes_cte,
    build_query,
    resolution_ctes,
)


def _bfs_cte(
    origins_query: str, edge_table: str = "arcs", condition: str = "true"
) -> str:
    """Build a CTE of (origin, node, hops) by breadth-first search from each (origin, node) of ``origins_query``."""
    return f"""reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT *, 0 FROM ({origins_query})
    UNION
    SELECT DISTINCT here.origin, step.b, here.hops + 1
    FROM reached here JOIN {edge_table} step ON step.a = here.node
    LEFT JOIN recurring.reached seen ON seen.origin = here.origin AND seen.node = step.b
    WHERE seen.node IS NULL AND {condition})"""


PATHS_TO_REPRESENTATIVES = build_query(
    resolution_ctes(),
    arcs_cte(),
    _bfs_cte("SELECT identity_id, node FROM members WHERE md5(node) = identity_id"),
    """via AS (
    SELECT far.node, nodes.id_type AS via_type, nodes.id_value AS via_value
    FROM reached far JOIN arcs ON a = far.node JOIN reached near ON near.node = b AND near.hops = far.hops - 1
    JOIN nodes ON nodes.node = b
    QUALIFY row_number() OVER (PARTITION BY far.node ORDER BY via_type, via_value) = 1)""",
    """SELECT id_type, id_value, identity_id, hops, via_type, via_value
    FROM members JOIN reached USING (node) LEFT JOIN via USING (node)""",
)

REFUTED_PAIR_DISTANCES = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    links_cte("(FROM link_reviews WHERE NOT same_person)", "refuted"),
    _bfs_cte("SELECT a, node FROM refuted JOIN nodes ON node = a"),
    """SELECT review_id, hops
    FROM (SELECT review_id FROM link_reviews WHERE NOT same_person)
    LEFT JOIN refuted USING (review_id) LEFT JOIN reached ON origin = a AND node = b""",
)

REQUEST_NEIGHBOURHOODS = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    DEGREES_CTE,
    "quiet AS (SELECT a, b FROM arcs JOIN degrees ON node = a WHERE degree < 10)",
    _bfs_cte(
        "SELECT request_id, node FROM id_requests JOIN nodes USING (id_type, id_value) WHERE request_kind = 'lookup'",
        "quiet",
        "here.hops < 3",
    ),
    "SELECT origin AS request_id, id_type, id_value, hops FROM reached JOIN nodes USING (node)",
)

# Brute force: remove each edge in turn and find the nodes that are still reachable from its endpoint a.
BRIDGES_BETWEEN_ACCOUNTS = build_query(
    resolution_ctes(),
    arcs_cte(),
    """wholes AS (
    SELECT component, count(*) AS size, count(*) FILTER (id_type = 'account') AS accounts FROM members GROUP BY ALL)""",
    """pairs AS (
    SELECT [a, b] AS origin, a, b, a_type, a_value, b_type, b_value, size, accounts, 10 * count(*) AS weight
    FROM links JOIN members ON node = a JOIN wholes USING (component) WHERE a <> b AND accounts > 1 GROUP BY ALL)""",
    _bfs_cte(
        "SELECT origin, a FROM pairs", condition="[step.a, step.b] <> here.origin"
    ),
    """sides AS (
    SELECT origin, count(*) AS a_members, count(*) FILTER (starts_with(node, 'account::')) AS a_accounts
    FROM reached GROUP BY origin)""",
    """SELECT a_type, a_value, b_type, b_value, weight, a_members, size - a_members AS b_members
    FROM pairs JOIN sides USING (origin) WHERE a_accounts BETWEEN 1 AND accounts - 1""",
)

DENSE_RINGS = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    DEGREES_CTE,
    """peeling(node, degree, fell) USING KEY (node) AS (
    SELECT node, degree, degree < 3 FROM degrees
    UNION
    SELECT held.node, held.degree - count(*), held.degree - count(*) < 3
    FROM peeling gone JOIN arcs ON a = gone.node JOIN recurring.peeling held ON held.node = b
    WHERE gone.fell AND NOT held.fell GROUP BY held.node, held.degree)""",
    "core AS (SELECT node, degree FROM peeling WHERE NOT fell)",
    "inner_arcs AS (SELECT a, b FROM arcs WHERE a IN (SELECT node FROM core) AND b IN (SELECT node FROM core))",
    components_cte("inner_arcs", "core"),
    """SELECT id_type, id_value,
           md5(first_value(node) OVER (PARTITION BY component ORDER BY id_type, id_value)) AS ring_id,
           degree AS core_degree, count(*) OVER (PARTITION BY component) AS ring_size
    FROM core JOIN components USING (node) JOIN nodes USING (node)""",
)

NEAREST_ACCOUNTS = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    _bfs_cte("SELECT id_value, node FROM nodes WHERE id_type = 'account'"),
    """SELECT id_type, id_value, origin AS account_no, hops FROM nodes LEFT JOIN reached USING (node)
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, origin) = 1""",
)
