"""DuckDB queries that reproduce the results of :mod:`idweave.plans.supplied_graph`."""

from idweave.plans.common_sql import (
    NODE_KEY_EXPR,
    SELECT_PROFILES,
    arcs_cte,
    components_cte,
    profiles_cte,
    build_query,
)

_EDGE_CTES = """edges AS (SELECT src_id AS a, dst_id AS b FROM graph_edges),
edge_ends AS (SELECT a AS node FROM edges UNION SELECT b FROM edges)"""

_GRAPH_CTES = f"""{_EDGE_CTES},
kept AS (
    SELECT vertex_id AS node, id_type, id_value, weight::BIGINT AS weight FROM graph_vertices
    WHERE id_type <> '' AND id_value <> ''
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY weight, id_value, id_type) = 1),
ids AS (SELECT node FROM kept UNION SELECT node FROM edge_ends)"""


def _min_labels_within_hops(hops: int) -> str:
    """Build CTEs for each node's minimum label rank within ``hops`` (inner_place) and ``hops + 1`` (outer_place)."""
    return f"""{_GRAPH_CTES}, {arcs_cte("edges")},
placed AS (SELECT *, dense_rank() OVER (ORDER BY weight, id_value, id_type) AS place FROM kept),
labels AS (
    SELECT DISTINCT place, id_type AS label_type, id_value AS label_value, weight AS label_weight FROM placed),
steps AS (SELECT a, b FROM arcs UNION ALL SELECT node, node FROM ids),
spread(node, place, hops) AS (
    SELECT node, place, 0 FROM placed
    UNION ALL
    SELECT b, min(place), hops + 1 FROM spread JOIN steps ON a = node WHERE hops <= {hops} GROUP BY b, hops),
reach AS (
    SELECT node, min(place) FILTER (hops = {hops}) AS inner_place, min(place) AS outer_place
    FROM ids LEFT JOIN spread USING (node) GROUP BY node)"""


GRAPH_PROFILES = build_query(
    _GRAPH_CTES,
    components_cte("edges", "ids"),
    f"""members AS (
    SELECT *, md5(first_value({NODE_KEY_EXPR}) OVER (PARTITION BY component ORDER BY weight, id_value, id_type)) AS identity_id
    FROM kept JOIN components USING (node))""",
    profiles_cte(),
    SELECT_PROFILES,
)

COMPLETED_VERTICES = build_query(
    _GRAPH_CTES,
    """SELECT node AS vertex_id, id_type, id_value, weight, id_type IS NULL AS is_default
    FROM ids LEFT JOIN kept USING (node)""",
)

EDGE_TRIPLETS = build_query(
    _GRAPH_CTES,
    """SELECT src_id, dst_id, s.id_type AS src_type, s.id_value AS src_value, s.weight AS src_weight,
           d.id_type AS dst_type, d.id_value AS dst_value, d.weight AS dst_weight
    FROM graph_edges LEFT JOIN kept s ON s.node = src_id LEFT JOIN kept d ON d.node = dst_id""",
)

LABELS_AFTER_ONE_HOP = build_query(
    _min_labels_within_hops(0),
    """SELECT node AS vertex_id, label_type, label_value, label_weight,
           inner_place IS DISTINCT FROM outer_place AS changed
    FROM reach LEFT JOIN labels ON place = outer_place""",
)

LABELS_WITHIN_HOP_LIMIT = build_query(
    _min_labels_within_hops(100),
    """SELECT node AS vertex_id, label_type, label_value, label_weight,
           inner_place IS NOT DISTINCT FROM outer_place AS settled
    FROM reach LEFT JOIN labels ON place = inner_place""",
)

COMPONENTS = build_query(
    _EDGE_CTES,
    components_cte("edges", "edge_ends"),
    """SELECT node AS vertex_id, component AS component_id, count(*) OVER (PARTITION BY component) AS component_size
    FROM components""",
)

SPLIT_STARS = build_query(
    """pairs AS (
    SELECT DISTINCT greatest(src_id, dst_id) AS child_id, least(src_id, dst_id) AS root_id,
           (child_id & 1023)::INTEGER AS salt
    FROM graph_edges WHERE src_id <> dst_id)""",
    """SELECT *, coalesce(nullif(min(child_id) OVER (PARTITION BY root_id, salt), child_id), root_id) AS parent_id
    FROM pairs""",
)

ADJACENCY_LISTS = build_query(
    _EDGE_CTES,
    arcs_cte("edges"),
    """SELECT node AS vertex_id, coalesce(list(b ORDER BY b) FILTER (b IS NOT NULL), []) AS neighbours,
           count(b) AS degree
    FROM edge_ends LEFT JOIN arcs ON a = node GROUP BY node""",
)

PACKED_TYPES = """
SELECT vertex_id, id_value, coalesce(2 * type_code, 0) AS packed, listed.id_type AS decoded_type
FROM graph_vertices vertex
LEFT JOIN id_types listed ON listed.id_type = vertex.id_type AND type_code BETWEEN 1 AND 1023"""

VERTEX_DIGESTS = f"""
SELECT vertex_id,
       md5(unhex(array_to_string([printf('%02x', (vertex_id >> 8 * n) & 255) FOR n IN range(8)], ''))) AS id_digest,
       md5({NODE_KEY_EXPR}) AS key_digest
FROM graph_vertices"""

COLLIDING_IDS = """
SELECT vertex_id, id_type, id_value, sum(weight)::BIGINT AS weight,
       count(*) OVER (PARTITION BY vertex_id) AS identifiers
FROM graph_vertices WHERE id_type <> '' AND id_value <> ''
GROUP BY vertex_id, id_type, id_value QUALIFY identifiers > 1"""
