"""DuckDB reference queries for :mod:`idweave.plans.ingestion`."""

from idweave.plans.common_sql import PARSED_LINES_CTE, links_cte, nodes_cte, build_query

PARSED_LINKS = build_query(PARSED_LINES_CTE, "SELECT * FROM parsed")

REJECTED_LINKS = """
SELECT left_type, left_value, right_type, right_value, source_name, arrived_at,
       CASE WHEN coalesce(left_type, '') = '' OR coalesce(right_type, '') = '' THEN 'missing_type'
            WHEN coalesce(left_value, '') = '' OR coalesce(right_value, '') = '' THEN 'missing_value'
            WHEN contains(left_type || right_type, ':') THEN 'colon_in_type' END AS reason
FROM id_links WHERE reason IS NOT NULL"""

EDGE_WEIGHTS = build_query(
    links_cte(),
    "SELECT a_type, a_value, b_type, b_value, 10 * count(*) AS weight FROM links GROUP BY ALL",
)

STRONG_EDGES = build_query(
    links_cte("weighted_links"),
    """SELECT a_type, a_value, b_type, b_value, count(*) AS link_rows, sum(coalesce(link_weight, 10))::BIGINT AS weight
    FROM links GROUP BY ALL HAVING weight >= 20""",
)

VERTEX_WEIGHTS = build_query(
    links_cte(), nodes_cte(), "SELECT id_type, id_value, weight FROM nodes"
)

EXTENDED_DICTIONARY = build_query(
    links_cte(),
    nodes_cte(),
    """types AS (
    SELECT id_type, type_code, type_code IS NULL AS is_new, coalesce(identifiers, 0) AS identifiers
    FROM id_types FULL JOIN (SELECT id_type, count(*) AS identifiers FROM nodes GROUP BY ALL) USING (id_type))""",
    """free AS (
    SELECT code, row_number() OVER (ORDER BY code) AS place
    FROM range(1, 1024) AS codes(code) WHERE code NOT IN (SELECT type_code FROM id_types))""",
    "waiting AS (SELECT id_type, row_number() OVER (ORDER BY id_type) AS place FROM types WHERE is_new)",
    """SELECT id_type, coalesce(type_code, code) AS type_code, is_new, identifiers
    FROM types LEFT JOIN waiting USING (id_type) LEFT JOIN free USING (place)""",
)
