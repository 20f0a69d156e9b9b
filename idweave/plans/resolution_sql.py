"""DuckDB reference queries for :mod:`idweave.plans.resolution`."""

from idweave.plans.common_sql import (
    PARSED_LINES_CTE,
    SELECT_MEMBERS,
    SELECT_PROFILES,
    links_cte,
    members,
    nodes_cte,
    threshold_pairs_cte,
    profiles_cte,
    build_query,
    resolution_ctes,
)

LINK_FILE_PROFILES = build_query(
    PARSED_LINES_CTE, resolution_ctes("parsed"), profiles_cte(), SELECT_PROFILES
)

LINK_TABLE_PROFILES = build_query(resolution_ctes(), profiles_cte(), SELECT_PROFILES)

ACCOUNT_RECORD_PROFILES = build_query(
    """elements AS (
    SELECT account_no, 'phone' AS right_type, unnest(phones) AS right_value FROM account_records
    UNION ALL SELECT account_no, 'email', unnest(emails) FROM account_records
    UNION ALL SELECT account_no, 'device', unnest(devices).device_id FROM account_records)""",
    resolution_ctes(
        "(SELECT 'account' AS left_type, account_no AS left_value, right_type, right_value FROM elements)"
    ),
    profiles_cte(),
    SELECT_PROFILES,
)

PLAIN_MEMBERS = build_query(resolution_ctes(), SELECT_MEMBERS)

MEMBERS_WITH_REPRESENTATIVES = build_query(
    resolution_ctes(),
    "SELECT id_type, id_value, weight, identity_id, md5(node) = identity_id AS is_representative FROM members",
)

MEMBERS_OVER_STRONG_PAIRS = build_query(
    links_cte(), nodes_cte(), threshold_pairs_cte(20), members("strong"), SELECT_MEMBERS
)

WEIGHTED_MEMBERS = build_query(
    links_cte("weighted_links"),
    """nodes AS (
    SELECT node, id_type, id_value, sum(coalesce(weight, 10))::BIGINT AS weight
    FROM (SELECT left_key AS node, left_type AS id_type, left_value AS id_value, left_weight AS weight FROM links
          UNION ALL SELECT right_key, right_type, right_value, right_weight FROM links)
    GROUP BY ALL)""",
    "connecting AS (SELECT a, b FROM links GROUP BY a, b HAVING sum(coalesce(link_weight, 10)) >= 0)",
    members("connecting"),
    "SELECT id_type, id_value, weight, identity_id FROM members",
)

LINK_KINDS = build_query(
    resolution_ctes(),
    "sized AS (SELECT node, identity_id, count(*) OVER (PARTITION BY identity_id) AS size FROM members)",
    """SELECT left_type, right_type, count(*) AS link_rows, count(DISTINCT identity_id) AS identities,
           max(size) AS largest_identity
    FROM links JOIN sized ON node = a GROUP BY ALL""",
)
