"""DuckDB reference queries for :mod:`idweave.plans.policies`."""

from string import ascii_lowercase, ascii_uppercase

from idweave.plans.common_sql import (
    DEGREES_CTE,
    SELECT_MEMBERS,
    UNBLOCKED_MEMBERS_CTES,
    arcs_cte,
    components_cte,
    links_cte,
    members,
    nodes_cte,
    threshold_pairs_cte,
    build_query,
    resolution_ctes,
)

_VERDICTS_CTES = f"""{links_cte("link_reviews", "reviews")},
verdicts AS (
    SELECT a, b, same_person FROM reviews WHERE same_person IS NOT NULL AND a <> b
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY reviewed_at DESC, review_id DESC) = 1)"""


def _normalized_endpoint_sql(side: str) -> str:
    id_type, id_value = (
        f"translate(trim(raw.{side}_{part}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
        for part in ("type", "value")
    )
    digits = f"regexp_replace(raw.{side}_value, '[^0-9]', '', 'g')"
    return f"""{id_type} AS {side}_type, if({id_type} = 'phone', {digits}, {id_value}) AS {side}_value,
        [raw.{side}_type, raw.{side}_value] AS {side}_raw"""


def _build_threshold_query(
    thresholds: tuple[int, ...], select_template: str, *extra_ctes: str
) -> str:
    """Build a UNION ALL of ``select_template`` for each threshold, substituting the threshold for ``{t}``."""
    graph_ctes = [
        f"{threshold_pairs_cte(t, f'pairs_{t}')}, {components_cte(f'pairs_{t}', 'nodes', f'components_{t}')}"
        for t in thresholds
    ]
    return build_query(
        links_cte(),
        nodes_cte(),
        *extra_ctes,
        *graph_ctes,
        " UNION ALL ".join(select_template.format(t=t) for t in thresholds),
    )


MEMBERS_WITHOUT_BLOCKED = build_query(UNBLOCKED_MEMBERS_CTES, SELECT_MEMBERS)

MEMBERS_WITHOUT_HUBS = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    DEGREES_CTE,
    "hubs AS (SELECT node FROM degrees WHERE degree >= 10)",
    "quiet AS (SELECT a, b FROM links WHERE a NOT IN (FROM hubs) AND b NOT IN (FROM hubs))",
    members("quiet"),
    "SELECT id_type, id_value, node IN (FROM hubs) AS is_hub, identity_id FROM members",
)

NORMALIZED_MEMBERS = build_query(
    resolution_ctes(
        f"(SELECT {_normalized_endpoint_sql('left')}, {_normalized_endpoint_sql('right')} FROM id_links raw)"
    ),
    "forms AS (SELECT left_key AS node, left_raw FROM links UNION SELECT right_key, right_raw FROM links)",
    "SELECT id_type, id_value, identity_id, count(*) AS spellings FROM members JOIN forms USING (node) GROUP BY ALL",
)

MEMBERS_OF_PERIOD = build_query(
    """dated AS (
    SELECT * FROM id_links
    WHERE link_date = '00000000' OR link_date IN (
        SELECT strftime(day, '%Y%m%d')
        FROM generate_series(DATE '2024-04-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days(day)))""",
    resolution_ctes("dated"),
    SELECT_MEMBERS,
)

MEMBERS_PER_GROUP = build_query(
    links_cte(),
    """grouped AS (
    SELECT * REPLACE (line || ' ' || a AS a, line || ' ' || b AS b)
    FROM (SELECT *, dense_rank() OVER (ORDER BY link_group) AS line FROM links))""",
    nodes_cte("grouped", extra="min(link_group) AS link_group"),
    members("grouped"),
    "SELECT link_group, id_type, id_value, identity_id FROM members",
)

MEMBERS_BY_TYPE_RANK = build_query(
    links_cte(),
    nodes_cte(),
    "ranked AS (SELECT * FROM nodes LEFT JOIN id_types USING (id_type))",
    members(vertices="ranked", priority="type_rank NULLS LAST"),
    """SELECT member.id_type, member.id_value, member.identity_id, leader.id_type AS representative_type
    FROM members member JOIN nodes leader ON md5(leader.node) = member.identity_id""",
)

STABLE_KEYS = build_query(
    links_cte(),
    nodes_cte(extra="min(arrived_at) AS first_seen"),
    members(priority="first_seen"),
    """SELECT id_type, id_value, identity_id AS stable_id, min(first_seen) OVER (PARTITION BY component) AS founded_at
    FROM members""",
)

MEMBERS_AFTER_REVIEWS = build_query(
    links_cte(),
    nodes_cte(),
    _VERDICTS_CTES,
    """corrected AS (
    (SELECT a, b FROM links EXCEPT SELECT a, b FROM verdicts WHERE NOT same_person)
    UNION
    SELECT a, b FROM verdicts
    WHERE same_person AND a IN (SELECT node FROM nodes) AND b IN (SELECT node FROM nodes))""",
    members("corrected"),
    SELECT_MEMBERS,
)

SIZES_PER_THRESHOLD = _build_threshold_query(
    (0, 20, 30, 50),
    """SELECT {t} AS threshold, (SELECT count(*) FROM pairs_{t}) AS pairs, count(*) AS identities,
           count(*) FILTER (size = 1) AS singletons, coalesce(max(size), 0) AS largest
    FROM (SELECT count(*) AS size FROM components_{t} GROUP BY component)""",
)

SCORES_PER_THRESHOLD = _build_threshold_query(
    (0, 20, 30),
    """SELECT {t} AS threshold,
           count(*) FILTER (joined AND same_person) AS true_joins,
           count(*) FILTER (joined AND NOT same_person) AS false_joins,
           count(*) FILTER (NOT joined AND same_person) AS missed_joins,
           count(*) FILTER (NOT joined AND NOT same_person) AS true_splits,
           true_joins / nullif(true_joins + false_joins, 0) AS pair_precision,
           true_joins / nullif(true_joins + missed_joins, 0) AS pair_recall
    FROM (SELECT same_person, coalesce(one.component = other.component, false) AS joined
          FROM verdicts LEFT JOIN components_{t} one ON one.node = a
          LEFT JOIN components_{t} other ON other.node = b)""",
    _VERDICTS_CTES,
)
