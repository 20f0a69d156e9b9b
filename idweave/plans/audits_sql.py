"""DuckDB reference queries for :mod:`idweave.plans.audits`."""

from idweave.plans.common_sql import (
    DEGREES_CTE,
    VALID_LINK_CONDITION,
    arcs_cte,
    links_cte,
    nodes_cte,
    build_query,
    resolution_ctes,
    utc_day,
)

_LINK_DAY = """CASE WHEN regexp_full_match(link_date, '[0-9]{8}') AND link_date >= '0001'
    THEN try_strptime(link_date, '%Y%m%d')::DATE END"""

SOURCE_QUALITY = build_query(
    f"""dated AS (
    SELECT *, coalesce(link_date, '00000000') = '00000000' AS is_undated, {_LINK_DAY} AS day FROM id_links)""",
    f"""SELECT source_name, count(*) AS link_rows, count(*) FILTER (({VALID_LINK_CONDITION}) IS NOT TRUE) AS invalid_rows,
           count(*) - count(DISTINCT [left_type, left_value, right_type, right_value,
                                      link_label, extra_json, link_date, link_group]) AS repeated_rows,
           count(*) FILTER (is_undated) AS undated_rows,
           count(*) FILTER (NOT is_undated AND day IS NULL) AS bad_date_rows,
           count(*) FILTER ({utc_day("arrived_at")} - day > 7) AS late_rows
    FROM dated GROUP BY source_name""",
)

TOP_HUBS = build_query(
    links_cte(),
    nodes_cte(),
    arcs_cte(),
    DEGREES_CTE,
    """SELECT id_type, id_value,
           (row_number() OVER (PARTITION BY id_type ORDER BY degree DESC, weight DESC, id_value))::INTEGER AS hub_rank,
           degree, weight,
           EXISTS (FROM blocked_ids listed
                   WHERE listed.id_type = nodes.id_type AND listed.id_value = nodes.id_value) AS is_blocked
    FROM nodes JOIN degrees USING (node) QUALIFY hub_rank <= 20""",
)

SIZE_HISTOGRAM = build_query(
    resolution_ctes(),
    "sizes AS (SELECT identity_id, count(*) AS size FROM members GROUP BY ALL)",
    """SELECT size AS members, count(DISTINCT identity_id) AS identities, count(*) AS link_rows
    FROM links JOIN members ON node = a JOIN sizes USING (identity_id) GROUP BY size""",
)

OVERMERGED_IDENTITIES = build_query(
    resolution_ctes(),
    arcs_cte(),
    DEGREES_CTE,
    """suspects AS (
    SELECT identity_id, id_type AS suspect_type, id_value AS suspect_value, degree AS suspect_degree
    FROM members JOIN degrees USING (node) WHERE id_type <> 'account'
    QUALIFY row_number() OVER (PARTITION BY identity_id ORDER BY degree DESC, id_type, id_value) = 1)""",
    """SELECT * FROM (
        SELECT identity_id, count(*) FILTER (id_type = 'account') AS accounts, count(*) AS members
        FROM members GROUP BY identity_id HAVING accounts > 1)
    LEFT JOIN suspects USING (identity_id)""",
)

MATCH_RATES = build_query(
    resolution_ctes(),
    "held AS (SELECT identity_id, id_type AS to_type, count(*) AS options FROM members GROUP BY ALL)",
    "totals AS (SELECT id_type, count(*) AS identifiers FROM members GROUP BY ALL)",
    """SELECT id_type AS from_type, to_type, identifiers, count(*) AS translatable,
           count(*) FILTER (options = 1) AS unambiguous, translatable / identifiers AS match_rate
    FROM members JOIN held USING (identity_id) JOIN totals USING (id_type)
    WHERE id_type <> to_type GROUP BY id_type, to_type, identifiers""",
)

SOURCE_OVERLAP = build_query(
    resolution_ctes(),
    """known AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS total
    FROM (SELECT DISTINCT identity_id, source_name FROM links JOIN members ON node = a))""",
    """SELECT one.source_name AS source_a, other.source_name AS source_b, one.total AS identities_a,
           other.total AS identities_b, count(*) AS identities_both,
           identities_both / (one.total + other.total - identities_both) AS jaccard
    FROM known one JOIN known other ON one.identity_id = other.identity_id AND one.source_name < other.source_name
    GROUP BY 1, 2, 3, 4""",
)

# Exact baseline for the estimates from approx_distinct_identifiers.
DISTINCT_IDENTIFIERS = build_query(
    links_cte(),
    """SELECT source_name, id_type, count(*) AS mentions, count(DISTINCT node) AS identifiers
    FROM (SELECT source_name, a_type AS id_type, a AS node FROM links
          UNION ALL SELECT source_name, b_type, b FROM links)
    GROUP BY ALL""",
)

# Full weight distributions, used to check the percentiles from approx_weight_quantiles.
WEIGHTS_PER_TYPE_PAIR = build_query(
    links_cte("weighted_links"),
    """SELECT a_type, b_type, list(weight) AS weights
    FROM (SELECT a_type, b_type, a, b, sum(coalesce(link_weight, 10))::BIGINT AS weight FROM links GROUP BY ALL)
    GROUP BY ALL""",
)

SOURCE_IMPACT = build_query(
    links_cte(),
    """claims AS (
    SELECT *, count(*) OVER (PARTITION BY kind, item) = 1 AS is_sole
    FROM (SELECT 'pair' AS kind, [a, b] AS item, source_name FROM links WHERE a <> b
          UNION SELECT 'identifier', [unnest([a, b])], source_name FROM links))""",
    """SELECT source_name, count(*) FILTER (kind = 'pair') AS pairs,
           count(*) FILTER (kind = 'pair' AND is_sole) AS sole_pairs,
           count(*) FILTER (kind = 'identifier') AS identifiers,
           count(*) FILTER (kind = 'identifier' AND is_sole) AS sole_identifiers
    FROM claims GROUP BY source_name""",
)

OWNERSHIP_CHANGES = build_query(
    links_cte(),
    f"""claims AS (
    SELECT if(a_type = 'account', b_type, a_type) AS id_type, if(a_type = 'account', b_value, a_value) AS id_value,
           if(a_type = 'account', a_value, b_value) AS owner, least({_LINK_DAY}, {utc_day("arrived_at")}) AS day
    FROM links WHERE (a_type = 'account') <> (b_type = 'account'))""",
    """tenures AS (
    SELECT id_type, id_value, owner, min(day) AS first_day, max(day) AS last_day,
           count(*) OVER (PARTITION BY id_type, id_value) AS owners,
           row_number() OVER (PARTITION BY id_type, id_value ORDER BY first_day DESC, owner DESC) = 1 AS is_newest
    FROM claims GROUP BY id_type, id_value, owner)""",
    """SELECT id_type, id_value, earlier.owner AS previous_owner, earlier.last_day AS released_on,
           newest.owner AS new_owner, newest.first_day AS taken_on, newest.owners
    FROM tenures newest JOIN tenures earlier USING (id_type, id_value)
    WHERE newest.is_newest AND NOT earlier.is_newest
    QUALIFY row_number() OVER (PARTITION BY id_type, id_value ORDER BY released_on DESC, previous_owner DESC) = 1
        AND taken_on - released_on >= 30""",
)
