"""DuckDB reference queries for :mod:`idweave.plans.activity`."""

from idweave.plans.common_sql import (
    EVENTS_CTES,
    NODE_KEY_EXPR,
    VALID_IDENTIFIER_CONDITION,
    links_cte,
    members,
    nodes_cte,
    build_query,
    resolution_ctes,
    utc_day,
)

ENRICHED_EVENTS = build_query(
    resolution_ctes(),
    f"""SELECT DISTINCT activity_id,
           coalesce(members.identity_id, CASE WHEN {VALID_IDENTIFIER_CONDITION} THEN md5({NODE_KEY_EXPR}) END) AS identity_id,
           node IS NOT NULL AS is_linked
    FROM id_activity LEFT JOIN members USING (id_type, id_value)""",
)

# Prefix node keys with the day to resolve each day's graph independently. The sentinel 9999-12-31 covers all links.
ENRICHED_EVENTS_AS_OF = build_query(
    links_cte(name="all_links"),
    f"""dated AS (
    SELECT DISTINCT activity_id, CASE WHEN {VALID_IDENTIFIER_CONDITION} THEN {NODE_KEY_EXPR} END AS own, {utc_day("occurred_at")} AS day
    FROM id_activity)""",
    f"""links AS (
    SELECT * REPLACE (day || a AS a, day || b AS b)
    FROM all_links JOIN (SELECT day FROM dated UNION SELECT DATE '9999-12-31') ON {utc_day("arrived_at")} < day)""",
    nodes_cte(),
    members(),
    """SELECT activity_id, day AS snapshot_day,
           CASE WHEN day IS NOT NULL THEN coalesce(past.identity_id, md5(own)) END AS identity_id,
           past.node IS NOT NULL AS is_linked, coalesce(latest.identity_id, md5(own)) AS latest_id
    FROM dated LEFT JOIN members past ON past.node = day || own
    LEFT JOIN members latest ON latest.node = '9999-12-31' || own""",
)

DAILY_REACH = build_query(
    EVENTS_CTES,
    """timed AS (
    SELECT *, min(activity_day) OVER (PARTITION BY identity_id) AS first_day
    FROM events WHERE occurred_at IS NOT NULL)""",
    """SELECT activity_day, channel, count(*) AS event_count, count(DISTINCT node) AS identifiers,
           count(DISTINCT identity_id) AS identities,
           count(DISTINCT identity_id) FILTER (activity_day = first_day) AS new_identities
    FROM timed GROUP BY ALL""",
)

SESSIONS = build_query(
    EVENTS_CTES,
    """paused AS (
    SELECT *, epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER in_time) AS pause
    FROM events WHERE occurred_at IS NOT NULL WINDOW in_time AS (PARTITION BY identity_id ORDER BY occurred_at))""",
    """numbered AS (
    SELECT *, count(*) FILTER (pause > 1800 * 1e6) OVER (PARTITION BY identity_id ORDER BY occurred_at) AS visit
    FROM paused)""",
    """SELECT identity_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS event_count,
           count(DISTINCT node) AS identifiers, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM numbered GROUP BY identity_id, visit""",
)

# Exact baseline for the estimates from approx_identity_reach.
ROLLING_REACH = build_query(
    EVENTS_CTES,
    """SELECT day AS activity_day, count(*) AS event_count, count(DISTINCT identity_id) AS identities
    FROM (SELECT DISTINCT activity_day AS day FROM events) JOIN events ON activity_day BETWEEN day - 27 AND day
    GROUP BY day""",
)
