"""DuckDB queries that reproduce the final tables of :mod:`idweave.plans.streams`."""

from idweave.plans.common_sql import (
    EVENTS_CTES,
    PARSED_LINES_CTE,
    VALID_LINK_CONDITION,
    links_cte,
    build_query,
    resolution_ctes,
    utc_day,
)

INGESTED_LINKS = build_query(
    PARSED_LINES_CTE,
    f"SELECT left_type, left_value, right_type, right_value, link_date, source_name FROM parsed WHERE {VALID_LINK_CONDITION}",
)

TIMED_EDGE_WEIGHTS = build_query(
    links_cte(),
    """SELECT a_type, a_value, b_type, b_value, 10 * count(*) AS weight,
           min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM links GROUP BY ALL""",
)

STORED_MEMBERS = build_query(
    resolution_ctes(), "SELECT id_type, id_value, weight, identity_id FROM members"
)

HUB_ALERTS = build_query(
    links_cte(),
    f"""SELECT id_type, id_value, {utc_day("arrived_at")} AS alert_day, count(DISTINCT partner) AS degree
    FROM (SELECT a_type AS id_type, a_value AS id_value, b AS partner, arrived_at FROM links WHERE a <> b
          UNION ALL SELECT b_type, b_value, a, arrived_at FROM links WHERE a <> b)
    GROUP BY ALL HAVING degree >= 5""",
)

ACTIVITY_TOTALS = build_query(
    EVENTS_CTES,
    """SELECT identity_id, count(*) AS event_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
           max(occurred_at) AS last_seen
    FROM events GROUP BY identity_id""",
)
