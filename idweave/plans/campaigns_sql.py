"""DuckDB reference queries for :mod:`idweave.plans.campaigns`."""

from idweave.plans.common_sql import (
    EVENTS_CTES,
    links_cte,
    members,
    nodes_cte,
    build_query,
)

_UNBLOCKED_ROWS = """(
    FROM id_links
    ANTI JOIN blocked_ids l ON l.id_type = left_type AND l.id_value = left_value
    ANTI JOIN blocked_ids r ON r.id_type = right_type AND r.id_value = right_value)"""

BUYER_ADDRESSES = build_query(
    links_cte(_UNBLOCKED_ROWS),
    nodes_cte(extra="max(arrived_at) AS last_seen"),
    members(),
    "opted_out AS (FROM id_links WHERE 'opt_out' IN [trim(tag, ' ') FOR tag IN string_split(link_label, ',')])",
    """objectors AS (
    SELECT id_type, id_value FROM id_requests WHERE request_kind = 'erase'
    UNION SELECT left_type, left_value FROM opted_out UNION SELECT right_type, right_value FROM opted_out)""",
    """buyers AS (
    SELECT identity_id, count(DISTINCT activity_id) AS event_count
    FROM id_activity JOIN members USING (id_type, id_value) WHERE amount_cents > 0 GROUP BY ALL)""",
    """SELECT first(id_value ORDER BY last_seen DESC, id_value) AS address, event_count
    FROM members JOIN buyers USING (identity_id)
    WHERE id_type = 'email' AND identity_id NOT IN (SELECT identity_id FROM members NATURAL JOIN objectors)
    GROUP BY identity_id, event_count""",
)

ATTRIBUTED_PURCHASES = build_query(
    EVENTS_CTES,
    """SELECT bought.activity_id, bought.amount_cents, contact.activity_id AS contact_id,
           contact.channel AS contact_channel, contact.node <> bought.node AS other_identifier
    FROM (FROM events WHERE amount_cents > 0 AND occurred_at IS NOT NULL) bought
    LEFT JOIN (FROM events WHERE amount_cents IS NULL) contact ON contact.identity_id = bought.identity_id
        AND epoch_us(bought.occurred_at) - epoch_us(contact.occurred_at) BETWEEN 1 AND 720 * 3600e6
    QUALIFY row_number() OVER (
        PARTITION BY bought.activity_id ORDER BY contact.occurred_at DESC, contact.activity_id DESC) = 1""",
)
