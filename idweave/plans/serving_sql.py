"""DuckDB queries that reproduce the results of :mod:`idweave.plans.serving`."""

from idweave.plans.common_sql import (
    links_cte,
    members,
    nodes_cte,
    build_query,
    resolution_ctes,
)

LOOKUP_RESULTS = build_query(
    resolution_ctes(),
    """summaries AS (
    SELECT identity_id, count(*) AS size, list(DISTINCT id_type ORDER BY id_type) AS types
    FROM members GROUP BY ALL)""",
    """SELECT request_id, identity_id, coalesce(size, 0) AS members, coalesce(types, []) AS id_type_list
    FROM id_requests LEFT JOIN members USING (id_type, id_value) LEFT JOIN summaries USING (identity_id)
    WHERE request_kind = 'lookup'""",
)

PHONES_OF_DEVICES = build_query(
    resolution_ctes(),
    "direct AS (SELECT a, b, count(*) AS link_rows FROM links GROUP BY ALL)",
    """SELECT device.id_value AS from_value,
           first(phone.id_value ORDER BY coalesce(link_rows, 0) DESC, phone.weight DESC, phone.id_value) AS to_value,
           count(phone.node) AS candidates
    FROM (FROM members WHERE id_type = 'device') device
    LEFT JOIN (FROM members WHERE id_type = 'phone') phone USING (identity_id)
    LEFT JOIN direct ON a = device.node AND b = phone.node
    GROUP BY device.id_value""",
)

GOLDEN_RECORDS = build_query(
    links_cte(),
    nodes_cte(extra="min(arrived_at) AS earliest, max(arrived_at) AS latest"),
    members(),
    """SELECT identity_id,
           first(id_value ORDER BY latest DESC, id_value) FILTER (id_type = 'account') AS account_no,
           first(id_value ORDER BY latest DESC, id_value) FILTER (id_type = 'phone') AS phone,
           first(id_value ORDER BY latest DESC, id_value) FILTER (id_type = 'email') AS email,
           first(id_value ORDER BY latest DESC, id_value) FILTER (id_type = 'name') AS full_name,
           min(earliest) AS first_seen, max(latest) AS last_seen, count(*) AS members
    FROM members GROUP BY identity_id""",
)

TAG_COUNTS = build_query(
    resolution_ctes(),
    """tags AS (
    SELECT a, unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(link_label, ',')])) AS tag
    FROM links)""",
    "SELECT identity_id, tag, count(*) AS link_rows FROM tags JOIN members ON node = a WHERE tag <> '' GROUP BY ALL",
)

CURRENT_ATTRIBUTES = build_query(
    resolution_ctes(),
    """objects AS (
    SELECT a, arrived_at, if(json_valid(extra_json), extra_json, 'null')::JSON AS document FROM links)""",
    """entries AS (
    SELECT a, arrived_at, entry.key AS attribute_name, entry.value ->> '$' AS text
    FROM objects, json_each(document) entry WHERE json_type(document) = 'OBJECT' AND entry.type = 'VARCHAR')""",
    """SELECT identity_id, attribute_name, first(text ORDER BY arrived_at DESC, text) AS attribute_value,
           count(DISTINCT text) AS distinct_values
    FROM entries JOIN members ON node = a GROUP BY ALL""",
)

SAMPLED_LINKS = build_query(
    resolution_ctes(),
    """SELECT identity_id, left_type, left_value, right_type, right_value
    FROM links JOIN members ON node = a WHERE starts_with(identity_id, '0')""",
)
