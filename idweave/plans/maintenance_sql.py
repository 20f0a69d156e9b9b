"""DuckDB reference queries for :mod:`idweave.plans.maintenance`, computed as full rebuilds."""

from idweave.plans.common_sql import (
    MONTHLY_SNAPSHOTS_CTES,
    UNBLOCKED_MEMBERS_CTES,
    links_arrived_before,
    profiles_cte,
    build_query,
    resolution_ctes,
)

_BOTH_RUNS_CTES = f"{resolution_ctes(links_arrived_before('2024-06-01'), 'old_')}, {resolution_ctes()}"

MERGED_MEMBERS = build_query(
    _BOTH_RUNS_CTES,
    """SELECT id_type, id_value, members.identity_id, old_members.identity_id AS previous_id,
           CASE WHEN previous_id IS NULL THEN 'insert'
                WHEN previous_id <> members.identity_id THEN 'update' ELSE 'keep' END AS change_kind
    FROM members LEFT JOIN old_members USING (id_type, id_value)""",
)

PROFILE_CHANGES = build_query(
    _BOTH_RUNS_CTES,
    profiles_cte("old_members", "old_profiles"),
    profiles_cte(),
    """SELECT identity_id,
           CASE WHEN old_profiles.id_map IS NULL THEN 'insert'
                WHEN profiles.id_map IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
           profiles.id_map
    FROM profiles FULL JOIN old_profiles USING (identity_id)
    WHERE profiles.id_map IS DISTINCT FROM old_profiles.id_map""",
)

CROSSWALK = build_query(
    _BOTH_RUNS_CTES,
    "sizes AS (SELECT identity_id AS new_id, count(*) AS new_members FROM members GROUP BY ALL)",
    """moves AS (
    SELECT earlier.identity_id AS old_id, members.identity_id AS new_id, count(*) AS old_members
    FROM old_members earlier JOIN members USING (node) GROUP BY ALL)""",
    """SELECT old_id, new_id, old_members, new_members,
           CASE WHEN count(*) OVER (PARTITION BY new_id) > 1 THEN 'merged'
                WHEN old_id <> new_id THEN 'renamed' ELSE 'kept' END AS fate
    FROM moves JOIN sizes USING (new_id)""",
)

MOVED_BY_RETRACTION = build_query(
    resolution_ctes(prefix="old_"),
    resolution_ctes(
        "(SELECT * FROM id_links WHERE source_name IS DISTINCT FROM 'ext.partner_feed')"
    ),
    """SELECT id_type, id_value, old_members.identity_id AS old_id, members.identity_id AS new_id
    FROM old_members LEFT JOIN members USING (id_type, id_value) WHERE old_id IS DISTINCT FROM new_id""",
)

ERASED_IDENTIFIERS = build_query(
    UNBLOCKED_MEMBERS_CTES,
    """asked AS (
    SELECT identity_id, min(request_id) AS request_id FROM members JOIN id_requests USING (id_type, id_value)
    WHERE request_kind = 'erase' GROUP BY ALL)""",
    """named AS (
    SELECT left_type AS id_type, left_value AS id_value FROM id_links
    UNION ALL SELECT right_type, right_value FROM id_links
    WHERE right_type IS DISTINCT FROM left_type OR right_value IS DISTINCT FROM left_value)""",
    """SELECT id_type, id_value, request_id, count(*) AS link_rows
    FROM members JOIN asked USING (identity_id) JOIN named USING (id_type, id_value) GROUP BY ALL""",
)

MEMBERSHIP_PERIODS = build_query(
    MONTHLY_SNAPSHOTS_CTES,
    """turns AS (
    SELECT * FROM snapshots
    QUALIFY identity_id IS DISTINCT FROM lag(identity_id) OVER (PARTITION BY id_type, id_value ORDER BY day))""",
    """SELECT id_type, id_value, day AS valid_from,
           lead(day) OVER (PARTITION BY id_type, id_value ORDER BY day) AS valid_to, identity_id
    FROM turns""",
)

MONTHLY_CHURN = build_query(
    MONTHLY_SNAPSHOTS_CTES,
    """fates AS (
    SELECT later.day, later.identity_id, count(DISTINCT earlier.identity_id) AS parts,
           count(*) FILTER (earlier.identity_id <> later.identity_id) AS moved
    FROM snapshots later
    LEFT JOIN snapshots earlier ON earlier.node = later.node AND earlier.day + INTERVAL 1 MONTH = later.day
    GROUP BY ALL)""",
    """SELECT day AS snapshot_day, count(*) AS identities, count(*) FILTER (parts = 0) AS created,
           count(*) FILTER (parts > 1) AS merged, count(*) FILTER (parts = 1 AND moved > 0) AS renamed,
           count(*) FILTER (parts = 1 AND moved = 0) AS kept, sum(moved)::BIGINT AS moved_identifiers
    FROM fates GROUP BY day""",
)
