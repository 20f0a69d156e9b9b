"""Identity-level enrichment and aggregation of ``id_activity`` events.

Identities are resolved from ``id_links``; an unlinked identifier is a singleton identity. Events are
deduplicated by activity_id. Except in the two enrichment jobs, events without a valid identifier or
a timestamp are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.algorithms.components import find_components
from idweave.operators import activity
from idweave.operators.graph import build_link_edges
from idweave.operators.history import compute_identity_transitions
from idweave.operators.identities import resolve_links
from idweave.sources.folders import join_path, write_table
from idweave.sources.scratch import scratch_path
from idweave.sources.tables import read_table


def stamp_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each event with its identity_id to enable cross-channel joins.

    Writes the ``activity`` table with one row per event and all columns. Returns activity_id, identity_id
    (null for an invalid identifier) and is_linked, which is false if the identifier appears in no link.
    """
    members = resolve_links(read_table(spark, data_dir, "id_links"))
    enriched_events = activity.enrich_events(
        read_table(spark, data_dir, "id_activity"), members
    )
    written_events = write_table(
        enriched_events, join_path(output or scratch_path(spark, "stamped"), "activity")
    )
    return written_events.select("activity_id", "identity_id", "is_linked")


def stamp_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its point-in-time identity, so later links do not leak into backtests.

    The snapshot for a UTC day contains the links that arrived before it; an identifier missing from it is
    a singleton identity. Returns activity_id, snapshot_day, identity_id, is_linked, and latest_id (resolved
    from all links). Without a timestamp, snapshot_day and identity_id are null. Without a valid identifier,
    identity_id and latest_id are null.
    """
    transitions = compute_identity_transitions(read_table(spark, data_dir, "id_links"))
    return activity.enrich_events_as_of(
        read_table(spark, data_dir, "id_activity"), transitions
    )


def daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct identities per day and channel.

    Returns activity_day (UTC), channel, event_count, identifiers, identities, and new_identities
    (those with no event on an earlier day).
    """
    components = find_components(
        build_link_edges(read_table(spark, data_dir, "id_links"))
    )
    return activity.compute_daily_reach(
        read_table(spark, data_dir, "id_activity"), components
    )


def identity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by identity, across devices and logins.

    An inactivity gap of more than 30 minutes starts a new session. Returns identity_id, started_at,
    ended_at, event_count, identifiers and amount_cents.
    """
    members = resolve_links(read_table(spark, data_dir, "id_links"))
    return activity.sessionize(read_table(spark, data_dir, "id_activity"), members)


def approx_identity_reach(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate distinct active identities over a rolling window of ``days`` days.

    For each activity_day (UTC) with events, returns the trailing window's exact event_count and
    estimated identities, with a standard error under one percent.
    """
    components = find_components(
        build_link_edges(read_table(spark, data_dir, "id_links"))
    )
    return activity.estimate_rolling_reach(
        read_table(spark, data_dir, "id_activity"), components, days
    )
