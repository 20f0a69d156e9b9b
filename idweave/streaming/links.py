"""Streaming jobs for link records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from idweave.algorithms.edges import ends, orient_edges, drop_self_loops
from idweave.functions.dates import utc_day
from idweave.functions.identifiers import key_parts, pair_parts
from idweave.operators.changes import link_changes
from idweave.operators.links import (
    accepted_links,
    to_keyed_links,
    get_rejected_links,
    aggregate_pair_weights,
)
from idweave.sources.folders import join_path
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.link_files import ENDPOINT_FIELDS, LINK_FIELDS
from idweave.streaming.copies import deduplicate_stream
from idweave.streaming.sinks import append_to, upsert_into

EDGE_KEY = ["a_type", "a_value", "b_type", "b_value"]
ALERT_KEY = ["id_type", "id_value", "alert_day"]


def ingest(
    links: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str
) -> list[DataStreamWriter]:
    """Append valid rows to the link table, and quarantine the rest with their rejection reason."""
    return [
        append_to(accepted_links(links), table_dir, join_path(checkpoint, "accepted")),
        append_to(
            get_rejected_links(links), quarantine_dir, join_path(checkpoint, "refused")
        ),
    ]


def append_distinct_claims(
    links: DataFrame, table_dir: str, checkpoint: str
) -> DataStreamWriter:
    """Append the first occurrence of each claim, deduplicating on all nine link fields."""
    return append_to(deduplicate_stream(links, LINK_FIELDS), table_dir, checkpoint)


def keep_edge_weights(
    links: DataFrame, edges: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain weight, first_seen and last_seen for each pair in a table keyed by ``EDGE_KEY``."""
    aggs = F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias(
        "last_seen"
    )
    pairs = aggregate_pair_weights(to_keyed_links(links), *aggs).select(
        *pair_parts(), "weight", "first_seen", "last_seen"
    )
    return upsert_into(pairs, edges, checkpoint)


def keep_members(
    links: DataFrame, members: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update the member table to match a full resolution of all links. The table is the only state."""
    return upsert_into(
        links.select(*ENDPOINT_FIELDS),
        members,
        checkpoint,
        lambda batch_df: link_changes(members.read(), batch_df),
    )


def maintain_hub_alerts(
    links: DataFrame, alerts: KeyedTable, checkpoint: str, min_degree: int
) -> DataStreamWriter:
    """Upsert alerts, keyed by ``ALERT_KEY``, for identifiers with at least ``min_degree`` neighbors in a UTC day.

    State holds one entry per pair and day plus a counter, so no single value stores a hub's full neighbor set.
    """
    pairs = orient_edges(drop_self_loops(to_keyed_links(links)))
    daily_edges = pairs.select("src", "dst", utc_day("arrived_at").alias("alert_day"))
    endpoints = ends(deduplicate_stream(daily_edges, daily_edges.columns))
    degrees = endpoints.groupBy("node", "alert_day").agg(F.count("*").alias("degree"))
    hubs = degrees.filter(F.col("degree") >= min_degree).select(
        *key_parts("node"), "alert_day", "degree"
    )
    return upsert_into(hubs, alerts, checkpoint)
