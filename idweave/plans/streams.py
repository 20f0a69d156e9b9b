"""Backfills of the streaming jobs from the stored tables.

The input is replayed in several batches. Each job is stopped after every batch and restarted from its
checkpoint, as it would be under a scheduler, and its final table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.operators.changes import MEMBER_KEY
from idweave.operators.identities import resolve_links
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.link_files import ENDPOINT_FIELDS, LINK_SCHEMA
from idweave.sources.scratch import materialize, scratch_path
from idweave.sources.tables import read_table
from idweave.streaming import activity, links
from idweave.streaming.replay import replay_lines, replay_table


def _read_link_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_links").select(
        *ENDPOINT_FIELDS, "arrived_at"
    )


def stream_ingest_link_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming link files, appending each valid line to the link table exactly once.

    The ``link_lines`` archive is replayed as text files. Valid rows go to the link table with all nine
    fields; invalid rows are quarantined. Returns the four endpoint fields, link_date and source_name.
    """
    table_path = scratch_path(spark, "links")
    quarantine_path = scratch_path(spark, "quarantine")
    lines = read_table(spark, data_dir, "link_lines")
    replay_lines(
        lines,
        lambda stream, checkpoint: links.ingest(
            stream, table_path, quarantine_path, checkpoint
        ),
    )
    return (
        spark.read.schema(LINK_SCHEMA)
        .parquet(table_path)
        .select(*ENDPOINT_FIELDS, "link_date", "source_name")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered links, however late they arrive, so that retries do not inflate weights.

    Rows of ``id_links``, valid or not, are duplicates if all nine link fields are equal. Returns
    those fields and the arrived_at of one of the deliveries.
    """
    df = read_table(spark, data_dir, "id_links")
    table_path = scratch_path(spark, "claims")
    replay_table(
        df,
        "arrived_at",
        lambda stream, checkpoint: [
            links.append_distinct_claims(stream, table_path, checkpoint)
        ],
    )
    return spark.read.schema(df.schema).parquet(table_path)


def stream_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the weighted edge table from the link stream.

    Each batch of ``id_links`` upserts the pairs it contains. Returns the pair, weight, first_seen and
    last_seen.
    """
    df = _read_link_arrivals(spark, data_dir)
    edges = KeyedTable(spark, scratch_path(spark, "edges"), links.EDGE_KEY)
    replay_table(
        df,
        "arrived_at",
        lambda stream, checkpoint: [links.keep_edge_weights(stream, edges, checkpoint)],
    )
    return edges.read()


def stream_identity_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the member table as streaming links create, merge and rename identities.

    After each batch of ``id_links`` the table equals a full resolution of all rows so far. Returns
    id_type, id_value, weight, identity_id.
    """
    df = _read_link_arrivals(spark, data_dir)
    members = KeyedTable(spark, scratch_path(spark, "members"), MEMBER_KEY)
    replay_table(
        df,
        "arrived_at",
        lambda stream, checkpoint: [links.keep_members(stream, members, checkpoint)],
    )
    return members.read()


def stream_hub_alerts(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Emit alerts for identifiers linked to at least ``min_degree`` others within one day.

    Returns id_type, id_value, alert_day (the UTC arrival date) and degree (the number of distinct
    neighbours over that whole day).
    """
    df = _read_link_arrivals(spark, data_dir)
    alerts = KeyedTable(spark, scratch_path(spark, "alerts"), links.ALERT_KEY)
    replay_table(
        df,
        "arrived_at",
        lambda stream, checkpoint: [
            links.maintain_hub_alerts(stream, alerts, checkpoint, min_degree)
        ],
    )
    return alerts.read()


def stream_identity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of the streaming events per resolved identity.

    The ``id_activity`` stream is joined to the static identities of ``id_links``, and redelivered events
    are counted once. Returns identity_id, event_count, amount_cents and last_seen.
    """
    members = resolve_links(read_table(spark, data_dir, "id_links")).select(
        "node", "identity_id"
    )
    members = materialize(members, "members")
    totals = KeyedTable(spark, scratch_path(spark, "totals"), ["identity_id"])
    replay_table(
        read_table(spark, data_dir, "id_activity"),
        "occurred_at",
        lambda stream, checkpoint: [
            activity.maintain_activity_totals(stream, members, totals, checkpoint)
        ],
    )
    return totals.read()
