"""Streaming jobs for activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from idweave.operators.activity import (
    attach_identity,
    total_amount,
    filter_valid_events,
)
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.scratch import materialize
from idweave.streaming.copies import deduplicate_stream
from idweave.streaming.sinks import upsert_into


def maintain_activity_totals(
    events: DataFrame, members: DataFrame, totals: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain event_count, amount_cents and last_seen per identity_id from deduplicated events.

    Each batch is pre-aggregated by identifier, so the join to the static ``members`` has no hot key.
    Members and totals are first semi-joined to the batch, so a small batch shuffles neither table.
    """

    def compute_updated_totals(batch_df: DataFrame) -> DataFrame:
        event_metrics = batch_df.withColumns(
            {"event_count": F.lit(1), "last_seen": F.col("occurred_at")}
        )
        by_node = materialize(
            _aggregate_activity(event_metrics, "node"), "batch-totals"
        )
        active_members = members.join(by_node, "node", "left_semi")
        deltas = _aggregate_activity(
            attach_identity(by_node, active_members), "identity_id"
        )
        current = totals.read()
        if current is None:
            return deltas
        deltas = materialize(deltas, "added-totals")
        return _aggregate_activity(
            current.join(deltas, "identity_id", "left_semi").unionByName(deltas),
            "identity_id",
        )

    valid_events = filter_valid_events(events).select(
        "activity_id", "node", "occurred_at", "amount_cents"
    )
    return upsert_into(
        deduplicate_stream(valid_events, ["activity_id"]),
        totals,
        checkpoint,
        compute_updated_totals,
    )


def _aggregate_activity(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("event_count").alias("event_count"),
        total_amount(),
        F.max("last_seen").alias("last_seen"),
    )
