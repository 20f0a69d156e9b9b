"""Attribute events that carry a single identifier to their resolved identity.

An events DataFrame has activity_id, id_type, id_value, channel, occurred_at and amount_cents. Rows with
the same activity_id are duplicates. An identifier that appears in no link is a singleton identity.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.dates import time_slot, utc_day
from idweave.functions.identifiers import (
    identifier_key,
    is_usable,
    key_digest,
    usable_key,
)
from idweave.operators.estimates import HLL_PRECISION
from idweave.skew.joins import lookup
from idweave.skew.sieve import BloomFilter
from idweave.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid identifier and add its key as ``node``."""
    return events.filter(is_usable("id_type", "id_value")).withColumn(
        "node", identifier_key("id_type", "id_value")
    )


def attach_identity(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``identity_id`` and ``is_linked`` to a DataFrame with a ``node`` column."""
    joined = lookup(df, members.select("node", "identity_id"), "node")
    return joined.withColumns(
        {
            "identity_id": F.coalesce("identity_id", key_digest("node")),
            "is_linked": F.col("identity_id").isNotNull(),
        }
    )


def enrich_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate events and add ``identity_id`` (null for an invalid identifier) and ``is_linked``."""
    return (
        attach_identity(events.withColumn("node", usable_key()), members)
        .drop("node")
        .distinct()
    )


def enrich_events_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return (activity_id, snapshot_day, identity_id, is_linked, latest_id) for each event, as of its UTC day.

    ``history`` (node, day, identity_id) has at most one row per identifier and day. These rows are collected
    into a small array per identifier, which reduces the as-of join to an equi-join.
    """
    dated = events.select(
        "activity_id",
        usable_key().alias("node"),
        utc_day("occurred_at").alias("snapshot_day"),
    )
    filtered_history = BloomFilter(dated, "node").passing(history, "node")
    node_history = filtered_history.groupBy("node").agg(
        F.collect_list(F.struct("day", "identity_id")).alias("stays")
    )
    day = F.col("snapshot_day")
    singleton_id = key_digest("node")
    as_of_entry = F.array_max(F.filter("stays", lambda entry: entry["day"] <= day))
    enriched = lookup(dated, node_history, "node").select(
        "activity_id",
        day,
        F.when(
            day.isNotNull(), F.coalesce(as_of_entry["identity_id"], singleton_id)
        ).alias("identity_id"),
        as_of_entry.isNotNull().alias("is_linked"),
        F.coalesce(F.array_max("stays")["identity_id"], singleton_id).alias(
            "latest_id"
        ),
    )
    return enriched.distinct()


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_events` and drop events with a null ``occurred_at``."""
    return filter_valid_events(events).filter(F.col("occurred_at").isNotNull())


def _count_daily_events(
    events: DataFrame, components: DataFrame, *columns: str
) -> DataFrame:
    """Return (person, activity_day, ..., event_count) per identifier and day.

    Aggregating before the join reduces even a hot key to a few rows per day.
    """
    counts = (
        filter_timestamped_events(events)
        .select(
            "activity_id",
            "node",
            utc_day("occurred_at").alias("activity_day"),
            *columns,
        )
        .distinct()
        .groupBy("node", "activity_day", *columns)
        .agg(F.count("*").alias("event_count"))
    )
    person = F.coalesce(F.col("component").cast("string"), "node").alias("person")
    joined = counts.join(components.select("node", "component"), "node", "left")
    return joined.select(person, "activity_day", *columns, "event_count")


def compute_daily_reach(events: DataFrame, components: DataFrame) -> DataFrame:
    """Compute event_count, identifiers, identities and new_identities (first seen that day) per UTC day and channel."""
    daily_activity = (
        _count_daily_events(events, components, "channel")
        .groupBy("person", "activity_day", "channel")
        .agg(
            F.sum("event_count").alias("event_count"), F.count("*").alias("identifiers")
        )
        .withColumn(
            "first_day", F.min("activity_day").over(Window.partitionBy("person"))
        )
    )
    return daily_activity.groupBy("activity_day", "channel").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("identifiers").alias("identifiers"),
        F.count("*").alias("identities"),
        F.count_if(F.col("activity_day") == F.col("first_day")).alias("new_identities"),
    )


def estimate_rolling_reach(
    events: DataFrame, components: DataFrame, window_days: int
) -> DataFrame:
    """Return the exact event_count and estimated identities over the ``window_days`` days ending on each active day.

    One HLL sketch is built per day, and only these fixed-size sketches are replicated across the window.
    """
    daily = (
        _count_daily_events(events, components)
        .groupBy("activity_day")
        .agg(
            F.sum("event_count").alias("events"),
            F.hll_sketch_agg("person", HLL_PRECISION).alias("people"),
        )
    )
    return (
        daily.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("activity_day", "later").alias("activity_day"))
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("identities"),
            F.min("later").alias("days_idle"),
        )
        .filter("days_idle = 0")
        .drop("days_idle")
    )


def total_amount(column: str = "amount_cents") -> Column:
    """Sum an amount column, returning 0 instead of null."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def sessionize(
    events: DataFrame, members: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session, splitting an identity's events wherever inactivity exceeds ``gap``.

    Events are bucketed into time slots of length ``gap``, so events in the same slot always share a session.
    The window sorts slots rather than events. This bounds its partition size by the number of slots,
    even for a skewed identity with a third of all events.
    """
    gap_micros = gap // timedelta(microseconds=1)
    slot_stats = (
        attach_identity(
            filter_timestamped_events(events).select(
                "activity_id", "node", "occurred_at", "amount_cents"
            ),
            members,
        )
        .distinct()
        .groupBy(
            "identity_id", time_slot("occurred_at", gap_micros).alias("slot"), "node"
        )
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.count("*").alias("event_count"),
            total_amount(),
        )
    )
    slot_stats = materialize(slot_stats, "bursts")
    slot_window = Window.partitionBy("identity_id").orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(slot_window)
    )
    session_starts = (
        slot_stats.groupBy("identity_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opens",
            F.when(
                idle_micros.isNull() | (idle_micros > gap_micros), F.col("first_at")
            ),
        )
        .select(
            "identity_id", "slot", F.max("opens").over(slot_window).alias("started_at")
        )
    )
    return (
        lookup(slot_stats, session_starts, ["identity_id", "slot"], "inner")
        .groupBy("identity_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("node").alias("identifiers"),
            total_amount(),
        )
    )
