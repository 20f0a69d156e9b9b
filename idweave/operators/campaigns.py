"""Identity-level marketing: campaign audiences and last-touch purchase attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from idweave.algorithms.edges import drop_incident_edges
from idweave.functions.dates import time_slot
from idweave.functions.identifiers import EMAIL, usable_key
from idweave.functions.link_details import label_tags
from idweave.operators.activity import filter_timestamped_events, filter_valid_events
from idweave.operators.identities import label_identifiers
from idweave.operators.links import to_keyed_links, aggregate_node_weights
from idweave.operators.policies import get_blocked_nodes
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

OPT_OUT_TAG = "opt_out"
OUTCOMES = ("delivered", "suppressed", "without_address")

_HOUR_MICROS = 3_600_000_000


def get_suppressed_nodes(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ``node`` keys in erasure requests or opt-out links, even if the link is invalid."""
    # The substring filter is pushed down to the scan, so very few labels need their tags parsed.
    opted_out = links.filter(F.col("link_label").contains(OPT_OUT_TAG))
    opted_out = opted_out.filter(
        F.array_contains(label_tags("link_label"), OPT_OUT_TAG)
    )
    endpoint_keys = F.array(
        usable_key("left_type", "left_value"), usable_key("right_type", "right_value")
    )
    erasure_keys = requests.filter(F.col("request_kind") == "erase").select(
        usable_key()
    )
    return (
        opted_out.select(F.explode(endpoint_keys).alias("node"))
        .union(erasure_keys)
        .dropna()
        .distinct()
    )


def build_audience(
    links: DataFrame,
    selected_events: DataFrame,
    requests: DataFrame,
    block_list: DataFrame,
    address_type: str = EMAIL,
) -> DataFrame:
    """Return (outcome, address, event_count) for each identity with an event in ``selected_events``.

    The outcome is one of ``OUTCOMES``. An opt-out or erasure request for any member suppresses the whole identity
    and nulls its address. The most recently arrived address is used. Links with a blocked endpoint are ignored.
    """
    edges = drop_incident_edges(
        to_keyed_links(links).select("src", "dst", "arrived_at"),
        get_blocked_nodes(block_list),
    )
    members = label_identifiers(
        aggregate_node_weights(edges, F.max("arrived_at").alias("last_seen")), edges
    )
    counts = (
        filter_valid_events(selected_events)
        .groupBy("node")
        .agg(F.count_distinct("activity_id").alias("events"))
    )
    recency_sort_key = F.struct((-F.unix_micros("last_seen")).alias("age"), "id_value")
    identities = (
        members.join(counts, "node", "left")
        .join(
            get_suppressed_nodes(links, requests).withColumn("objects", F.lit(True)),
            "node",
            "left",
        )
        .groupBy("component")
        .agg(
            F.min(F.when(F.col("id_type") == address_type, recency_sort_key))[
                "id_value"
            ].alias("address"),
            F.sum("events").alias("event_count"),
            (F.count("objects") > 0).alias("objects"),
        )
    )
    delivered, suppressed, without_address = OUTCOMES
    outcome = (
        F.when(F.col("objects"), suppressed)
        .when(F.isnull("address"), without_address)
        .otherwise(delivered)
    )
    address = F.when(~F.col("objects"), F.col("address"))
    return identities.filter("event_count > 0").select(
        outcome.alias("outcome"), address.alias("address"), "event_count"
    )


def attribute_purchases_to_contacts(
    events: DataFrame, components: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return (activity_id, amount_cents, contact_id, contact_channel, other_identifier) for each purchase.

    A purchase (positive amount) is attributed to the same person's latest contact (null amount) that is
    strictly earlier and within ``lookback``. Ties are broken by the greatest activity_id.
    """
    relevant = filter_timestamped_events(events).filter(
        "amount_cents > 0 OR amount_cents IS NULL"
    )
    relevant = relevant.select(
        "node", "activity_id", "channel", "occurred_at", "amount_cents"
    )
    person = F.coalesce(F.col("component").cast("string"), "node")
    resolved = lookup(
        relevant, components.select("node", "component"), "node"
    ).withColumn("person", person)
    resolved = materialize(resolved.drop("component").distinct(), "owned-events")

    attributed = lookup(
        resolved.filter("amount_cents > 0"),
        _find_prior_contacts(resolved),
        ["person", "occurred_at"],
    )
    contact_age_micros = F.unix_micros("occurred_at") - F.unix_micros(
        "earlier.occurred_at"
    )
    contact = F.when(
        contact_age_micros <= lookback // timedelta(microseconds=1), F.col("earlier")
    )
    return attributed.select(
        "activity_id",
        "amount_cents",
        contact["activity_id"].alias("contact_id"),
        contact["channel"].alias("contact_channel"),
        (contact["node"] != F.col("node")).alias("other_identifier"),
    )


def _find_prior_contacts(resolved_events: DataFrame) -> DataFrame:
    """Return (person, occurred_at, earlier) with the latest contact before each of a person's purchase timestamps.

    One window orders timestamps within an hour and another orders the hours, so even a skewed person
    with a third of all events is never sorted in a single task.
    """
    contact = F.when(
        F.isnull("amount_cents"),
        F.struct("occurred_at", "activity_id", "channel", "node"),
    )
    hour = time_slot("occurred_at", _HOUR_MICROS).alias("hour")
    by_timestamp = resolved_events.groupBy("person", hour, "occurred_at").agg(
        F.max(contact).alias("contact"), F.count("amount_cents").alias("purchases")
    )
    by_hour = resolved_events.groupBy("person", hour).agg(
        F.max(contact).alias("contact")
    )
    before_hour = by_hour.withColumn(
        "carried", _latest_prior_contact(Window.partitionBy("person").orderBy("hour"))
    ).drop("contact")
    within_hour = by_timestamp.withColumn(
        "within",
        _latest_prior_contact(
            Window.partitionBy("person", "hour").orderBy("occurred_at")
        ),
    )
    purchase_times = within_hour.filter("purchases > 0").join(
        before_hour, ["person", "hour"]
    )
    prior_contact = F.coalesce("within", "carried").alias("earlier")
    return materialize(
        purchase_times.select("person", "occurred_at", prior_contact), "contacts"
    )


def _latest_prior_contact(window: WindowSpec) -> Column:
    return F.max("contact").over(window.rowsBetween(Window.unboundedPreceding, -1))
