"""Identity-level audience export and purchase attribution."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.functions.identifiers import EMAIL
from idweave.operators.campaigns import (
    OUTCOMES,
    build_audience,
    attribute_purchases_to_contacts,
)
from idweave.operators.graph import build_link_edges
from idweave.sources.folders import join_path, write_table
from idweave.sources.scratch import materialize, scratch_path
from idweave.sources.tables import read_table

log = logging.getLogger(__name__)


def export_audience(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: str = "amount_cents > 0",
    address_type: str = EMAIL,
) -> DataFrame:
    """Export one address per identity with a matching event, suppressing those with an opt-out or erasure request.

    ``selection`` is a SQL predicate on ``id_activity``. An opt-out or erasure request on any identifier
    suppresses the whole identity. Placeholders in ``blocked_ids`` are excluded from matching. Writes
    ``audience`` and a ``report`` counting selected identities by outcome: delivered, suppressed or
    without_address. Returns address and event_count.
    """
    output = output or scratch_path(spark, "campaign")
    links, events, requests, blocklist = (
        read_table(spark, data_dir, name)
        for name in ("id_links", "id_activity", "id_requests", "blocked_ids")
    )
    candidates = materialize(
        build_audience(
            links, events.filter(selection), requests, blocklist, address_type
        ),
        "people",
    )
    audience = write_table(
        candidates.filter("address IS NOT NULL").drop("outcome"),
        join_path(output, "audience"),
    )
    report = candidates.agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        )
    )
    log.info(
        "selected identities: %s",
        write_table(report, join_path(output, "report")).first().asDict(),
    )
    return audience


def attribute_purchases(
    spark: SparkSession, data_dir: str, lookback_hours: int = 720
) -> DataFrame:
    """Attribute each purchase to the identity's latest prior contact (last touch) to show which channels drive sales.

    In ``id_activity``, purchases have a positive amount and contacts have a null amount. Returns activity_id,
    amount_cents, contact_id, contact_channel, and other_identifier (true if the contact used a different
    device or login). The last three are null if there is no contact in the preceding ``lookback_hours``.
    """
    components = label_components(
        build_link_edges(read_table(spark, data_dir, "id_links"))
    )
    return attribute_purchases_to_contacts(
        read_table(spark, data_dir, "id_activity"),
        components,
        timedelta(hours=lookback_hours),
    )
