"""Maintenance jobs for stored identities: incremental merges, source retraction, erasure and history.

Jobs that maintain a table in ``output`` are idempotent. A rerun with the same input writes
nothing; a run with different input updates the table by appending batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.dates import utc_midnight
from idweave.functions.identifiers import key_parts
from idweave.operators import changes, erasure
from idweave.operators.changes import MEMBER_KEY, PROFILE_KEY, fingerprint_links
from idweave.operators.history import (
    compute_churn,
    compute_identity_transitions,
    build_membership_periods,
)
from idweave.operators.identities import label_links
from idweave.operators.profiles import build_component_profiles
from idweave.operators.registry import register_identifiers
from idweave.plans.default_dates import LAST_RUN, MONTH_STARTS
from idweave.sources.folders import join_path
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.progress import combined_fingerprint
from idweave.sources.scratch import materialize, scratch_path
from idweave.sources.tables import read_table


def _split_links_at_last_run(
    links: DataFrame, last_run: date
) -> tuple[DataFrame, DataFrame]:
    is_old = F.col("arrived_at") < utc_midnight(last_run)
    return links.filter(is_old), links.filter(~is_old)


def _open_keyed_table(
    spark: SparkSession, output: str | None, name: str, keys: list[str]
) -> KeyedTable:
    return KeyedTable(
        spark, join_path(output or scratch_path(spark, "stored"), name), keys
    )


def _select_identity_ids(members: DataFrame, name: str) -> DataFrame:
    return members.select(*MEMBER_KEY, F.col("identity_id").alias(name))


def merge_new_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Store the previous run's members, merge in new links incrementally, and classify each member's change.

    Builds the keyed table ``members`` from the ``id_links`` rows that arrived before ``last_run``. Later
    rows are merged without reprocessing the old links; the result matches a full rebuild. Returns the
    members with their previous_id and a change_kind of insert, update or keep.
    """
    members = _open_keyed_table(spark, output, "members", MEMBER_KEY)
    old_links, new_links = _split_links_at_last_run(
        read_table(spark, data_dir, "id_links"), last_run
    )
    old_fingerprint = fingerprint_links(old_links)
    base_batch = members.derive(
        old_fingerprint, -1, partial(changes.link_changes, links=old_links)
    )
    new_fingerprint = combined_fingerprint(
        old_fingerprint, fingerprint_links(new_links)
    )
    members.restore(
        members.derive(
            new_fingerprint, base_batch, partial(changes.link_changes, links=new_links)
        )
    )
    previous_id = F.col("previous_id")
    change_kind = (
        F.when(previous_id.isNull(), "insert")
        .when(previous_id != F.col("identity_id"), "update")
        .otherwise("keep")
    )
    return members.read_with_earlier(
        base_batch, "identity_id", "previous_id"
    ).withColumn("change_kind", change_kind)


def merge_profile_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Update the stored profiles and return a change feed of inserts, updates and deletes for downstream systems.

    The keyed table ``profiles`` is built from the links that arrived before ``last_run`` and then
    updated to reflect all links. Returns identity_id, change_kind and the new id_map, which is null for a
    delete.
    """
    links = read_table(spark, data_dir, "id_links")
    profiles = _open_keyed_table(spark, output, "profiles", PROFILE_KEY)
    old_links, _ = _split_links_at_last_run(links, last_run)
    base_batch = profiles.derive(
        fingerprint_links(old_links),
        -1,
        lambda _: build_component_profiles(label_links(old_links)),
    )
    change_feed = changes.diff_profiles(
        profiles.read(base_batch), build_component_profiles(label_links(links))
    )
    change_feed = materialize(change_feed, "profile-changes")
    profiles.restore(
        profiles.derive(
            fingerprint_links(links),
            base_batch,
            lambda _: change_feed.drop("change_kind"),
        )
    )
    return change_feed.select("identity_id", "change_kind", "id_map")


def identity_crosswalk(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Map each old identity id to its current id, for re-keying data stored under the old one.

    Old identities are resolved from the links that arrived before ``last_run``. Returns old_id, new_id,
    old_members, new_members and fate (merged, renamed or kept).
    """
    old_links, new_links = _split_links_at_last_run(
        read_table(spark, data_dir, "id_links"), last_run
    )
    old_members = materialize(changes.link_changes(None, old_links), "old-members")
    return changes.build_crosswalk(
        old_members, changes.link_changes(old_members, new_links)
    )


def retract_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source_name: str = "ext.partner_feed",
) -> DataFrame:
    """Retract a faulty source from the stored members and return the reassigned or deleted members.

    Builds the keyed table ``members`` from all of ``id_links``, then re-resolves the affected identities
    without the source's rows. Returns id_type, id_value, old_id and new_id, which is null if no other
    row references the identifier. The source is recorded in ``withdrawn_sources`` so that it remains
    excluded in later retractions.
    """
    links = read_table(spark, data_dir, "id_links")
    members = _open_keyed_table(spark, output, "members", MEMBER_KEY)
    sources = _record_withdrawn_source(
        _open_keyed_table(spark, output, "withdrawn_sources", ["source_name"]),
        source_name,
    )
    source_index = sources.index(source_name)
    links_fingerprint = fingerprint_links(links, "source_name")

    def exclude_first_sources(count: int) -> DataFrame:
        return links.filter(
            ~F.col("source_name").isin(sources[:count]).eqNullSafe(True)
        )

    resolve = partial(changes.link_changes, links=exclude_first_sources(source_index))
    batches = [
        members.derive(
            combined_fingerprint(links_fingerprint, sources[:source_index]), -1, resolve
        )
    ]
    for index in range(source_index, len(sources)):
        retract = partial(
            changes.retraction_changes,
            links=exclude_first_sources(index),
            source_name=sources[index],
        )
        batches.append(
            members.derive(
                combined_fingerprint(links_fingerprint, sources[: index + 1]),
                batches[-1],
                retract,
            )
        )
    members.restore(batches[-1])
    id_mapping = _select_identity_ids(members.read(batches[0]), "old_id").join(
        _select_identity_ids(members.read(batches[1]), "new_id"), MEMBER_KEY, "left"
    )
    return id_mapping.filter(~F.col("old_id").eqNullSafe(F.col("new_id")))


def _record_withdrawn_source(
    withdrawn_table: KeyedTable, source_name: str
) -> list[str]:
    """Record a withdrawn source and return all in order. Safe to collect, as each run adds at most one row."""
    last_batch = withdrawn_table.last_batch()
    entry = withdrawn_table.spark.range(
        last_batch + 1, last_batch + 2, numPartitions=1
    ).withColumn("source_name", F.lit(source_name))
    withdrawn_table.derive(
        combined_fingerprint(source_name), last_batch, lambda _: entry
    )
    return [row.source_name for row in sorted(withdrawn_table.read().collect())]


def erase_identities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a verified copy of ``id_links`` with erasure requests applied; return the erased identifiers.

    An erase request in ``id_requests`` covers the whole identity of its identifier. Placeholders in
    ``blocked_ids`` form no edges and are never erased. Returns id_type, id_value, the minimum request_id
    covering the identifier, and link_rows, the number of rows (valid or not) that referenced it.
    """
    links = read_table(spark, data_dir, "id_links")
    requests = read_table(spark, data_dir, "id_requests").filter(
        F.col("request_kind") == "erase"
    )
    erased_ids = erasure.find_identifiers_to_erase(
        links, requests, read_table(spark, data_dir, "blocked_ids")
    )
    erasure.write_links_excluding_erased(
        links,
        erased_ids,
        join_path(output or scratch_path(spark, "erasure"), "id_links"),
    )
    return erased_ids.join(
        erasure.count_referencing_rows(links, erased_ids), "node"
    ).drop("node")


def membership_history(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Build an SCD Type 2 history of identity membership, so that past reports can be reproduced.

    Each date in ``days`` is a snapshot of the links that arrived before it. Returns id_type, id_value,
    valid_from, valid_to (null if current) and identity_id, one row per contiguous membership period.
    """
    periods = build_membership_periods(
        compute_identity_transitions(read_table(spark, data_dir, "id_links"), days)
    )
    return periods.select(*key_parts("node"), "valid_from", "valid_to", "identity_id")


def identity_churn(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Measure identity id churn between snapshots, which determines how often downstream systems must re-key.

    Returns, per snapshot_day, the number of identities; how many were created (only new identifiers),
    merged (several previous identities), or renamed or kept (one previous identity); and
    moved_identifiers, the number of identifiers whose identity_id changed.
    """
    return compute_churn(
        compute_identity_transitions(read_table(spark, data_dir, "id_links"), days),
        days,
    )


def register_node_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Build a registry of unique surrogate node ids from the old links, then extend it with the new links.

    Writes the keyed table ``node_ids``. Ids are consecutive from 1 and immutable, and reruns are
    idempotent. Returns id_type, id_value, node_id, first_seen.
    """
    registry = _open_keyed_table(spark, output, "node_ids", MEMBER_KEY)
    for links in _split_links_at_last_run(
        read_table(spark, data_dir, "id_links"), last_run
    ):
        register_identifiers(registry, links)
    return registry.read()
