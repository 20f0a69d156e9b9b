"""Incremental identity updates when links are added or retracted.

A *stored member table* has the columns id_type, id_value, weight and identity_id. The ``*_changes``
functions return change sets for :meth:`~idweave.sources.keyed_table.KeyedTable.apply`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.functions.identifiers import KEY_SEPARATOR, identifier_key, key_parts
from idweave.operators.identities import (
    derive_identity_id,
    resolve_links,
    enrich_links,
    representative_sort_key,
)
from idweave.operators.links import (
    WEIGHT_FIELDS,
    accepted_links,
    to_keyed_links,
    aggregate_node_weights,
)
from idweave.skew.joins import lookup
from idweave.skew.sieve import BloomFilter
from idweave.sources.keyed_table import DELETED, KeyedTable
from idweave.sources.link_files import ENDPOINT_FIELDS
from idweave.sources.progress import rows_fingerprint
from idweave.sources.scratch import materialize, scratch_scope

MEMBER_KEY = ["id_type", "id_value"]
PROFILE_KEY = ["identity_id"]
STORED_FIELDS = [*MEMBER_KEY, "weight", "identity_id"]


def fingerprint_links(links: DataFrame, *extra_columns: str) -> str:
    """Fingerprint the link rows and columns used by resolution, plus any ``extra_columns``."""
    weight_columns = [name for name in WEIGHT_FIELDS if name in links.columns]
    return rows_fingerprint(
        accepted_links(links).select(*ENDPOINT_FIELDS, *weight_columns, *extra_columns)
    )


def merge_batch(table: KeyedTable, batch_id: int, links: DataFrame) -> None:
    """Idempotently merge a batch of links into a stored member table.

    Reusing a batch id with different links, or passing an unapplied id below the latest, raises
    :class:`~idweave.errors.BatchConflict`. The table stores no pairs, so a batch can merge identities but
    never split one. Thresholds and links with an explicit ``link_weight`` require a full resolution.
    """
    fingerprint = fingerprint_links(links)
    if not table.has_batch(batch_id, fingerprint):
        with scratch_scope(table.spark):
            table.apply(batch_id, link_changes(table.read(), links), fingerprint)


def link_changes(stored: DataFrame | None, links: DataFrame) -> DataFrame:
    """Return the member rows to upsert for new links, matching the result of a full rebuild.

    Each affected stored identity is contracted to a single node, so historical links are not
    needed and the iterative work depends only on the batch size.

    Nearly every batch affects the largest identity. Members that the batch does not reference are aggregated
    map-side to pick a representative, and are rewritten only if their identity id changes. The stored table is
    scanned through Bloom filters, so even a large batch shuffles only the relevant members.
    """
    if "link_weight" in links.columns:
        raise ValueError(
            "a member table keeps no pairs, so it cannot sum link_weight over batches; resolve in full"
        )
    if stored is None:
        return resolve_links(links).select(STORED_FIELDS)
    edges = to_keyed_links(links)
    members = _to_keyed_members(stored).withColumnRenamed("identity_id", "old_id")
    weight_deltas = materialize(
        aggregate_node_weights(edges).withColumnRenamed("weight", "added"),
        "added-weights",
    )
    bloom_matches, unreferenced = BloomFilter(weight_deltas, "node").split(
        members, "node"
    )
    bloom_matches = materialize(
        bloom_matches.join(weight_deltas, "node", "left"), "likely-members"
    )
    existing = bloom_matches.filter("added IS NOT NULL").drop("added")
    unreferenced = unreferenced.unionByName(
        bloom_matches.filter("added IS NULL").drop("added")
    )
    # Identity ids contain no separator, so they can be used as nodes without colliding with identifier keys.
    components = label_components(
        edges.select("src", "dst").union(existing.select("node", "old_id"))
    )
    affected_ids = components.filter(
        ~F.col("node").contains(KEY_SEPARATOR)
    ).withColumnRenamed("node", "old_id")
    referenced = weight_deltas.join(components, "node").join(existing, "node", "left")
    referenced = materialize(
        referenced.withColumn(
            "weight", F.coalesce("weight", F.lit(0)) + F.col("added")
        ),
        "named",
    )
    other_members = (
        BloomFilter(affected_ids, "old_id")
        .passing(unreferenced, "old_id")
        .select("*", *key_parts("node"))
    )
    top_members = (
        other_members.groupBy("old_id")
        .agg(F.min(representative_sort_key()).alias("best"))
        .join(affected_ids, "old_id")
    )
    candidates = referenced.select(
        "component", "weight", *key_parts("node")
    ).unionByName(top_members.select("component", "best.*"))
    new_ids = materialize(
        candidates.groupBy("component").agg(
            derive_identity_id(F.min(representative_sort_key()))
        ),
        "winners",
    )
    is_renamed = ~F.col("identity_id").eqNullSafe(F.col("old_id"))
    id_mapping = lookup(affected_ids, new_ids, "component", "inner").filter(is_renamed)
    id_mapping = materialize(id_mapping.drop("component"), "renames")
    remapped = lookup(
        BloomFilter(id_mapping, "old_id").passing(unreferenced, "old_id"),
        id_mapping,
        "old_id",
        "inner",
    )
    upserts = lookup(referenced, new_ids, "component", "inner").filter(
        is_renamed | (F.col("added") != 0)
    )
    return upserts.select(_stored_columns()).union(remapped.select(_stored_columns()))


def retraction_changes(
    stored: DataFrame, links: DataFrame, source_name: str
) -> DataFrame:
    """Return the member rows to update or delete when one source's rows are retracted from ``links``.

    Only identities that contain a link from that source are resolved again.
    """
    members = _to_keyed_members(stored)
    is_retracted = F.col("source_name").eqNullSafe(source_name)
    referenced = (
        to_keyed_links(links.filter(is_retracted))
        .select(F.col("src").alias("node"))
        .distinct()
    )
    affected_ids = materialize(
        members.join(referenced, "node", "left_semi").select("identity_id").distinct(),
        "touched",
    )
    before = materialize(
        lookup(members, affected_ids, "identity_id", "left_semi"), "touched-members"
    )
    remaining = materialize(
        enrich_links(links.filter(~is_retracted), before).select(*ENDPOINT_FIELDS),
        "remaining",
    )
    after = resolve_links(remaining).select("node", "weight", "identity_id")
    return (
        before.select("node", F.struct("weight", "identity_id").alias("before"))
        .join(after, "node", "left")
        .filter(F.struct("weight", "identity_id") != F.col("before"))
        .select(*_stored_columns(), F.col("identity_id").isNull().alias(DELETED))
    )


def _to_keyed_members(stored: DataFrame) -> DataFrame:
    return stored.select(
        identifier_key("id_type", "id_value").alias("node"), "weight", "identity_id"
    )


def _stored_columns() -> list[Column]:
    """Return the projection that inverts :func:`_to_keyed_members`."""
    return [*key_parts("node"), F.col("weight"), F.col("identity_id")]


def diff_profiles(old_profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Return (identity_id, change_kind, id_map, is_deleted) for the profiles that differ between two runs."""
    before = old_profiles.select(
        *PROFILE_KEY, F.sort_array(F.map_entries("id_map")).alias("before")
    )
    change_kind = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("id_map").isNull(), "delete")
        .when(F.sort_array(F.map_entries("id_map")) != F.col("before"), "update")
    )
    return (
        before.join(new_profiles, PROFILE_KEY, "full")
        .select(
            *PROFILE_KEY,
            change_kind.alias("change_kind"),
            "id_map",
            F.col("id_map").isNull().alias(DELETED),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def build_crosswalk(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (old_id, new_id, old_members, new_members, fate) per stored identity, after :func:`link_changes`."""
    members = stored.select(*MEMBER_KEY, F.col("identity_id").alias("old_id")).join(
        changes, MEMBER_KEY, "full"
    )
    transitions = members.groupBy(
        "old_id", F.coalesce("identity_id", "old_id").alias("new_id")
    ).count()
    transitions = materialize(
        transitions.withColumnRenamed("count", "old_members"), "moves"
    )
    new_identities = transitions.groupBy("new_id").agg(
        F.sum("old_members").alias("new_members"), F.count("old_id").alias("parts")
    )
    status = (
        F.when(F.col("parts") > 1, "merged")
        .when(F.col("old_id") != F.col("new_id"), "renamed")
        .otherwise("kept")
    )
    return lookup(transitions.dropna(), new_identities, "new_id", "inner").select(
        "old_id", "new_id", "old_members", "new_members", status.alias("fate")
    )
