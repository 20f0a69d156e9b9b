"""Serving queries over resolved identities: lookups, identifier translation, golden records and link details."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import symmetrize_edges
from idweave.functions.identifiers import ACCOUNT, EMAIL, NAME, PHONE, key_type
from idweave.functions.link_details import label_tags, string_entries
from idweave.operators.identities import (
    derive_identity_id,
    label_links,
    enrich_links,
    representative_sort_key,
)
from idweave.operators.links import to_keyed_links
from idweave.operators.profiles import explode_profiles
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

GOLDEN_FIELDS = {
    "account_no": ACCOUNT,
    "phone": PHONE,
    "email": EMAIL,
    "full_name": NAME,
}


def lookup_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add identity_id, members and id_type_list to requests (id_type, id_value); null, 0 and [] if unmatched."""
    join_keys = ["id_type", "id_value"]
    values_by_type = explode_profiles(profiles)
    index = values_by_type.select(
        "identity_id", "id_type", F.explode("id_values").alias("id_value")
    )
    # Filter the index to the requested keys first to avoid shuffling it for a small batch of requests.
    matches = materialize(
        index.join(requests.select(join_keys).distinct(), join_keys, "left_semi"),
        "hits",
    )
    summaries = (
        values_by_type.join(
            matches.select("identity_id").distinct(), "identity_id", "left_semi"
        )
        .groupBy("identity_id")
        .agg(
            F.sum(F.size("id_values")).alias("members"),
            F.sort_array(F.collect_set("id_type")).alias("id_type_list"),
        )
    )
    return lookup(
        requests, lookup(matches, summaries, "identity_id", "inner"), join_keys
    ).withColumns(
        {
            "members": F.coalesce("members", F.lit(0)),
            "id_type_list": F.coalesce("id_type_list", F.array()),
        }
    )


def translate(links: DataFrame, from_type: str, to_type: str) -> DataFrame:
    """Map each ``from_type`` identifier to the top-ranked ``to_type`` identifier in the same identity.

    Returns (from_value, to_value, candidates). Candidates are ranked by most direct links, then highest
    weight, then lowest value. Those without a direct link rank the same for all members, so a fallback
    is computed once per identity, avoiding a cross join between the two types.
    """
    labelled = label_links(links)
    sort_key = F.struct((-F.col("weight")).alias("rarity"), "id_value")
    candidates = labelled.filter(F.col("id_type") == to_type).select(
        "node", "component", sort_key.alias("merit")
    )
    fallbacks = candidates.groupBy("component").agg(
        F.min("merit").alias("merit"), F.count("*").alias("candidates")
    )
    edges = symmetrize_edges(to_keyed_links(links).select("src", "dst"))
    edges = edges.filter((key_type("src") == from_type) & (key_type("dst") == to_type))
    direct_matches = (
        lookup(
            edges,
            candidates.select(F.col("node").alias("dst"), "merit"),
            "dst",
            "inner",
        )
        .groupBy(F.col("src").alias("node"), "merit")
        .count()
        .groupBy("node")
        .agg(
            F.min_by("merit.id_value", F.struct(-F.col("count"), "merit")).alias(
                "linked_value"
            )
        )
    )
    sources = lookup(
        labelled.filter(F.col("id_type") == from_type), fallbacks, "component"
    )
    return sources.join(direct_matches, "node", "left").select(
        F.col("id_value").alias("from_value"),
        F.coalesce("linked_value", "merit.id_value").alias("to_value"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def build_golden_records(
    links: DataFrame, fields: Mapping[str, str] = GOLDEN_FIELDS
) -> DataFrame:
    """Build one row per identity with the most recently seen value of each field's identifier type."""
    labelled = label_links(
        links,
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    recency_key = F.struct((-F.unix_micros("last_seen")).alias("age"), "id_value")
    latest_values = [
        F.min(F.when(F.col("id_type") == id_type, recency_key))["id_value"].alias(name)
        for name, id_type in fields.items()
    ]
    return (
        labelled.groupBy("component")
        .agg(
            derive_identity_id(F.min(representative_sort_key())),
            *latest_values,
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("*").alias("members"),
        )
        .drop("component")
    )


def count_tags(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count links per identity and tag, returning (identity_id, tag, link_rows)."""
    tagged_links = enrich_links(
        links.filter(F.col("link_label") != ""), members, "identity_id"
    )
    tags = tagged_links.select(
        "identity_id", F.explode(label_tags("link_label")).alias("tag")
    )
    return tags.groupBy("identity_id", "tag").agg(F.count("*").alias("link_rows"))


def get_latest_attributes(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return each JSON attribute's latest value as (identity_id, attribute_name, attribute_value, distinct_values).

    Feeds generate their JSON from templates, and parsing costs more than joining, so each distinct
    payload is parsed once. Links carry only the payload's digest through the joins.
    """
    digest = F.unhex(F.sha2("extra_json", 224)).alias("json_digest")
    json_links = links.filter(F.col("extra_json") != "").select("*", digest)
    parsed = (
        json_links.select("extra_json")
        .distinct()
        .select(digest, string_entries("extra_json").alias("entries"))
    )
    enriched = enrich_links(json_links, members, "identity_id").select(
        "identity_id", "arrived_at", "json_digest"
    )
    return (
        lookup(
            enriched,
            materialize(parsed, "parsed-json"),
            "json_digest",
            "inner",
            keyed_like=json_links,
        )
        .select("identity_id", "arrived_at", F.inline("entries"))
        .groupBy("identity_id", F.col("name").alias("attribute_name"), "value")
        .agg((-F.unix_micros(F.max("arrived_at"))).alias("age"))
        .groupBy("identity_id", "attribute_name")
        .agg(
            F.min(F.struct("age", "value"))["value"].alias("attribute_value"),
            F.count("*").alias("distinct_values"),
        )
    )


def sample_links(links: DataFrame, members: DataFrame, id_prefix: str) -> DataFrame:
    """Sample whole identities deterministically, returning all links of those whose ID starts with ``id_prefix``."""
    return enrich_links(
        links, members.filter(F.col("identity_id").startswith(id_prefix)), "identity_id"
    )
