"""Audit reports on identifiers and identities, for detecting false merges and their causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.components import find_components
from idweave.algorithms.edges import symmetrize_edges
from idweave.functions.dates import parse_day, utc_day
from idweave.functions.identifiers import (
    ACCOUNT,
    is_complete,
    key_parts,
    key_type,
    key_value,
)
from idweave.operators.graph import build_link_edges
from idweave.operators.identities import (
    derive_identity_id,
    label_identifiers,
    representative_sort_key,
)
from idweave.operators.links import (
    to_keyed_links,
    compute_node_degrees,
    aggregate_pair_weights,
)
from idweave.operators.policies import get_blocked_nodes
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize


def find_highest_degree_identifiers(
    links: DataFrame, block_list: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-degree identifiers of each type, flagging those already blocked.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole type.
    """
    nodes = compute_node_degrees(aggregate_pair_weights(to_keyed_links(links))).select(
        "*", *key_parts("node")
    )
    degree_window = Window.partitionBy("id_type").orderBy(
        F.desc("degree"), F.desc("weight"), "id_value"
    )
    top_nodes = nodes.withColumn("hub_rank", F.row_number().over(degree_window)).filter(
        F.col("hub_rank") <= top_n
    )
    blocked = get_blocked_nodes(block_list).withColumn("listed", F.lit(True))
    return top_nodes.join(blocked, "node", "left").select(
        "id_type",
        "id_value",
        "hub_rank",
        "degree",
        "weight",
        F.col("listed").isNotNull().alias("is_blocked"),
    )


def compute_size_histogram(links: DataFrame) -> DataFrame:
    """Return (members, identities, link_rows) per identity size. Each link row adds two mentions to one identity."""
    members = find_components(to_keyed_links(links), weight=F.lit(1))
    sizes = members.groupBy("component").agg(
        F.count("*").alias("members"), F.sum("weight").alias("mentions")
    )
    return sizes.groupBy("members").agg(
        F.count("*").alias("identities"), F.expr("sum(mentions) div 2 AS link_rows")
    )


def find_overmerged(links: DataFrame, unique_type: str = ACCOUNT) -> DataFrame:
    """Find identities with multiple ``unique_type`` members, and the identifier that most likely caused each merge."""
    pairs = materialize(aggregate_pair_weights(to_keyed_links(links)), "pairs")
    is_unique_type = F.col("id_type") == unique_type
    suspect_sort_key = F.struct(
        (-F.col("degree")).alias("innocence"), "id_type", "id_value"
    )
    return (
        label_identifiers(compute_node_degrees(pairs), pairs)
        .groupBy("component")
        .agg(
            derive_identity_id(F.min(representative_sort_key())),
            F.count_if(is_unique_type).alias("accounts"),
            F.count("*").alias("members"),
            F.min(F.when(~is_unique_type, suspect_sort_key)).alias("suspect"),
        )
        .filter(F.col("accounts") > 1)
        .select(
            "identity_id",
            "accounts",
            "members",
            F.col("suspect.id_type").alias("suspect_type"),
            F.col("suspect.id_value").alias("suspect_value"),
            (-F.col("suspect.innocence")).alias("suspect_degree"),
        )
    )


def compute_match_rates(links: DataFrame) -> DataFrame:
    """For each ordered pair of types, compute how many identifiers of the first type map to the second.

    Identities are first aggregated by type signature. Type pairs are then exploded per distinct
    signature, which has low cardinality, rather than per identity or member.
    """
    members = find_components(build_link_edges(links)).select(
        "component", *key_parts("node")
    )
    counts = members.groupBy("component", "id_type").count()
    by_identity = counts.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("id_type", "count"))).alias("counts")
    )
    type_signature = F.transform(
        "counts", lambda entry: F.struct(entry["id_type"], entry["count"] == 1)
    )
    by_signature = (
        by_identity.select(type_signature.alias("mix"), F.inline("counts"))
        .groupBy("mix", F.col("id_type").alias("from_type"))
        .agg(F.sum("count").alias("count"))
    )
    type_pairs = (
        by_signature.select(
            "from_type", "count", F.inline("mix").alias("to_type", "is_single")
        )
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("count").alias("translatable"),
            F.sum(F.when(F.col("is_single"), F.col("count")).otherwise(0)).alias(
                "unambiguous"
            ),
        )
    )
    # Every identifier maps to its own type, so the self-pair holds the type's total.
    return (
        type_pairs.withColumn(
            "identifiers", F.max("translatable").over(Window.partitionBy("from_type"))
        )
        .filter(F.col("from_type") != F.col("to_type"))
        .select("from_type", "to_type", "identifiers", "translatable", "unambiguous")
        .withColumn("match_rate", F.col("translatable") / F.col("identifiers"))
    )


def find_vertex_id_collisions(vertices: DataFrame) -> DataFrame:
    """Return the identifiers that share a ``vertex_id`` with another identifier, with their summed weights."""
    identifiers = vertices.filter(is_complete("id_type", "id_value")).groupBy(
        "vertex_id", "id_type", "id_value"
    )
    identifiers = materialize(
        identifiers.agg(F.sum("weight").alias("weight")), "named-ids"
    )
    collisions = (
        identifiers.groupBy("vertex_id")
        .agg(F.count("*").alias("identifiers"))
        .filter(F.col("identifiers") > 1)
    )
    return lookup(
        identifiers, materialize(collisions, "shared-ids"), "vertex_id", "inner"
    )


def find_ownership_changes(
    links: DataFrame, quiet_days: int, owner_type: str = ACCOUNT
) -> DataFrame:
    """Find identifiers whose newest owner was first seen at least ``quiet_days`` after all others were last seen.

    A link is dated by its ``link_date``, or by its arrival date if ``link_date`` is invalid or later.
    Each owner is compared only with the newest, which avoids a pairwise join on widely shared identifiers.
    """
    day = F.least(parse_day("link_date"), utc_day("arrived_at")).alias("day")
    ownership_periods = (
        symmetrize_edges(to_keyed_links(links).select("src", "dst", day))
        .filter((key_type("src") != owner_type) & (key_type("dst") == owner_type))
        .groupBy(F.col("src").alias("node"), key_value("dst").alias("owner"))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    ownership_periods = materialize(ownership_periods, "tenures")
    newest_owners = ownership_periods.groupBy("node").agg(
        F.max(F.struct("first_day", "owner")).alias("newest"),
        F.count("*").alias("owners"),
    )
    return (
        lookup(ownership_periods, newest_owners.filter("owners > 1"), "node", "inner")
        .filter(F.col("owner") != F.col("newest.owner"))
        .groupBy("node", "newest", "owners")
        .agg(F.max(F.struct("last_day", "owner")).alias("previous"))
        .filter(F.datediff("newest.first_day", "previous.last_day") >= quiet_days)
        .select(
            *key_parts("node"),
            F.col("previous.owner").alias("previous_owner"),
            F.col("previous.last_day").alias("released_on"),
            F.col("newest.owner").alias("new_owner"),
            F.col("newest.first_day").alias("taken_on"),
            "owners",
        )
    )
