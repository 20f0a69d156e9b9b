"""Identity resolution policies that control which links are used and how representatives are selected.

Each resolver takes link rows without custom weights and returns members in the same form as
:func:`~idweave.operators.identities.resolve_links`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import induced_subgraph, drop_incident_edges, scope_nodes
from idweave.functions.dates import UNDATED, parse_day
from idweave.functions.identifiers import identifier_key, key_parts, usable_key
from idweave.functions.spellings import normalize_text, normalize_value
from idweave.operators.identities import (
    label_identifiers,
    label_links,
    assign_identity_ids,
    resolve_links,
)
from idweave.operators.links import (
    DEFAULT_WEIGHT,
    to_keyed_links,
    compute_node_degrees,
    aggregate_pair_weights,
    weight_column,
)
from idweave.operators.reviews import get_latest_verdicts
from idweave.skew.joins import lookup, lookup_endpoints
from idweave.sources.scratch import materialize

HUB_DEGREE = 10
_UNLISTED_RANK = 2**63 - 1


def get_blocked_nodes(blocklist: DataFrame) -> DataFrame:
    """Return the distinct keys of a blocklist (id_type, id_value) as ``node``, ignoring incomplete entries."""
    return blocklist.select(usable_key().alias("node")).dropna().distinct()


def label_unblocked(links: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Label unblocked identifiers with components. Links with one blocked endpoint still add weight to the other."""
    weights = (
        weight_column(links, name).alias(name)
        for name in ("left_weight", "right_weight")
    )
    blocked = get_blocked_nodes(blocklist).withColumn("blocked", F.lit(True))
    flagged = lookup_endpoints(
        to_keyed_links(links).select("src", "dst", *weights), blocked
    )
    # A link with one blocked endpoint becomes a self-loop on the other, avoiding a separate shuffle for the weights.
    edges = flagged.filter("src_blocked IS NULL OR dst_blocked IS NULL").selectExpr(
        "if(src_blocked, dst, src) AS src",
        "if(dst_blocked, src, dst) AS dst",
        "if(src_blocked, 0, left_weight) AS src_weight",
        "if(dst_blocked, 0, right_weight) AS dst_weight",
    )
    labelled = label_components(
        edges, weight=(F.col("src_weight"), F.col("dst_weight"))
    )
    return labelled.select("node", "weight", "component", *key_parts("node"))


def resolve_unblocked(links: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Resolve identities, excluding blocklisted placeholder identifiers from both matching and membership."""
    return assign_identity_ids(label_unblocked(links, blocklist))


def resolve_excluding_hubs(links: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Resolve identities, ignoring links to identifiers whose degree is at least ``hub_degree`` (``is_hub``)."""
    pairs = materialize(aggregate_pair_weights(to_keyed_links(links)), "pairs")
    nodes = materialize(
        compute_node_degrees(pairs).withColumn("is_hub", F.col("degree") >= hub_degree),
        "degrees",
    )
    hubs = materialize(nodes.filter("is_hub").select("node"), "hubs")
    return assign_identity_ids(
        label_identifiers(nodes, drop_incident_edges(pairs, hubs))
    )


def resolve_with_normalization(links: DataFrame) -> DataFrame:
    """Resolve identities on normalized identifiers; ``spellings`` counts the distinct raw variants of each."""
    column_exprs = {}
    for side in ("left", "right"):
        id_type = f"{side}_type"
        id_value = f"{side}_value"
        column_exprs[f"{side}_raw"] = identifier_key(id_type, id_value)
        column_exprs[id_type], column_exprs[id_value] = normalize_text(
            id_type
        ), normalize_value(id_type, id_value)
    keyed = to_keyed_links(links.withColumns(column_exprs)).select(
        "src", "dst", "left_raw", "right_raw"
    )
    # Normalization is expensive, so materialize it. Most values are unchanged, so store only raw keys that differ.
    changed_raw_keys = {
        "left_raw": F.nullif("left_raw", "src"),
        "right_raw": F.nullif("right_raw", "dst"),
    }
    keyed = materialize(keyed.withColumns(changed_raw_keys), "respelled")
    variants = keyed.select(
        F.stack(F.lit(2), "src", "left_raw", "dst", "right_raw").alias("node", "raw")
    )
    nodes = (
        variants.groupBy("node", "raw")
        .count()
        .groupBy("node")
        .agg(
            (F.sum("count") * DEFAULT_WEIGHT).alias("weight"),
            F.count("*").alias("spellings"),
        )
    )
    return assign_identity_ids(label_identifiers(nodes, keyed))


def resolve_period(links: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Resolve identities from links within an inclusive date range. Undated links are always included."""
    in_period = parse_day("link_date").between(start_date, end_date)
    return resolve_links(links.filter((F.col("link_date") == UNDATED) | in_period))


def resolve_groups(links: DataFrame, group_col: str) -> DataFrame:
    """Resolve identities independently for each value of ``group_col``, in a single run.

    The group is part of the node key rather than a partition key, so a dominant group does not cause skew.
    """
    keyed = scope_nodes(to_keyed_links(links), group_col, "src", "dst")
    labelled = label_components(keyed, weight=F.lit(DEFAULT_WEIGHT))
    return assign_identity_ids(
        labelled.select(
            "*", F.col("node.scope").alias(group_col), *key_parts("node.key")
        )
    )


def resolve_by_rank(links: DataFrame, type_ranks: DataFrame) -> DataFrame:
    """Resolve identities using the member with the lowest ``type_rank`` as representative; unranked types sort last."""
    ranked = lookup(
        label_links(links), type_ranks.select("id_type", "type_rank"), "id_type"
    )
    return assign_identity_ids(
        ranked.withColumn("type_rank", F.coalesce("type_rank", F.lit(_UNLISTED_RANK))),
        "type_rank",
    )


def resolve_by_first_seen(links: DataFrame) -> DataFrame:
    """Resolve identities using the earliest member (``first_seen``) as representative, so merges keep the older ID."""
    return assign_identity_ids(
        label_links(links, F.min("arrived_at").alias("first_seen")), "first_seen"
    )


def resolve_with_review_overrides(links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Resolve identities after linking confirmed pairs of known identifiers and removing rejected direct links."""
    pairs = materialize(aggregate_pair_weights(to_keyed_links(links)), "pairs")
    nodes = materialize(compute_node_degrees(pairs).select("node", "weight"), "nodes")
    verdicts = materialize(get_latest_verdicts(reviews), "verdicts")
    retained = pairs.join(
        verdicts.filter(~F.col("same_person")), ["src", "dst"], "left_anti"
    )
    confirmed = induced_subgraph(verdicts.filter("same_person"), nodes)
    return assign_identity_ids(
        label_identifiers(
            nodes, retained.select("src", "dst").union(confirmed.select("src", "dst"))
        )
    )
