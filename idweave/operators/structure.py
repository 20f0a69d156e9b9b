"""Graph analysis of identities: explain membership and detect likely false merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.cores import k_core_edges
from idweave.algorithms.edges import degrees, distinct_pairs, drop_self_loops
from idweave.algorithms.flooding import nearest_labels
from idweave.algorithms.trees import separating_bridges, shortest_path_trees
from idweave.functions.identifiers import (
    ACCOUNT,
    key_digest,
    key_order,
    key_parts,
    pair_parts,
)
from idweave.operators.graph import build_link_edges
from idweave.operators.identities import label_links, representative_sort_key
from idweave.operators.links import to_keyed_links, aggregate_pair_weights
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize


def find_paths_to_representatives(links: DataFrame) -> DataFrame:
    """Return each identifier's identity_id, ``hops`` to its representative, and next hop (via_type, via_value)."""
    components = label_links(links)
    pairs = materialize(distinct_pairs(build_link_edges(links)), "pairs")
    representatives = components.groupBy("component").agg(
        F.min_by("node", representative_sort_key()).alias("node")
    )
    roots = materialize(representatives, "representatives").withColumn(
        "label", key_digest("node")
    )
    trees = shortest_path_trees(pairs, roots, components)
    return trees.select(
        *key_parts("node"),
        F.col("label").alias("identity_id"),
        "hops",
        *key_parts("parent", "via"),
    )


def find_nearest_anchors(links: DataFrame, anchor_type: str = ACCOUNT) -> DataFrame:
    """Return (id_type, id_value, anchor, hops), where anchor is the nearest ``anchor_type`` value, if any."""
    edges = build_link_edges(links)
    components = label_components(edges).select("*", *key_parts("node"))
    anchors = components.filter(F.col("id_type") == anchor_type).withColumn(
        "label", F.col("id_value")
    )
    nearest = nearest_labels(
        materialize(distinct_pairs(edges), "pairs"), anchors, components
    )
    return components.join(nearest, "node", "left").select(
        "id_type", "id_value", F.col("label").alias("anchor"), "hops"
    )


def find_anchor_bridges(links: DataFrame, anchor_type: str = ACCOUNT) -> DataFrame:
    """Find bridge edges whose removal separates ``anchor_type`` identifiers, with the member count on each side."""
    pairs = materialize(
        drop_self_loops(aggregate_pair_weights(to_keyed_links(links))), "pairs"
    )
    components = label_components(pairs, weight=F.lit(1)).select(
        "*", *key_parts("node")
    )
    is_src_first = key_order("src") < key_order("dst")
    return separating_bridges(
        pairs, components, F.col("id_type") == anchor_type
    ).select(
        *pair_parts(),
        "weight",
        F.when(is_src_first, F.col("src_side"))
        .otherwise(F.col("dst_side"))
        .alias("a_members"),
        F.when(is_src_first, F.col("dst_side"))
        .otherwise(F.col("src_side"))
        .alias("b_members"),
    )


def find_k_core_rings(links: DataFrame, min_degree: int) -> DataFrame:
    """Return the identifiers in the k-core (k = ``min_degree``) with their ring_id, core_degree and ring_size."""
    core_edges = k_core_edges(build_link_edges(links), min_degree)
    components = label_components(core_edges, degrees(core_edges))
    ring_stats = components.groupBy("component").agg(
        key_digest(F.min(key_order("node"))["key"]).alias("ring_id"),
        F.count("*").alias("ring_size"),
    )
    return lookup(components, ring_stats, "component", "inner").select(
        *key_parts("node"), "ring_id", F.col("degree").alias("core_degree"), "ring_size"
    )
