"""Split over-merged identities into densely linked communities using affinity clustering.

Every identifier starts as a singleton cluster. At each level a cluster merges with the neighbour
on its heaviest edge, if it has no account yet or if that edge carries more than half of its total
edge weight. Merges are resolved as connected components and the graph is contracted, so the number of
clusters without an account at least halves per level (Bateni et al., "Affinity clustering", 2017).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import symmetrize_edges, drop_self_loops
from idweave.functions.identifiers import ACCOUNT, NAME
from idweave.operators.identities import label_identifiers, assign_identity_ids
from idweave.operators.links import (
    to_keyed_links,
    compute_node_degrees,
    aggregate_pair_weights,
)
from idweave.operators.policies import HUB_DEGREE
from idweave.skew.joins import lookup, lookup_endpoints
from idweave.sources.scratch import materialize, replace_materialized

# Edge weights are scaled to integers so that their sums do not depend on summation order.
_EDGE_WEIGHT_SCALE = 1_000_000


def split_identities(links: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Return (id_type, id_value, identity_id, community_id, is_shared) for every identifier.

    Only identities with multiple accounts or a shared identifier are split. Shared identifiers become
    singleton communities. They are non-account identifiers with a degree of at least ``hub_degree``,
    and names with a degree above one, since these mostly link different people with the same name.
    Community ids are derived in the same way as identity ids.
    """
    pairs = materialize(aggregate_pair_weights(to_keyed_links(links)), "pairs")
    is_account = F.col("id_type") == ACCOUNT
    min_shared_degree = F.when(F.col("id_type") == NAME, 2).otherwise(hub_degree)
    labelled = label_identifiers(compute_node_degrees(pairs), pairs).withColumns(
        {
            "has_account": is_account,
            "is_shared": ~is_account & (F.col("degree") >= min_shared_degree),
        }
    )
    clusters = _cluster_nodes(
        _build_initial_edges(pairs, _find_nodes_to_split(labelled))
    )
    community = F.coalesce(
        F.col("group").cast("string"),
        F.when(F.col("is_shared"), F.col("node")),
        "identity_id",
    )
    community_members = (
        assign_identity_ids(labelled)
        .join(clusters, "node", "left")
        .select(
            "id_type",
            "id_value",
            "weight",
            "is_shared",
            community.alias("component"),
            "identity_id",
        )
        .withColumnRenamed("identity_id", "whole_id")
    )
    return assign_identity_ids(materialize(community_members, "communities")).select(
        "id_type",
        "id_value",
        F.col("whole_id").alias("identity_id"),
        F.col("identity_id").alias("community_id"),
        "is_shared",
    )


def _find_nodes_to_split(labelled: DataFrame) -> DataFrame:
    """Return (node, degree, has_account) for the non-shared members of over-merged identities."""
    is_overmerged = (F.count_if("has_account") > 1) | F.bool_or("is_shared")
    overmerged = (
        labelled.groupBy("component")
        .agg(is_overmerged.alias("is_overmerged"))
        .filter("is_overmerged")
    )
    nodes = lookup(
        labelled.filter(~F.col("is_shared")), overmerged, "component", "left_semi"
    )
    return materialize(nodes.select("node", "degree", "has_account"), "to-split")


def _build_initial_edges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the edges (src, dst, tie, draw, has_account) of the initial graph of singleton clusters.

    Every edge is listed in both directions, with its weight in ``tie`` and a tie-breaker in ``draw``. A
    cluster's self-loop records whether it has an account, and later accumulates its internal edge weight.
    """
    # Affinity grows logarithmically with repeated links and is normalized by the endpoint degrees.
    affinity = F.log2(F.col("link_rows") + 1) / F.sqrt(
        F.col("src_degree") * F.col("dst_degree").cast("double")
    )
    edges = lookup_endpoints(
        drop_self_loops(pairs), nodes.select("node", "degree"), "inner"
    ).select(
        "src",
        "dst",
        F.ceil(affinity * _EDGE_WEIGHT_SCALE).alias("tie"),
        F.xxhash64("src", "dst").alias("draw"),
    )
    self_loops = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), "has_account"
    )
    return materialize(
        symmetrize_edges(edges).unionByName(self_loops, allowMissingColumns=True),
        "ties",
    )


def _cluster_nodes(edges: DataFrame) -> DataFrame:
    """Merge clusters until convergence and return each node's final cluster as (node, group)."""
    levels = []
    merge_targets = _choose_merge_targets(edges)
    while True:
        levels.append(label_components(merge_targets))
        edges = replace_materialized(edges, _contract_graph(edges, levels[-1]), "ties")
        merge_targets = _choose_merge_targets(edges)
        if drop_self_loops(merge_targets).isEmpty():
            break
    # Later levels are the smallest, so compose the mappings in reverse order.
    clusters = levels.pop().toDF("node", "group")
    for level in reversed(levels):
        clusters = lookup(
            level, clusters.toDF("component", "group"), "component", "inner"
        ).select("node", "group")
    return clusters


def _choose_merge_targets(edges: DataFrame) -> DataFrame:
    """Return (src, dst) mapping each cluster to its merge target, or to itself if it has none."""
    heaviest_edge = F.max(
        F.when(F.col("src") != F.col("dst"), F.struct("tie", "draw", "dst"))
    )
    clusters = edges.groupBy("src").agg(
        heaviest_edge.alias("best"),
        F.sum("tie").alias("volume"),
        F.bool_or("has_account").alias("has_account"),
    )
    should_merge = ~F.col("has_account") | (2 * F.col("best.tie") > F.col("volume"))
    return clusters.select(
        "src", F.coalesce(F.when(should_merge, F.col("best.dst")), "src").alias("dst")
    )


def _contract_graph(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Contract each of the ``components`` to a single node and return the next level's edges."""
    return (
        lookup_endpoints(edges, components, "inner")
        .groupBy(
            F.col("src_component").alias("src"), F.col("dst_component").alias("dst")
        )
        .agg(
            F.sum("tie").alias("tie"),
            F.max("draw").alias("draw"),
            F.bool_or("has_account").alias("has_account"),
        )
    )
