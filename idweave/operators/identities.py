"""Resolve connected components into identities.

An identity is a connected component. Its representative is its minimum member by (priority, value,
type), where the priority defaults to the weight, and its ``identity_id`` is the digest of the
representative's key. Components are computed first and the representative is then selected in a
single aggregation, so the iterative stage never carries weights or compares values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.functions.identifiers import identifier_key, key_digest, key_parts
from idweave.operators.graph import Graph, build_link_edges
from idweave.operators.links import (
    DEFAULT_WEIGHT,
    can_skip_pair_aggregation,
    to_keyed_links,
    aggregate_node_weights,
    build_weighted_edges,
)
from idweave.skew.joins import lookup

MEMBER_FIELDS = ("id_type", "id_value", "identity_id")


def representative_sort_key(priority_col: str = "weight") -> Column:
    """Return the sort key struct whose minimum determines an identity's representative.

    The type is the final tiebreaker, for equal values of different types.
    """
    return F.struct(priority_col, "id_value", "id_type")


def derive_identity_id(representative: Column) -> Column:
    """Derive ``identity_id`` from the representative's :func:`representative_sort_key`."""
    return key_digest(
        identifier_key(representative["id_type"], representative["id_value"])
    ).alias("identity_id")


def label_identifiers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, ``id_type`` and ``id_value`` to nodes that are identifier keys."""
    return label_components(edges, nodes).select("*", *key_parts("node"))


def label_links(
    links: DataFrame, *aggregates: Column, threshold: float = 0
) -> DataFrame:
    """Return each identifier in the links with its weight, component and any additional aggregates.

    Jobs that only group by identity can use this directly and avoid the join in :func:`assign_identity_ids`.
    """
    keyed = to_keyed_links(links)
    if aggregates:
        return label_identifiers(
            aggregate_node_weights(keyed, *aggregates),
            build_link_edges(links, threshold),
        )
    if can_skip_pair_aggregation(links, threshold):
        labelled = label_components(keyed, weight=F.lit(DEFAULT_WEIGHT))
    else:
        labelled = label_components(
            build_weighted_edges(keyed, threshold),
            weight=(F.col("src_weight"), F.col("dst_weight")),
        )
    return labelled.select("*", *key_parts("node"))


def assign_identity_ids(labelled: DataFrame, priority_col: str = "weight") -> DataFrame:
    """Add each component's ``representative`` (its minimum :func:`representative_sort_key`) and ``identity_id``."""
    representatives = labelled.groupBy("component").agg(
        F.min(representative_sort_key(priority_col)).alias("representative")
    )
    return lookup(
        labelled,
        representatives.select("*", derive_identity_id(F.col("representative"))),
        "component",
        "inner",
    )


def resolve_links(links: DataFrame, threshold: float = 0) -> DataFrame:
    """Resolve link rows into identities, returning one row per member.

    Columns: node, weight, component, id_type, id_value, representative, identity_id.
    """
    return assign_identity_ids(label_links(links, threshold=threshold))


def resolve_graph(graph: Graph) -> DataFrame:
    """Resolve any graph as in :func:`resolve_links`. Nodes without a vertex connect others but are not members."""
    return assign_identity_ids(label_components(graph.edges, graph.vertices))


def member_table(members: DataFrame) -> DataFrame:
    """Project resolved members to the output schema: id_type, id_value, weight, identity_id, is_representative."""
    is_representative = (representative_sort_key() == F.col("representative")).alias(
        "is_representative"
    )
    return members.select(
        "id_type", "id_value", "weight", "identity_id", is_representative
    )


def enrich_links(links: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Inner join valid links to ``members`` on the left endpoint, adding the given member ``columns``.

    Without a threshold, both endpoints belong to the same identity, so a single join is enough.
    """
    return lookup(
        to_keyed_links(links),
        members.select(F.col("node").alias("src"), *columns),
        "src",
        "inner",
    )
