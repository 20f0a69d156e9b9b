"""Compute the k-core: the maximal subgraph in which every node has at least k neighbours."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import (
    degrees,
    distinct_pairs,
    induced_subgraph,
    drop_incident_edges,
    union_all,
)
from idweave.algorithms.pieces import partition_remainder
from idweave.kernels.traversal import peel_pieces
from idweave.skew.buckets import per_bucket
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope, replace_materialized


def k_core_edges(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the pairs (src, dst) in the k-core, where k is ``min_degree``.

    Low-degree nodes are peeled using joins; the first iteration removes most of an identity graph.
    Peeling can continue one node at a time for many iterations, so small components are finished within
    tasks, and oversized ones have whole chains pruned at once. The number of join iterations doubles each round.
    """
    with scratch_scope(edges.sparkSession) as save_result:
        pairs = materialize(distinct_pairs(edges), "pairs")
        cores, peel_iterations = [], 1
        while True:
            pairs, converged = _peel_by_joins(pairs, min_degree, peel_iterations)
            if converged:
                cores.append(pairs)
                break
            partitioned = partition_remainder(pairs)
            cores.append(
                per_bucket(
                    partitioned.small, partial(peel_pieces, min_degree), pairs.schema
                )
            )
            if partitioned.oversized is None:
                break
            pairs, peel_iterations = (
                _prune_cascades(partitioned.oversized.select("src", "dst"), min_degree),
                2 * peel_iterations,
            )
        return save_result(union_all(cores), "core")


def _prune_cascades(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Remove each connected group of nodes with degree <= ``min_degree`` if any of them is below that threshold.

    Removing one such node cascades to the whole group, so it is found as a component instead of hop by hop.
    """
    candidates = materialize(
        degrees(pairs).filter(F.col("degree") <= min_degree), "tight"
    )
    components = label_components(induced_subgraph(pairs, candidates), candidates)
    components_to_drop = (
        components.filter(F.col("degree") < min_degree).select("component").distinct()
    )
    nodes_to_drop = materialize(
        lookup(components, components_to_drop, "component", "left_semi"), "fallen"
    )
    return materialize(drop_incident_edges(pairs, nodes_to_drop), "pairs")


def _peel_by_joins(
    pairs: DataFrame, min_degree: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Peel low-degree nodes up to ``max_iterations`` times. Return the remaining pairs and whether peeling converged."""
    edge_count = pairs.count()
    for _ in range(max_iterations):
        retained_nodes = materialize(
            degrees(pairs).filter(F.col("degree") >= min_degree).select("node"),
            "strong",
        )
        pairs = replace_materialized(
            pairs, induced_subgraph(pairs, retained_nodes), "pairs"
        )
        edge_count, previous_count = pairs.count(), edge_count
        if edge_count in (previous_count, 0):
            return pairs, True
    return pairs, False
