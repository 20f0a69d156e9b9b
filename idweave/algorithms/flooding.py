"""Label propagation along edges.

A node's label is chosen by one of two policies: the *nearest* label, with ties broken by the minimum
(a multi-source breadth-first search), or the *minimum* label that reaches it within a hop limit.

Small components are processed within tasks. An oversized component is usually connected through hubs: once
a few join-based hops have passed them, the remainder splits into small components. Anything still oversized
is handled by :mod:`idweave.algorithms.folding`, so that long chains do not cost one Spark job per edge.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import (
    symmetrize_edges,
    drop_incident_edges,
    orient_edges,
    union_all,
)
from idweave.algorithms.folding import PropagationPolicy, propagate_with_elimination
from idweave.algorithms.pieces import (
    PartitionedGraph,
    partition_by_component,
    partition_graph,
    partition_remainder,
    top_hub_per_component,
    assign_components,
    degrees_with_component,
)
from idweave.kernels.traversal import flood_pieces
from idweave.settings import min_split_rows
from idweave.skew.buckets import per_bucket
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope

NO_LIMIT = sys.maxsize

# Maximum number of join-based hops before oversized components are partitioned again.
_MAX_JOIN_HOPS = 6
# The search is considered past the hubs once the frontier has shrunk from its peak by this factor.
_FRONTIER_SHRINK_FACTOR = 4


def nearest_labels(
    pairs: DataFrame,
    seeds: DataFrame,
    components: DataFrame | None = None,
    max_hops: int = NO_LIMIT,
) -> DataFrame:
    """Return (node, label, hops) with the nearest label for every node reachable from a seed (node, label).

    Pass ``components`` (node, component) to avoid recomputing them; it must include all seeds.
    """
    with scratch_scope(pairs.sparkSession) as save_result:
        policy = PropagationPolicy(max_hops, keep_first=True)
        partitioned = _initial_partition(pairs, seeds, components)
        results = [_propagate_locally(partitioned.small, 0, policy)]
        if partitioned.oversized is not None:
            edges, seeds = _split_edges_and_seeds(
                partitioned.oversized.drop("component"), 0
            )
            *visited_layers, frontier = _bfs_layers_by_joins(
                edges, seeds, min(_MAX_JOIN_HOPS, max_hops)
            )
            results.extend(visited_layers)
            if not frontier.isEmpty():
                remaining_edges = (
                    drop_incident_edges(edges, union_all(visited_layers))
                    if visited_layers
                    else edges
                )
                results.extend(
                    _propagate_remainder(
                        _combine_edges_and_seeds(remaining_edges, frontier),
                        len(visited_layers),
                        policy,
                    )
                )
        return save_result(union_all(results), "labels")


def hops_from_roots(
    pairs: DataFrame, roots: DataFrame, components: DataFrame, max_hops: int = NO_LIMIT
) -> DataFrame:
    """Return (node, component, hops) with each node's distance from its component's single root (node, component)."""
    seeds = roots.select("node", F.col("component").alias("label"))
    return nearest_labels(pairs, seeds, components, max_hops).withColumnRenamed(
        "label", "component"
    )


def min_labels(pairs: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Like :func:`nearest_labels`, but return the minimum label among the seeds within ``max_hops``.

    Each smaller label that reaches a hub would have to be propagated through its whole component again.
    To avoid this, paths through an oversized component's top hub are resolved first and the hub is removed.
    """
    with scratch_scope(pairs.sparkSession) as save_result:
        policy = PropagationPolicy(max_hops, keep_first=False)
        partitioned = _initial_partition(pairs, seeds, None)
        labels = _propagate_locally(partitioned.small, 0, policy)
        if partitioned.oversized is not None:
            edges, seeds = _split_edges_and_seeds(partitioned.oversized, 0)
            nodes = degrees_with_component(edges)
            hubs = materialize(top_hub_per_component(nodes), "hubs")
            candidates = _propagate_remainder(
                _combine_edges_and_seeds(drop_incident_edges(edges, hubs), seeds),
                0,
                policy,
            )
            if not hubs.isEmpty():
                candidates.append(
                    _min_labels_via_hubs(
                        hops_from_roots(edges, hubs, nodes, max_hops), seeds, max_hops
                    )
                )
            labels = labels.unionByName(
                _min_candidate_per_node(candidates, "label", "hops")
            )
        return save_result(labels, "labels")


def neighbour_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (node, label) for every label held by a direct neighbour of the node."""
    src_labels = labels.select(F.col("node").alias("src"), "label")
    messages = lookup(
        symmetrize_edges(edges.select("src", "dst")), src_labels, "src", "inner"
    )
    return messages.select(F.col("dst").alias("node"), "label")


def _combine_edges_and_seeds(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Union edges and seeds into one DataFrame (src, dst, label) so they are partitioned and shuffled together."""
    seeds = seeds.select(F.col("node").alias("src"), "label")
    return pairs.select("src", "dst").unionByName(seeds, allowMissingColumns=True)


def _split_edges_and_seeds(
    combined: DataFrame, start_hop: int
) -> tuple[DataFrame, DataFrame]:
    """Reverse :func:`_combine_edges_and_seeds`, setting the seeds' ``hops`` to ``start_hop``."""
    is_seed = F.col("dst").isNull()
    seeds = (
        combined.filter(is_seed)
        .drop("dst")
        .withColumnRenamed("src", "node")
        .withColumn("hops", F.lit(start_hop))
    )
    return combined.filter(~is_seed).drop("label"), seeds


def _initial_partition(
    pairs: DataFrame, seeds: DataFrame, components: DataFrame | None
) -> PartitionedGraph:
    combined = _combine_edges_and_seeds(pairs, seeds)
    return (
        partition_graph(materialize(combined, "flood-rows"))
        if components is None
        else partition_by_component(assign_components(combined, components))
    )


def _propagate_locally(
    small_components: DataFrame, start_hop: int, policy: PropagationPolicy
) -> DataFrame:
    column_types = dict(small_components.dtypes)
    schema = f"node {column_types['src']}, label {column_types['label']}, hops int"
    labels = per_bucket(
        small_components,
        partial(flood_pieces, policy.max_hops - start_hop, policy.keep_first),
        schema,
    )
    return labels.withColumn("hops", F.col("hops") + start_hop)


def _propagate_remainder(
    combined: DataFrame, start_hop: int, policy: PropagationPolicy
) -> list[DataFrame]:
    """Return (node, label, hops) DataFrames for the remainder of the oversized components after ``start_hop`` hops."""
    partitioned = partition_remainder(combined)
    results = [_propagate_locally(partitioned.small, start_hop, policy)]
    if partitioned.oversized is not None:
        edges, seeds = _split_edges_and_seeds(
            partitioned.oversized.drop("component"), start_hop
        )
        results.append(
            propagate_with_elimination(
                orient_edges(edges).withColumn("length", F.lit(1)), seeds, policy
            )
        )
    return results


def _bfs_layers_by_joins(
    edges: DataFrame, seeds: DataFrame, max_hops: int
) -> list[DataFrame]:
    """Return the BFS layers starting from the seeds, stopping after ``max_hops`` or once the frontier shrinks enough.

    In an undirected graph, a layer only has neighbours in itself and its adjacent layers. Each hop
    therefore shuffles just two layers and the candidate labels, rather than all visited nodes.
    """
    layers = [materialize(_min_candidate_per_node([seeds], "hops", "label"), "layer")]
    peak_size = 0
    for hop in range(max_hops):
        frontier_size = layers[-1].count()
        if not frontier_size or _has_frontier_shrunk(edges, frontier_size, peak_size):
            break
        candidates = neighbour_labels(edges, layers[-1]).withColumn(
            "hops", F.lit(hop + 1)
        )
        nearest = _min_candidate_per_node([*layers[-2:], candidates], "hops", "label")
        layers.append(materialize(nearest.filter(F.col("hops") > hop), "layer"))
        peak_size = max(peak_size, frontier_size)
    return layers


def _min_labels_via_hubs(
    hub_distances: DataFrame, seeds: DataFrame, max_hops: int
) -> DataFrame:
    """Return (node, label, hops) with the minimum label that reaches each node through its hub within ``max_hops``.

    A node h hops from the hub gets the minimum seed label within ``max_hops`` - h hops of the hub.
    This needs one row per component and distance, so each window partition has at most ``max_hops`` + 1 rows.
    """
    distance_window = Window.partitionBy("component").orderBy("hops")
    best_by_radius = (
        hub_distances.join(seeds.select("node", "label"), "node", "left")
        .groupBy("component", "hops")
        .agg(F.min("label").alias("label"))
        .withColumn(
            "best",
            F.min(F.when(F.col("label").isNotNull(), F.struct("label", "hops"))).over(
                distance_window
            ),
        )
    )
    best_by_radius = materialize(
        best_by_radius.select("component", F.col("hops").alias("radius"), "best"),
        "hub-reach",
    )
    depths = best_by_radius.groupBy("component").agg(F.max("radius").alias("depth"))
    radius = F.least(max_hops - F.col("hops"), F.col("depth")).cast("int")
    nodes_with_radius = lookup(hub_distances, depths, "component", "inner").withColumn(
        "radius", radius
    )
    return lookup(
        nodes_with_radius, best_by_radius.dropna(), ["component", "radius"], "inner"
    ).select("node", "best.label", (F.col("best.hops") + F.col("hops")).alias("hops"))


def _has_frontier_shrunk(edges: DataFrame, frontier_size: int, peak_size: int) -> bool:
    return peak_size >= max(
        min_split_rows(edges.sparkSession), _FRONTIER_SHRINK_FACTOR * frontier_size
    )


def _min_candidate_per_node(candidates: list[DataFrame], *order_by: str) -> DataFrame:
    """Return the minimum candidate (node, label, hops) per node, ordered by the ``order_by`` columns."""
    best = (
        union_all(candidates)
        .groupBy("node")
        .agg(F.min(F.struct(*order_by)).alias("best"))
    )
    return best.select("node", "best.label", "best.hops")
