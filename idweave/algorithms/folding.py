"""Label propagation over graphs with long chains, in a number of steps logarithmic in the chain length.

Edges are weighted by ``length``. Each *elimination round* removes an independent set of low-degree
nodes and connects each removed node's neighbours with shortcut edges as long as the path through it.
This preserves all distances and shrinks every chain, ladder or tree by a constant fraction. Seeds on
removed nodes move to their neighbours. The remaining graph is solved within tasks, or with joins if
it is still oversized. Eliminated nodes are then labelled from their neighbours, in reverse round order.

A *candidate* (node, label, hops) records that a label reaches a node in that number of hops.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import (
    symmetrize_edges,
    degrees,
    drop_incident_edges,
    union_all,
)
from idweave.algorithms.pieces import partition_remainder
from idweave.kernels.traversal import settle_pieces
from idweave.settings import max_subgraph_rows
from idweave.skew.buckets import per_bucket
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

_MAX_ELIMINATION_DEGREE = 4
# If a round would eliminate fewer nodes than this, there are no chains left to shorten.
_MIN_ELIMINATED = 4
# Maximum number of elimination rounds per doubling of the longest relevant path.
_ELIMINATIONS_PER_DOUBLING = 3
_ELIMINATION_HOP_THRESHOLD = 8
_STEPS_PER_COMPACTION = 16


class PropagationPolicy(NamedTuple):
    """Policy for selecting which candidates within ``max_hops`` to keep.

    With ``keep_first``, keep each node's nearest candidate, breaking ties by smallest label. Otherwise, keep
    each candidate whose label is smaller than all others at the same or fewer hops: at most ``max_hops`` + 1 per node.
    """

    max_hops: int
    keep_first: bool

    def winners(self, *candidates: DataFrame) -> DataFrame:
        """Return the distinct candidates selected by this policy."""
        in_range = union_all(candidates).filter(F.col("hops") <= self.max_hops)
        if self.keep_first:
            nearest = in_range.groupBy("node").agg(
                F.min(F.struct("hops", "label")).alias("best")
            )
            return nearest.select("node", "best.label", "best.hops")
        preceding = (
            Window.partitionBy("node")
            .orderBy("hops")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        min_labels = in_range.groupBy("node", "hops").agg(F.min("label").alias("label"))
        with_previous_min = min_labels.withColumn(
            "rival", F.min("label").over(preceding)
        )
        return with_previous_min.filter("rival IS NULL OR label < rival").select(
            "node", "label", "hops"
        )


def propagate_with_elimination(
    edges: DataFrame, seeds: DataFrame, policy: PropagationPolicy
) -> DataFrame:
    """Propagate seed labels under ``policy`` over distinct edges (src, dst, length) with ``src < dst``."""
    rows = materialize(
        _combine_edges_and_seeds(edges, policy.winners(seeds)), "unfolded-rows"
    )
    rounds = []
    row_count = rows.count()
    for i in range(
        _ELIMINATIONS_PER_DOUBLING
        * min(row_count, policy.max_hops // _ELIMINATION_HOP_THRESHOLD).bit_length()
    ):
        if row_count <= max_subgraph_rows(rows.sparkSession):
            break
        edges, seeds = _split_edges_and_seeds(rows)
        eliminated = materialize(_independent_low_degree_nodes(edges, i), "fold")
        if eliminated.count() < _MIN_ELIMINATED:
            break
        eliminated_seeds = seeds.join(eliminated, "node", "left_semi")
        propagated_seeds = _propagate_step(
            eliminated_seeds, eliminated.select("node", F.inline("ways"))
        )
        seeds = policy.winners(
            seeds.join(eliminated, "node", "left_anti"), propagated_seeds
        )
        edges = _eliminate_nodes(edges, eliminated).filter(
            F.col("length") <= policy.max_hops
        )
        rows = materialize(_combine_edges_and_seeds(edges, seeds), "folded-rows")
        row_count = rows.count()
        rounds.append((eliminated, eliminated_seeds))

    labels = _propagate_to_convergence(rows, policy)
    for eliminated, eliminated_seeds in reversed(rounds):
        in_arcs = eliminated.select("node", F.inline("ways")).toDF(
            "next", "node", "length"
        )
        labels.append(
            materialize(
                policy.winners(
                    eliminated_seeds, _propagate_step(union_all(labels), in_arcs)
                ),
                "unfolded",
            )
        )
    return union_all(labels)


def _independent_low_degree_nodes(edges: DataFrame, random_seed: int) -> DataFrame:
    """Return (node, ways): adjacency lists of low-degree nodes that precede all such neighbours in a random order."""
    low_degree_nodes = (
        degrees(edges).filter(F.col("degree") <= _MAX_ELIMINATION_DEGREE).select("node")
    )
    arcs = lookup(_arcs(edges), low_degree_nodes, "node", "left_semi")
    # A tie excludes both neighbours, so adjacent nodes are never eliminated in the same round.
    node_rank, next_rank = (
        F.xxhash64(F.lit(random_seed), endpoint) for endpoint in ("node", "next")
    )
    excluded = arcs.filter(node_rank <= next_rank).selectExpr("next AS node")
    adjacency = arcs.groupBy("node").agg(
        F.collect_list(F.struct("next", "length")).alias("ways")
    )
    return adjacency.join(excluded.distinct(), "node", "left_anti")


def _eliminate_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each of ``nodes`` with shortcut edges between its neighbours, of which it has at most four."""
    arc_pairs = nodes.select("ways", F.explode("ways").alias("one")).select(
        "one", F.explode("ways").alias("other")
    )
    shortcuts = arc_pairs.filter("one.next < other.next").selectExpr(
        "one.next", "other.next", "one.length + other.length"
    )
    return (
        drop_incident_edges(edges, nodes)
        .union(shortcuts)
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def _arcs(edges: DataFrame) -> DataFrame:
    return symmetrize_edges(edges.select("src", "dst", "length")).toDF(
        "node", "next", "length"
    )


def _propagate_step(candidates: DataFrame, arcs: DataFrame) -> DataFrame:
    return lookup(arcs, candidates, "node", "inner").selectExpr(
        "next AS node", "label", "hops + length AS hops"
    )


def _combine_edges_and_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Union edges and seeds into one DataFrame so they are materialized, partitioned and shuffled together."""
    return edges.unionByName(
        seeds.withColumnRenamed("node", "src"), allowMissingColumns=True
    )


def _split_edges_and_seeds(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    seeds = rows.filter("dst IS NULL").selectExpr("src AS node", "label", "hops")
    return rows.filter("dst IS NOT NULL").select("src", "dst", "length"), seeds


def _propagate_to_convergence(
    rows: DataFrame, policy: PropagationPolicy
) -> list[DataFrame]:
    partitioned = partition_remainder(rows)
    schema = _split_edges_and_seeds(rows)[1].schema
    results = [
        materialize(
            per_bucket(partitioned.small, partial(settle_pieces, *policy), schema),
            "settled",
        )
    ]
    if partitioned.oversized is not None:
        edges, seeds = _split_edges_and_seeds(partitioned.oversized)
        results.append(_propagate_by_joins(_arcs(edges), seeds, policy))
    return results


def _propagate_by_joins(
    arcs: DataFrame, seeds: DataFrame, policy: PropagationPolicy
) -> DataFrame:
    """Propagate labels until convergence. Each step appends only candidates that improve on a node's existing ones."""
    labels, frontier = [seeds], seeds
    while frontier.count():
        candidates = materialize(
            policy.winners(_propagate_step(frontier, arcs)), "offers"
        )
        existing = union_all(labels).join(candidates, "node", "left_semi")
        frontier = materialize(
            policy.winners(candidates, existing).join(
                existing, existing.columns, "left_anti"
            ),
            "frontier",
        )
        labels.append(frontier)
        if len(labels) > _STEPS_PER_COMPACTION:
            labels = [materialize(policy.winners(*labels), "arrivals")]
    return materialize(policy.winners(*labels), "settled")
