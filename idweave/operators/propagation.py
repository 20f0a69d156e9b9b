"""Label propagation over a :class:`~idweave.operators.graph.Graph` for a limited number of hops.

A label is a vertex's (weight, value, type), and the minimum label is propagated. With enough hops every
vertex converges to its identity's representative; with fewer, only nearby identifiers are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import distinct_pairs, ends
from idweave.algorithms.flooding import min_labels, neighbour_labels
from idweave.operators.graph import Graph
from idweave.operators.identities import representative_sort_key
from idweave.sources.scratch import materialize

MAX_HOPS = 100


def propagate_once(graph: Graph) -> DataFrame:
    """Return (node, label, changed) with the minimum label among each node and its direct neighbours."""
    initial_labels = materialize(
        graph.vertices.select("node", representative_sort_key().alias("label")),
        "labels",
    )
    return _propagate_step(graph.edges, initial_labels).select(
        "node", F.col("after").alias("label"), _label_changed().alias("changed")
    )


def propagate(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return (node, label, settled) with the minimum label within ``max_hops`` of each node.

    ``settled`` is true if one more hop would leave the label unchanged.
    """
    initial_labels = graph.vertices.select(
        "node", representative_sort_key().alias("label")
    )
    next_step = _propagate_step(
        graph.edges, min_labels(distinct_pairs(graph.edges), initial_labels, max_hops)
    )
    return next_step.select(
        "node", F.col("before").alias("label"), (~_label_changed()).alias("settled")
    )


def _propagate_step(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Run one hop, returning (node, before, after) for each labelled node and endpoint. Missing labels are null."""
    return (
        labels.select("node", "label", F.col("label").alias("own"))
        .unionByName(neighbour_labels(edges, labels), allowMissingColumns=True)
        .unionByName(ends(edges).select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("own").alias("before"), F.min("label").alias("after"))
    )


def _label_changed() -> Column:
    return ~F.col("before").eqNullSafe(F.col("after"))
