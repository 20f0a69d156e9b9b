"""Shortest-path trees and bridge detection over the identifier graph."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import symmetrize_edges, ends, orient_edges, union_all
from idweave.algorithms.flooding import nearest_labels
from idweave.functions.identifiers import key_order
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope


def shortest_path_trees(
    edges: DataFrame, roots: DataFrame, components: DataFrame
) -> DataFrame:
    """Build shortest-path trees (node, label, hops, parent) from at most one root (node, label) per component.

    The parent is the neighbour one hop closer to the root, with ties broken by smallest (type, value); null for a root.
    """
    depths = nearest_labels(edges, roots, components)
    neighbours = lookup(
        symmetrize_edges(edges.select("src", "dst")),
        depths.withColumnRenamed("node", "src"),
        "src",
        "inner",
    )
    candidates = neighbours.select(
        F.col("dst").alias("node"),
        "label",
        (F.col("hops") + 1).alias("hops"),
        key_order("src").alias("parent"),
    )
    return (
        candidates.unionByName(depths.filter("hops = 0"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min(F.struct("hops", "parent", "label")).alias("route"))
        .select(
            "node",
            "route.label",
            "route.hops",
            F.col("route.parent.key").alias("parent"),
        )
    )


def subtree_totals(
    tree: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Compute the given aggregates over each node's subtree in a forest (node, parent, ...).

    Uses pointer doubling: in step k, each node sends its partial aggregates to its ancestor 2^k levels up.
    The number of steps is logarithmic in the depth, and nodes without such an ancestor drop out.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    state = tree.select("node", "parent", *agg_funcs)
    finished = []
    while True:
        state = materialize(state, "subtrees")
        finished.append(state.filter(F.col("parent").isNull()))
        active = state.filter(F.col("parent").isNotNull())
        if active.isEmpty():
            return union_all(finished).groupBy("node").agg(*aggregates)
        doubled = lookup(
            active, active.select("node", "parent").toDF("parent", "further"), "parent"
        )
        state = (
            doubled.select("node", "further", *agg_funcs)
            .unionByName(
                active.select(F.col("parent").alias("node"), *agg_funcs),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.max("further").alias("parent"), *aggregates)
        )


def _edge_signature() -> list[Column]:
    """Return a 120-bit hash of the edge (src, dst) as the columns ``high`` and ``low``."""
    digest = F.sha2(F.concat_ws(":", F.octet_length("src"), "src", "dst"), 256)
    offsets = {"high": 1, "low": 16}
    return [
        F.conv(digest.substr(start, 15), 16, 10).cast("bigint").alias(name)
        for name, start in offsets.items()
    ]


def separating_bridges(
    edges: DataFrame, components: DataFrame, is_marked: Column
) -> DataFrame:
    """Find the edges whose removal would split their component, leaving a marked node on each side.

    ``edges`` must be distinct, with ``src < dst``. The result adds ``src_side`` and ``dst_side``, the node
    counts on each side. ``components`` must have (node, component, weight) and the columns ``is_marked`` references.

    Every edge gets a random signature. Edges within a subtree cancel out of the XOR over its nodes,
    so a tree edge is a bridge if that XOR equals its own signature (Pritchard and Thurimella, "Fast
    computation of small cuts via cycle space sampling", 2011). There are no false negatives, and the
    false positive probability is 2^-120 per edge.
    """
    with scratch_scope(edges.sparkSession) as keep:
        nodes = components.select(
            "node", "component", "weight", is_marked.cast("bigint").alias("marks")
        )
        tree = materialize(
            shortest_path_trees(edges, _marked_roots(nodes), components), "tree"
        )
        endpoints = ends(edges.select("src", "dst", *_edge_signature()))
        node_xors = endpoints.groupBy("node").agg(
            F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")
        )
        node_values = (
            tree.join(nodes, "node")
            .join(node_xors, "node")
            .withColumn("size", F.lit(1).cast("bigint"))
        )
        subtrees = subtree_totals(
            node_values,
            {"size": F.sum, "marks": F.sum, "high": F.bit_xor, "low": F.bit_xor},
        )
        tree_edges = (
            subtrees.filter("marks > 0")
            .join(tree, "node")
            .filter("marks < label.marks")
        )
        tree_edges = orient_edges(
            tree_edges.withColumns({"src": F.col("node"), "dst": F.col("parent")})
        )
        bridges = tree_edges.filter(
            F.struct(*_edge_signature()) == F.struct("high", "low")
        )
        return keep(
            edges.join(
                bridges.select("src", "dst", _side("src"), _side("dst")), ["src", "dst"]
            ),
            "bridges",
        )


def _marked_roots(nodes: DataFrame) -> DataFrame:
    """Select a root (node, label) per component with two or more marked nodes, labelled with its size and mark count.

    Any root is valid, but the highest-weight node gives a shallow tree and therefore the fewest steps.
    """
    roots = nodes.groupBy("component").agg(
        F.max_by("node", F.struct("weight", "node")).alias("node"),
        F.struct(F.count("*").alias("size"), F.sum("marks").alias("marks")).alias(
            "label"
        ),
    )
    return materialize(roots.filter("label.marks > 1"), "roots")


def _side(endpoint: str) -> Column:
    """Count the nodes on ``endpoint``'s side of the edge from ``node`` to its parent: the subtree or its complement."""
    subtree_size = F.col("size")
    complement_size = F.col("label.size") - F.col("size")
    return (
        F.when(F.col(endpoint) == F.col("node"), subtree_size)
        .otherwise(complement_size)
        .alias(f"{endpoint}_side")
    )
