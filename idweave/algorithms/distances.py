"""Exact hop distances: shortest path lengths between node pairs, and k-hop neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import (
    symmetrize_edges,
    degrees,
    distinct_pairs,
    drop_incident_edges,
    ends,
    orient_edges,
    scope_nodes,
    union_all,
    drop_self_loops,
)
from idweave.algorithms.flooding import NO_LIMIT, nearest_labels
from idweave.algorithms.folding import PropagationPolicy, propagate_with_elimination
from idweave.algorithms.pieces import (
    find_hubs,
    partition_by_component,
    assign_components,
)
from idweave.kernels.traversal import measure_pieces
from idweave.skew.buckets import per_bucket
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope, replace_materialized

_PAIR = ["src", "dst"]


def shortest_path_lengths(edges: DataFrame, queries: DataFrame) -> DataFrame:
    """Return (src, dst, hops) with ``src <= dst`` for each distinct query pair (src, dst) that is connected."""
    with scratch_scope(edges.sparkSession) as save_result:
        components = label_components(edges)
        pairs = materialize(distinct_pairs(edges), "pairs")
        query_pairs = assign_components(
            orient_edges(queries.select(_PAIR).dropna()), components
        ).distinct()
        query_pairs = query_pairs.join(
            pairs.withColumn("hops", F.lit(1)), _PAIR, "left"
        )
        trivial_hops = F.when(F.col("src") == F.col("dst"), 0).otherwise(F.col("hops"))
        query_pairs = materialize(
            query_pairs.select(*_PAIR, trivial_hops.alias("hops")), "asked"
        )
        lengths = _path_lengths(
            pairs, query_pairs.filter(F.col("hops").isNull()), components
        )
        shortest = (
            union_all([query_pairs.dropna(), *lengths])
            .groupBy(_PAIR)
            .agg(F.min("hops").alias("hops"))
        )
        return save_result(shortest, "distances")


def _path_lengths(
    pairs: DataFrame, queries: DataFrame, components: DataFrame
) -> list[DataFrame]:
    """Return DataFrames of candidate path lengths (src, dst, hops) that include the shortest for each query pair.

    A separate search per pair would traverse a hub's entire neighbourhood each time, so all hubs are
    removed from the oversized components at once. Paths through hubs are measured with one search
    per hub, shared by all pairs. Only hub-free paths are searched per pair.
    """
    partitioned = partition_by_component(
        assign_components(_combine_edges_and_queries(pairs, queries), components)
    )
    lengths = [_local_path_lengths(partitioned.small)]
    if partitioned.oversized is None:
        return lengths
    pairs, queries = _split_edges_and_queries(partitioned.oversized, components)
    if queries.isEmpty():
        return lengths
    hubs = materialize(find_hubs(degrees(pairs)).select("node"), "hubs")
    if hubs.isEmpty():
        return lengths + _bidirectional_bfs(
            pairs, queries.withColumn("hops", F.lit(None).cast("int"))
        )
    non_hub_pairs = materialize(drop_incident_edges(pairs, hubs), "hubless-pairs")
    subcomponents = label_components(non_hub_pairs)
    via_hubs = _lengths_via_hubs(
        pairs,
        hubs,
        assign_components(non_hub_pairs, subcomponents),
        subcomponents,
        queries,
    )
    partitioned = partition_by_component(
        assign_components(
            _combine_edges_and_queries(non_hub_pairs, queries), subcomponents
        )
    )
    lengths += [via_hubs, _local_path_lengths(partitioned.small)]
    if partitioned.oversized is None:
        return lengths
    pairs, queries = _split_edges_and_queries(partitioned.oversized, subcomponents)
    return lengths + _bidirectional_bfs(
        pairs, materialize(queries.join(via_hubs, _PAIR, "left"), "asked")
    )


def _local_path_lengths(small_components: DataFrame) -> DataFrame:
    node_type = dict(small_components.dtypes)["src"]
    return per_bucket(
        small_components, measure_pieces, f"src {node_type}, dst {node_type}, hops int"
    )


def _lengths_via_hubs(
    pairs: DataFrame,
    hubs: DataFrame,
    non_hub_pairs: DataFrame,
    subcomponents: DataFrame,
    queries: DataFrame,
) -> DataFrame:
    """Return (src, dst, hops) for the shortest path through any hub: src -> first hub -> last hub -> dst."""
    spokes = materialize(
        lookup(
            symmetrize_edges(pairs).toDF("hub", "node"),
            hubs.toDF("hub"),
            "hub",
            "left_semi",
        ),
        "spokes",
    )
    self_distances = hubs.selectExpr("node AS hub", "node", "0 AS hops")
    neighbourhoods = materialize(
        _hub_neighbourhoods(spokes, non_hub_pairs, subcomponents).union(self_distances),
        "hub-surroundings",
    )
    hub_paths = lookup(
        spokes.toDF("dst", "node"), neighbourhoods, "node", "inner"
    ).withColumnRenamed("hub", "src")
    hub_edges = (
        orient_edges(drop_self_loops(hub_paths))
        .groupBy(_PAIR)
        .agg((F.min("hops") + 1).alias("length"))
    )

    first_hubs = materialize(
        lookup(queries, neighbourhoods.toDF("first", "src", "lead"), "src", "inner"),
        "first-hubs",
    )
    routes = lookup(
        first_hubs, neighbourhoods.toDF("last", "dst", "trail"), "dst", "inner"
    )
    hub_distances = _hub_distances(materialize(hub_edges, "hub-edges"), first_hubs)
    hops = F.min(F.col("lead") + F.col("between") + F.col("trail")).alias("hops")
    return materialize(
        lookup(routes, hub_distances, ["first", "last"], "inner")
        .groupBy(_PAIR)
        .agg(hops),
        "via-hubs",
    )


def _hub_neighbourhoods(
    spokes: DataFrame, non_hub_pairs: DataFrame, subcomponents: DataFrame
) -> DataFrame:
    """Return (hub, node, hops) for paths avoiding other hubs. Each hub searches a copy of its adjacent subcomponents."""
    adjacent_components = materialize(
        assign_components(spokes, subcomponents, "node")
        .select("component", "hub")
        .distinct(),
        "touched-parts",
    )
    scoped_edges = scope_nodes(
        lookup(non_hub_pairs, adjacent_components, "component", "inner"), "hub", *_PAIR
    )
    distances = nearest_labels(
        scoped_edges, scope_nodes(spokes, "hub", "node").withColumn("label", F.lit(0))
    )
    return distances.selectExpr(
        "node.scope AS hub", "node.key AS node", "hops + 1 AS hops"
    )


def _hub_distances(hub_edges: DataFrame, first_hubs: DataFrame) -> DataFrame:
    """Return the distances (first, last, between) from each ``first`` hub, computed on its own copy of the hub graph."""
    source_hubs = first_hubs.select("first").distinct()
    hub_components = label_components(hub_edges)
    sources = materialize(
        assign_components(source_hubs, hub_components, "first"), "source-hubs"
    )
    scoped_edges = scope_nodes(
        lookup(
            assign_components(hub_edges, hub_components), sources, "component", "inner"
        ),
        "first",
        *_PAIR,
    )
    seeds = scope_nodes(
        source_hubs.withColumn("node", F.col("first")), "first", "node"
    ).selectExpr("node", "0 label", "0 hops")
    distances = propagate_with_elimination(
        scoped_edges.select(*_PAIR, "length"),
        seeds,
        PropagationPolicy(NO_LIMIT, keep_first=True),
    )
    return distances.selectExpr(
        "node.scope AS first", "node.key AS last", "hops AS between"
    )


def _combine_edges_and_queries(pairs: DataFrame, queries: DataFrame) -> DataFrame:
    """Union edges (src, dst) and query pairs (src, target) so they are partitioned and shuffled together."""
    return pairs.select(_PAIR).unionByName(
        queries.select(_PAIR).toDF("src", "target"), allowMissingColumns=True
    )


def _split_edges_and_queries(
    combined: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split component-labelled rows into edges and query pairs, dropping queries that span components."""
    queries = combined.filter("target IS NOT NULL").selectExpr(
        "src", "target AS dst", "component"
    )
    connected_queries = (
        assign_components(queries, components, "dst", "other")
        .filter("component = other")
        .select(_PAIR)
    )
    return combined.filter("dst IS NOT NULL").select(_PAIR), materialize(
        connected_queries, "asked"
    )


def _bidirectional_bfs(pairs: DataFrame, queries: DataFrame) -> list[DataFrame]:
    """Run a bidirectional BFS for connected query pairs in a hub-free graph, returning (src, dst, hops) DataFrames.

    If a query has the ``hops`` of a known path, its search stops once no shorter path is possible.
    State rows are (src, dst, side, node, age), where age 0 marks a side's frontier and age 1
    the previous layer. Older layers have no neighbours in the frontier and are dropped.
    """
    directed_edges = symmetrize_edges(pairs).toDF("node", "next")
    node_degrees = materialize(degrees(pairs), "degrees")
    initial_state = ends(queries).select(
        *_PAIR,
        (F.col("node") == F.col("src")).alias("side"),
        "node",
        F.lit(0).alias("age"),
    )
    layers = materialize(initial_state, "layers")
    results = []
    hops = 0
    while not layers.isEmpty():
        layers = replace_materialized(
            layers,
            _expand_smaller_frontier(layers, directed_edges, node_degrees),
            "layers",
        )
        hops = hops + 1
        intersecting = (
            layers.filter("age = 0")
            .groupBy(*_PAIR, "node")
            .count()
            .filter("count = 2")
            .select(_PAIR)
            .distinct()
        )
        completed = intersecting.withColumn("hops", F.lit(hops)).unionByName(
            queries.filter(F.col("hops") == hops + 1)
        )
        completed = materialize(completed, "ended")
        if not completed.isEmpty():
            results.append(completed)
            layers = replace_materialized(
                layers,
                lookup(layers, completed.select(_PAIR), _PAIR, "left_anti"),
                "layers",
            )
    return results


def _expand_smaller_frontier(
    layers: DataFrame, directed_edges: DataFrame, node_degrees: DataFrame
) -> DataFrame:
    """Advance each search by one hop on the side whose frontier has fewer outgoing edges, and return the new state."""
    frontiers = lookup(layers.filter("age = 0"), node_degrees, "node", "inner")
    degree_diff = F.sum(
        F.when(F.col("side"), F.col("degree")).otherwise(-F.col("degree"))
    )
    sides_to_expand = materialize(
        frontiers.groupBy(_PAIR).agg((degree_diff <= 0).alias("turn")), "turns"
    )
    layers = lookup(layers, sides_to_expand, _PAIR, "inner").withColumn(
        "grows", F.col("side") == F.col("turn")
    )
    active_frontiers = materialize(
        layers.filter("grows AND age = 0").select(*_PAIR, "side", "node"), "growing"
    )
    aged_layers = layers.select(
        *_PAIR, "side", "node", (F.col("age") + F.col("grows").cast("int")).alias("age")
    )
    neighbours = lookup(directed_edges, active_frontiers, "node", "inner").select(
        *_PAIR, "side", "next", F.lit(0)
    )
    return (
        aged_layers.union(neighbours)
        .groupBy(*_PAIR, "side", "node")
        .agg(F.max("age").alias("age"))
        .filter("age < 2")
    )


def k_hop_neighbourhoods(
    edges: DataFrame, origins: DataFrame, max_hops: int, hub_degree: int
) -> DataFrame:
    """Return (origin, node, hops) for the nodes within ``max_hops`` of each distinct ``origin`` in the graph.

    A path may end at a node with ``hub_degree`` or more neighbours but is never expanded from one. This
    excludes unrelated identities from the result and bounds the fan-out of every join.
    """
    edges = materialize(orient_edges(edges.select(_PAIR)).distinct(), "edges")
    is_not_self_loop = F.col("src") != F.col("dst")
    node_degrees = materialize(
        ends(edges).groupBy("node").agg(F.count_if(is_not_self_loop).alias("degree")),
        "degrees",
    )
    hubs = materialize(
        node_degrees.filter(F.col("degree") >= hub_degree).select("node"), "hubs"
    )
    directed_edges = lookup(
        symmetrize_edges(edges.filter(is_not_self_loop)).toDF("node", "next"),
        hubs,
        "node",
        "left_anti",
    )
    valid_origins = node_degrees.join(
        origins.select(F.col("origin").alias("node")).distinct(), "node", "left_semi"
    )
    visited = valid_origins.select(
        F.col("node").alias("origin"), "node", F.lit(0).alias("hops")
    )
    for hop in range(max_hops):
        visited = materialize(visited, "reached")
        frontier_edges = lookup(
            visited.filter(F.col("hops") == hop), directed_edges, "node", "inner"
        )
        neighbours = frontier_edges.select(
            "origin", F.col("next").alias("node"), F.lit(hop + 1).alias("hops")
        )
        visited = (
            visited.unionByName(neighbours)
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )
    return visited
