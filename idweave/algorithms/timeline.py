"""Connected components of a growing graph for all days at once, using Boruvka-style contraction of earliest edges.

Each node selects its earliest edge. Days never increase along a path of selected edges, so from its first day a
node is connected to the core of its tree of selected edges. That tree is a complete component until its first outgoing
edge appears, and becomes one node at the next level. Each level at least halves the node count, for any number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import symmetrize_edges, orient_edges, drop_self_loops
from idweave.functions.identifiers import identifier_key, key_value
from idweave.kernels.replay import TRANSITION_SCHEMA, replay_pieces
from idweave.settings import max_subgraph_rows
from idweave.skew.buckets import coalesce_to_single_bucket, per_bucket
from idweave.skew.joins import lookup, lookup_endpoints
from idweave.sources.scratch import materialize


def components_over_time(edges: DataFrame) -> DataFrame:
    """Return (node, stays) for the endpoints of edges (src, dst, day), where each edge exists from its day onward.

    ``stays`` is the node's membership history: (day, level, component) entries in order, from its first day. Two nodes
    are connected on a day if and only if their latest entries as of that day have the same level and component.
    """
    levels = []
    edges = edges.select("src", "dst", "day")
    while not levels or edges.count() > max_subgraph_rows(edges.sparkSession):
        earliest = (
            symmetrize_edges(edges)
            .groupBy("src")
            .agg(F.min_by("dst", "day").alias("dst"), F.min("day").alias("day"))
        )
        earliest = materialize(earliest, "earliest-edges")
        levels.append(
            label_components(
                earliest, earliest.select(F.col("src").alias("node"), "day")
            )
        )
        edges = materialize(_contract_edges(edges, levels[-1]), "dated-edges")
    memberships = _replay_edges(edges, len(levels))
    for level, components in reversed(list(enumerate(levels))):
        initial = F.array(F.struct("day", F.lit(level).alias("level"), "component"))
        joined = lookup(components, memberships.toDF("component", "stays"), "component")
        joined = joined.withColumn("later", from_day(F.col("stays"), F.col("day")))
        is_superseded = F.get("later", 0)["day"] == F.col("day")
        history = F.when(is_superseded, F.col("later")).otherwise(
            F.coalesce(F.concat(initial, "later"), initial)
        )
        memberships = joined.select("node", history.alias("stays"))
    return memberships


def from_day(history: Column, day: Column) -> Column:
    """Trim a day-ordered struct array to the entry active on ``day`` (if any, clamped to that day) and all later ones."""
    active_index = F.greatest(
        F.size(F.filter(history, lambda entry: entry["day"] <= day)), F.lit(1)
    )
    remaining = F.slice(history, active_index, F.size(history))
    return F.transform(
        remaining, lambda entry: entry.withField("day", F.greatest(entry["day"], day))
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the earliest edge between each pair of components at one level."""
    labelled = lookup_endpoints(edges, components.select("node", "component"), "inner")
    component_edges = labelled.select("src_component", "dst_component", "day").toDF(
        "src", "dst", "day"
    )
    return (
        orient_edges(drop_self_loops(component_edges))
        .groupBy("src", "dst")
        .agg(F.min("day").alias("day"))
    )


def _replay_edges(edges: DataFrame, level: int) -> DataFrame:
    """Return (node, stays) for the remaining numeric-ID edges. The caller's row count check bounds the task size."""
    keys = (
        identifier_key(F.lit("tree"), F.col(endpoint).cast("string")).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    keyed_edges = edges.select(*keys, "day", F.lit(0).alias("weight"))
    transitions = per_bucket(
        coalesce_to_single_bucket(keyed_edges), replay_pieces, TRANSITION_SCHEMA
    )
    node, leader = (key_value(name).cast("bigint") for name in ("node", "leader"))
    entry = F.struct("day", F.lit(level).alias("level"), leader.alias("component"))
    memberships = transitions.groupBy(node.alias("node")).agg(
        F.sort_array(F.collect_list(entry)).alias("stays")
    )
    return materialize(memberships, "last-stays")
