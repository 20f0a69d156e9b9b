"""Transformations on undirected edge lists (src, dst)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.skew.joins import lookup_endpoints
from idweave.skew.paging import validate_row_size
from idweave.sources.scratch import materialize

_BYTES_PER_NEIGHBOUR = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def orient_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller endpoint in ``src`` so that both directions of a pair group together."""
    return edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between different nodes."""
    return edges.filter(F.col("src") != F.col("dst"))


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """Return deduplicated edges (src, dst) with ``src < dst``, excluding self-loops."""
    return orient_edges(drop_self_loops(edges).select("src", "dst")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass over the input, preserving other columns."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.inline(F.array(forward, backward)), *other_columns)


def ends(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, one with each endpoint as ``node``."""
    return edges.withColumn("node", F.explode(F.array("src", "dst")))


def degrees(pairs: DataFrame) -> DataFrame:
    """Compute (node, degree) from the output of :func:`distinct_pairs`."""
    return ends(pairs).groupBy("node").agg(F.count("*").alias("degree"))


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``."""
    return lookup_endpoints(edges, nodes.select("node"), "left_semi").select(
        edges.columns
    )


def drop_incident_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop the edges with either endpoint in ``nodes``."""
    return lookup_endpoints(edges, nodes.select("node"), "left_anti").select(
        edges.columns
    )


def scope_nodes(df: DataFrame, scope_col: str, *node_cols: str) -> DataFrame:
    """Wrap node columns in struct(scope, key) so that a single run processes a separate graph per scope."""
    return df.withColumns(
        {
            name: F.struct(F.col(scope_col).alias("scope"), F.col(name).alias("key"))
            for name in node_cols
        }
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return (node, neighbours, degree) for numeric node ids, with sorted distinct neighbours excluding the node itself.

    Edges are first deduplicated with a shuffle on the pair, so the task that builds a hub's row receives only
    the data it needs. Raises :class:`~idweave.errors.RowTooLarge` if a hub's neighbours do not fit in one row.
    """
    directed_edges = symmetrize_edges(
        materialize(orient_edges(edges.select("src", "dst")).distinct(), "pairs")
    )
    validate_row_size(
        directed_edges,
        "src",
        F.lit(_BYTES_PER_NEIGHBOUR),
        "keep this graph as an edge list, or split its hubs",
    )
    neighbour = F.nullif("dst", "src")
    neighbours = F.sort_array(F.collect_list(neighbour)).alias("neighbours")
    return directed_edges.groupBy(F.col("src").alias("node")).agg(
        neighbours, F.count(neighbour).alias("degree")
    )
