"""The identifier graph, represented as DataFrames of vertices and undirected edges."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal, NamedTuple, TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.contraction import contract
from idweave.algorithms.edges import ends
from idweave.functions.identifiers import is_complete, key_parts
from idweave.operators.links import (
    DEFAULT_WEIGHT,
    can_skip_pair_aggregation,
    to_keyed_links,
    get_pairs_meeting_threshold,
    aggregate_node_weights,
)
from idweave.skew.joins import lookup_endpoints
from idweave.sources.scratch import materialize
from idweave.sources.tables import require_columns

Source = TypeVar("Source")
Settings = TypeVar("Settings")

VERTEX_FIELDS = ("node", "id_type", "id_value", "weight")


class Graph(NamedTuple):
    """A graph of ``vertices`` (node, id_type, id_value, weight), one row per node, and ``edges`` (src, dst).

    Edges may contain duplicates and may reference nodes that have no vertex row.
    """

    vertices: DataFrame
    edges: DataFrame

    def contracted(self) -> Graph:
        """Return the graph with a contracted edge list that preserves its connected components."""
        return self._replace(edges=contract(self.edges))

    def partitioned(
        self, num_partitions: int, by: Literal["pair", "source"] = "pair"
    ) -> Graph:
        """Repartition the edges into ``num_partitions`` partitions.

        Partitioning by pair co-locates duplicate edges and spreads hubs across partitions. Partitioning by
        source co-locates a node's outgoing edges, which suits a contracted edge list, where no source is a hub.
        """
        partition_cols = {
            "pair": (F.least("src", "dst"), F.greatest("src", "dst")),
            "source": (F.col("src"),),
        }[by]
        return self._replace(
            edges=self.edges.repartition(num_partitions, *partition_cols)
        )

    def persist(
        self,
        vertex_level: StorageLevel = StorageLevel.DISK_ONLY,
        edge_level: StorageLevel = StorageLevel.DISK_ONLY,
    ) -> Graph:
        """Persist both DataFrames so that multiple jobs can reuse the graph."""
        return Graph(
            self.vertices.persist(vertex_level), self.edges.persist(edge_level)
        )

    def unpersist(self) -> Graph:
        """Release the DataFrames cached by :meth:`persist`."""
        return Graph(self.vertices.unpersist(), self.edges.unpersist())


def build_link_vertices(links: DataFrame) -> DataFrame:
    """Build one vertex per identifier in the valid links, summing its weight over all occurrences."""
    return aggregate_node_weights(to_keyed_links(links)).select(
        "node", *key_parts("node"), "weight"
    )


def build_link_edges(links: DataFrame, threshold: float = 0) -> DataFrame:
    """Build edges for the pairs whose total link weight is at least ``threshold``."""
    keyed = to_keyed_links(links)
    return (
        keyed
        if can_skip_pair_aggregation(links, threshold)
        else get_pairs_meeting_threshold(keyed, threshold)
    ).select("src", "dst")


def link_graph(links: DataFrame, threshold: float = 0) -> Graph:
    """Build a graph from link rows. Pairs below the threshold produce vertices but no edge."""
    return Graph(build_link_vertices(links), build_link_edges(links, threshold))


def build_validated_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Validate externally built vertex and edge DataFrames and return them as a graph.

    Drops vertices with a missing node, type or value, and edges with a null endpoint. Vertices are
    deduplicated by node, keeping the minimum by (weight, value, type).
    """
    require_columns(vertices, "vertices", VERTEX_FIELDS)
    require_columns(edges, "edges", ("src", "dst"), dict(edges.dtypes).get("src"))
    weight = F.coalesce(F.col("weight").cast("bigint"), F.lit(DEFAULT_WEIGHT)).alias(
        "weight"
    )
    valid_vertices = (
        vertices.filter(F.col("node").isNotNull() & is_complete("id_type", "id_value"))
        .groupBy("node")
        .agg(F.min(F.struct(weight, "id_value", "id_type")).alias("least"))
        .select("node", "least.id_type", "least.id_value", "least.weight")
    )
    return Graph(valid_vertices, edges.select("src", "dst").dropna())


def normalize_numeric_edges(edges: DataFrame) -> DataFrame:
    """Convert an edge table (src_id, dst_id) to bigint columns (src, dst)."""
    require_columns(edges, "edge table", ("src_id", "dst_id"))
    return edges.select(
        F.col("src_id").cast("bigint").alias("src"),
        F.col("dst_id").cast("bigint").alias("dst"),
    )


def numbered_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph from a vertex table (vertex_id, id_type, id_value, weight) and an edge table (src_id, dst_id)."""
    require_columns(vertices, "vertex table", ["vertex_id"])
    return build_validated_graph(
        vertices.withColumn("node", F.col("vertex_id").cast("bigint")),
        normalize_numeric_edges(edges),
    )


def convert_source(
    source: Source,
    settings: Settings,
    to_edges: Callable[[Source, Settings], DataFrame],
    to_vertices: Callable[[Source, Settings], DataFrame],
) -> Graph:
    """Build a :class:`Graph` from any source using caller-supplied edge and vertex converters."""
    return build_validated_graph(
        to_vertices(source, settings), to_edges(source, settings)
    )


def fill_missing_vertices(
    graph: Graph,
    id_type: str | None = None,
    id_value: str | None = None,
    weight: int | None = None,
) -> DataFrame:
    """Return the vertices plus a default row, flagged ``is_default``, for each edge endpoint without a vertex."""
    existing = graph.vertices.select(
        "node", F.struct("id_type", "id_value", "weight").alias("own")
    )
    default = F.struct(
        F.lit(id_type).cast("string").alias("id_type"),
        F.lit(id_value).cast("string").alias("id_value"),
        F.lit(weight).cast("bigint").alias("weight"),
    )
    return (
        existing.join(ends(graph.edges).select("node").distinct(), "node", "full")
        .select(
            "node",
            F.coalesce("own", default).alias("chosen"),
            F.col("own").isNull().alias("is_default"),
        )
        .select("node", "chosen.*", "is_default")
    )


def build_triplets(graph: Graph) -> DataFrame:
    """Add ``src_type, src_value, src_weight`` and their ``dst`` equivalents to each edge; null for missing vertices."""
    vertices = graph.vertices.select(*VERTEX_FIELDS).toDF(
        "node", "type", "value", "weight"
    )
    return lookup_endpoints(graph.edges, materialize(vertices, "vertices"))
