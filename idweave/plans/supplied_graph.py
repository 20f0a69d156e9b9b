"""Jobs on an externally built graph with numeric vertex ids: ``graph_vertices`` and ``graph_edges``.

Edges are undirected. Vertex rows without a type or value are ignored, and rows are deduplicated by id,
keeping the smallest by (weight, value, type). Vertices are ranked by the same ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.algorithms.components import min_node_components
from idweave.algorithms.contraction import contract, split_stars
from idweave.algorithms.edges import adjacency
from idweave.functions.identifiers import identifier_key, key_digest, number_digest
from idweave.operators.audits import find_vertex_id_collisions
from idweave.operators.dictionary import decode_types, encode_types
from idweave.operators.graph import (
    Graph,
    fill_missing_vertices,
    normalize_numeric_edges,
    numbered_graph,
    build_triplets,
)
from idweave.operators.profiles import graph_profiles
from idweave.operators.propagation import MAX_HOPS, propagate, propagate_once
from idweave.plans.default_dates import RUN_DATE
from idweave.sources.tables import read_table


def _read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return numbered_graph(
        read_table(spark, data_dir, "graph_vertices"),
        read_table(spark, data_dir, "graph_edges"),
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_numeric_edges(read_table(spark, data_dir, "graph_edges"))


def _label_columns() -> list[Column]:
    return [
        F.col("node").alias("vertex_id"),
        F.col("label.id_type").alias("label_type"),
        F.col("label.id_value").alias("label_value"),
        F.col("label.weight").alias("label_weight"),
    ]


def resolve_supplied_graph(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Build one profile per identity, merging components that have the same representative identifier.

    An id without a vertex row connects others but is not a member. An isolated vertex is its own component.
    """
    return graph_profiles(_read_graph(spark, data_dir), run_date)


def complete_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex table with a default row added for each edge endpoint that is missing from it.

    Returns vertex_id, id_type, id_value, weight, is_default. The defaults are null; other values can be
    passed to :func:`~idweave.operators.graph.fill_missing_vertices`.
    """
    return fill_missing_vertices(_read_graph(spark, data_dir)).withColumnRenamed(
        "node", "vertex_id"
    )


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every edge to the identifiers and weights of both its endpoints.

    Returns one row per row of ``graph_edges``, preserving direction: src_id, dst_id, and the type, value
    and weight of each endpoint, which are null for an id without a vertex row.
    """
    endpoint_columns = [
        f"{endpoint}_{field}"
        for endpoint in ("src", "dst")
        for field in ("type", "value", "weight")
    ]
    triplets = build_triplets(_read_graph(spark, data_dir))
    return triplets.select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), *endpoint_columns
    )


def propagate_labels_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with the top-ranked identifier among itself and its direct neighbours.

    Returns, per vertex or edge endpoint, vertex_id, label_type, label_value, label_weight and changed,
    which is true if the label differs from the vertex's own.
    """
    return propagate_once(_read_graph(spark, data_dir)).select(
        *_label_columns(), "changed"
    )


def propagate_labels_capped(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Propagate labels up to a hop limit, and flag where that limit leaves an identity unmerged.

    Returns, per vertex or edge endpoint, vertex_id, the label_type, label_value and label_weight of the
    top-ranked vertex at most ``max_hops`` edges away, and settled, which is false if one more hop would
    change that label.
    """
    return propagate(_read_graph(spark, data_dir), max_hops).select(
        *_label_columns(), "settled"
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every edge endpoint with the minimum id and the size of its connected component.

    Reads only ``graph_edges``. Returns vertex_id, component_id, component_size.
    """
    return min_node_components(_read_edges(spark, data_dir)).toDF(
        "vertex_id", "component_id", "component_size"
    )


def contract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the edge list, preserving its connected components and reducing hub skew.

    Returns distinct rows with src_id > dst_id, at most as many as there are input pairs. The exact edges
    depend on the partitioning; the connectivity does not.
    """
    return contract(_read_edges(spark, data_dir)).toDF("src_id", "dst_id")


def split_hub_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hub's star into at most 1,024 smaller stars by salting, preserving connectivity.

    Returns one row per pair: child_id is the larger id, root_id is the smaller, and salt is child_id
    modulo 1,024. The smallest child of each (root, salt) keeps the root as parent_id and becomes the
    parent of the others.
    """
    return split_stars(_read_edges(spark, data_dir)).toDF(
        "child_id", "root_id", "salt", "parent_id"
    )


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted, deduplicated adjacency list for every edge endpoint.

    Returns vertex_id, neighbours and degree (the neighbour count). Self-loops add no neighbour.
    """
    return adjacency(_read_edges(spark, data_dir)).withColumnRenamed(
        "node", "vertex_id"
    )


def encode_id_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode each vertex's type, then decode it again.

    Returns one row per row of ``graph_vertices``: vertex_id, id_value, packed (the ``id_types`` code in
    bits 1 to 10) and decoded_type. An unknown type is encoded as 0 and decoded as null.
    """
    dictionary = read_table(spark, data_dir, "id_types")
    decoded = decode_types(
        encode_types(read_table(spark, data_dir, "graph_vertices"), dictionary),
        dictionary,
    )
    return decoded.select(
        "vertex_id", "id_value", "packed", F.col("id_type").alias("decoded_type")
    )


def vertex_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-width digests of each vertex's id and identifier, for matching with other systems.

    Returns one row per row of ``graph_vertices``: vertex_id, the MD5 of its eight bytes as id_digest, and
    the MD5 of ``type::value`` as key_digest.
    """
    return read_table(spark, data_dir, "graph_vertices").select(
        "vertex_id",
        number_digest("vertex_id").alias("id_digest"),
        key_digest(identifier_key("id_type", "id_value")).alias("key_digest"),
    )


def vertex_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertex ids that map to more than one identifier and would silently merge unrelated identities.

    Returns one row per colliding vertex_id and identifier, with the total weight of its rows and the number
    of identifiers that share the id.
    """
    return find_vertex_id_collisions(read_table(spark, data_dir, "graph_vertices"))
