"""A registry of sequential node IDs, which unlike hashed IDs never collide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.identifiers import key_parts
from idweave.operators.changes import MEMBER_KEY, fingerprint_links
from idweave.operators.links import to_keyed_links, aggregate_node_weights
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.scratch import materialize


def register_identifiers(registry: KeyedTable, links: DataFrame) -> None:
    """Append unregistered identifiers to the registry as a new batch of (id_type, id_value, node_id, first_seen).

    This is idempotent: reprocessing the same links writes nothing.
    """
    registry.derive(
        fingerprint_links(links),
        registry.last_batch(),
        lambda existing: _assign_new_node_ids(existing, links),
    )


def _assign_new_node_ids(existing: DataFrame | None, links: DataFrame) -> DataFrame:
    batch_nodes = aggregate_node_weights(
        to_keyed_links(links), F.min("arrived_at").alias("first_seen")
    )
    new_nodes = batch_nodes.select(*key_parts("node"), "first_seen")
    max_node_id = 0
    if existing is not None:
        # Semi-join the registry to the batch first to avoid shuffling the registry for a small batch.
        new_nodes = materialize(new_nodes, "named")
        new_nodes = new_nodes.join(
            existing.join(new_nodes, MEMBER_KEY, "left_semi"), MEMBER_KEY, "left_anti"
        )
        max_node_id = existing.agg(F.max("node_id")).first()[0] or 0
    return number_rows(new_nodes, "node_id", max_node_id + 1).select(
        *MEMBER_KEY, "node_id", "first_seen"
    )


def number_rows(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive row numbers from ``start`` without sorting or shuffling the rows.

    Positions within each partition are materialized, so a task retry cannot change them. The
    running total and the broadcast table have only one row per partition.
    """
    indexed = df.withColumns(
        {"block": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "positions")
    partition_stats = indexed.groupBy("block").agg(
        F.count("*").alias("size"), F.min("position").alias("start")
    )
    preceding_count = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    offsets = partition_stats.select(
        "block", (start + preceding_count - F.col("start")).alias("shift")
    )
    with_offsets = indexed.join(F.broadcast(offsets), "block")
    return with_offsets.select(
        *df.columns, (F.col("position") + F.col("shift")).alias(output_col)
    )
