"""Graph partitioning by component size, for algorithms that advance one hop at a time.

With joins, every hop reshuffles the whole graph, even though nearly all components are tiny.
Component sizes are therefore computed first. Those within :func:`~idweave.settings.max_subgraph_rows`
rows are shuffled once, many per bucket, and processed locally. Only oversized components continue
with joins, and they are partitioned again once processing has split them.

Input rows are either edges (src, dst) or, when ``dst`` is null, algorithm state for the node
``src``. Both kinds count towards a component's size, and a row with very long identifiers counts
as several rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import find_components
from idweave.algorithms.edges import ends
from idweave.settings import max_subgraph_rows
from idweave.skew.buckets import (
    partition_into_buckets,
    coalesce_to_single_bucket,
    measure_weighted_rows_and_bytes,
    weighted_row_count,
    count_weighted_rows,
)
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

_PARTITION_ROWS_PER_HUB_EDGE = 1000


class PartitionedGraph(NamedTuple):
    """A graph's rows, split by component size.

    ``small`` is ready for :func:`~idweave.skew.buckets.per_bucket`, with whole components in each
    bucket. ``oversized`` holds the remaining rows, materialized with their ``component``, or is None if there are none.
    """

    small: DataFrame
    oversized: DataFrame | None


def assign_components(
    rows: DataFrame,
    components: DataFrame,
    node_col: str = "src",
    output_col: str = "component",
) -> DataFrame:
    """Inner join ``rows`` to ``components`` (node, component) on ``node_col``, adding the component as ``output_col``."""
    return lookup(
        rows,
        components.select("node", "component").toDF(node_col, output_col),
        node_col,
        "inner",
    )


def partition_by_component(rows: DataFrame) -> PartitionedGraph:
    """Split the output of :func:`assign_components` into small and oversized components."""
    small = materialize(rows, "placed-rows")
    oversized = None
    (total_rows, total_bytes), max_rows = measure_weighted_rows_and_bytes(
        small
    ), max_subgraph_rows(rows.sparkSession)
    if total_rows > max_rows:
        sizes = small.groupBy("component").agg(weighted_row_count(small).alias("load"))
        oversized_ids = materialize(
            sizes.filter(F.col("load") > max_rows).select("component"),
            "oversized-components",
        )
        if not oversized_ids.isEmpty():
            oversized = materialize(
                lookup(small, oversized_ids, "component", "left_semi"), "oversized-rows"
            )
            small = lookup(small, oversized_ids, "component", "left_anti")
            oversized_rows, oversized_bytes = measure_weighted_rows_and_bytes(oversized)
            total_rows = total_rows - oversized_rows
            total_bytes = total_bytes - oversized_bytes
    return PartitionedGraph(
        partition_into_buckets(small, "component", total_rows, total_bytes).drop(
            "component"
        ),
        oversized,
    )


def partition_graph(rows: DataFrame) -> PartitionedGraph:
    """Find the connected components of materialized rows and partition them by size."""
    components = find_components(
        rows.select("src", F.coalesce("dst", "src").alias("dst"))
    )
    return partition_by_component(assign_components(rows, components))


def partition_remainder(rows: DataFrame) -> PartitionedGraph:
    """Partition what remains of the oversized components after joins, using a single bucket if it fits."""
    rows = materialize(rows, "remainder")
    if count_weighted_rows(rows) <= max_subgraph_rows(rows.sparkSession):
        return PartitionedGraph(coalesce_to_single_bucket(rows), None)
    return partition_graph(rows)


def degrees_with_component(edges: DataFrame) -> DataFrame:
    """Compute and materialize (node, component, degree) from edges that have a ``component`` column."""
    return materialize(
        ends(edges).groupBy("node", "component").agg(F.count("*").alias("degree")),
        "degrees",
    )


def find_hubs(degrees: DataFrame) -> DataFrame:
    """Filter to nodes whose degree is high enough to make them worth removing."""
    return degrees.filter(
        F.col("degree")
        >= max(
            4, max_subgraph_rows(degrees.sparkSession) // _PARTITION_ROWS_PER_HUB_EDGE
        )
    )


def top_hub_per_component(degrees: DataFrame) -> DataFrame:
    """Return (node, component) for the highest-degree hub of each component that has one."""
    top_hub = F.max_by("node", F.struct("degree", "node")).alias("node")
    return find_hubs(degrees).groupBy("component").agg(top_hub)
