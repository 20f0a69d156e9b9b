"""Connected components by iterative contraction.

The graph is represented as overlapping *groups* of connected members, stored as (member, group) rows.

1. Each task converts its edges into groups in bounded chunks, without a shuffle. This acts as a
   map-side combine: a hub is reduced to one row per chunk instead of one per edge.
2. Each pass shuffles the rows into buckets by member. Within a bucket, groups that share a member are
   merged under the id of the group with the lowest random rank. Each member emits a pointer to one
   of its groups and is removed. The merged groups become the members of the next pass. A group
   that overlaps no other is a complete component and is also removed.
3. Once the remaining row count is small enough, a single task finishes merging and the pointers are resolved.

A member has at most one row per bucket of the previous pass, so no pass has a hot key. The row count never
grows, and buckets that choose the same group id merge implicitly, so the expected number of passes is
logarithmic regardless of path length; see Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Only the first pass shuffles node values; later passes shuffle two bigints per row.

Each pass is materialized before the next reads it, so a retried task never mixes output from two attempts.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idweave.errors import NotConverged
from idweave.kernels.groups import finish_groups, group_edges, merge_groups
from idweave.settings import max_subgraph_rows, max_task_rows
from idweave.skew.buckets import (
    partition_into_buckets,
    coalesce_to_single_bucket,
    measure_weighted_rows_and_bytes,
    per_bucket,
)
from idweave.skew.joins import lookup
from idweave.sources.scratch import Store, materialize, scratch_scope

log = logging.getLogger(__name__)

MAX_PASSES = 100

# Edge weight: one column applied to both endpoints, or separate (src, dst) columns.
Weight = Column | tuple[Column, Column]


def find_components(
    edges: DataFrame,
    weight: Weight | None = None,
    store: Store = materialize,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return (node, component) for every endpoint of the edges (src, dst). Endpoints must not be null.

    If an edge ``weight`` is given, each node also gets the total ``weight`` of its incident edges.
    The sum is computed during the first pass, which avoids a separate aggregation and join.

    Each pass is written to ``store``. Raises :class:`NotConverged` rather than returning
    partially merged components.
    """
    memberships = store(_local_components(edges, weight), "groups")
    (row_count, size), pointers = measure_weighted_rows_and_bytes(memberships), []
    for pass_number in range(1, max_passes + 1):
        result = store(
            _merge_pass(memberships, row_count, size, pass_number),
            f"pass-{pass_number}",
        )
        pointers.append(result.filter("merged IS NULL").drop("merged"))
        memberships = result.filter("merged IS NOT NULL").selectExpr(
            "merged AS member", "group"
        )
        row_count, size = measure_weighted_rows_and_bytes(memberships)
        log.info("component pass %d leaves %d memberships", pass_number, row_count)
        if row_count <= max_subgraph_rows(edges.sparkSession):
            if row_count:
                pointers[-1] = _finalize_pointers(pointers[-1], memberships)
            return _resolve_pointers(pointers).withColumnsRenamed(
                {"member": "node", "group": "component"}
            )
    raise NotConverged(
        f"{row_count} memberships were still open after {max_passes} passes"
    )


def _local_components(edges: DataFrame, weight: Weight | None) -> DataFrame:
    """Return (member, group) for the components within each chunk of edges, without a shuffle."""
    columns = [F.col("src"), F.col("dst")]
    schema = (
        StructType().add("member", edges.schema["src"].dataType).add("group", "long")
    )
    if weight is not None:
        weight_columns = (
            zip(weight, ("weight", "dst_weight"))
            if isinstance(weight, tuple)
            else [(weight, "weight")]
        )
        columns.extend(
            column.cast("bigint").alias(name) for column, name in weight_columns
        )
        schema.add("weight", "long")
    return edges.select(columns).mapInArrow(
        partial(group_edges, max_task_rows(edges.sparkSession)), schema
    )


def _with_random_rank(memberships: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random ``rank`` per group. The hash is one-to-one on a bigint, so there are no ties."""
    return memberships.withColumn("rank", F.xxhash64(F.lit(seed), "group"))


def _merge_pass(
    memberships: DataFrame, row_count: int, size: int, pass_number: int
) -> DataFrame:
    """Run one pass, returning pointers (member, group) and the next memberships (merged, group) in one DataFrame."""
    by_member = partition_into_buckets(memberships, "member", row_count, size)
    schema = StructType([*memberships.schema]).add("merged", "long")
    return per_bucket(_with_random_rank(by_member, pass_number), merge_groups, schema)


def _finalize_pointers(pointers: DataFrame, remainder: DataFrame) -> DataFrame:
    """Finalize the last pass's pointers. The caller's size check on ``remainder`` bounds the task and the broadcast."""
    final_groups = per_bucket(
        _with_random_rank(coalesce_to_single_bucket(remainder), 0),
        finish_groups,
        "group bigint, final bigint",
    )
    return _remap_pointers(
        pointers.join(F.broadcast(final_groups), "group", "left"), pointers.columns
    )


def _resolve_pointers(pointers: list[DataFrame]) -> DataFrame:
    """Resolve each pass's pointers to their final groups, from the last (smallest) pass back to the first."""
    *earlier_levels, resolved = pointers
    for level in reversed(earlier_levels):
        resolved = _remap_pointers(
            lookup(level, resolved.toDF("group", "final"), "group"), level.columns
        )
    return resolved


def _remap_pointers(pointers: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each pointer's group with its ``final`` group, leaving unmerged groups unchanged."""
    return pointers.withColumn("group", F.coalesce("final", "group")).select(columns)


def with_components(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to vertices, assigning each isolated vertex a unique negative id.

    These ids depend on row positions, so the result must be materialized before use.
    """
    singleton_id = -1 - F.monotonically_increasing_id()
    return vertices.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", singleton_id)
    )


def label_components(
    edges: DataFrame, vertices: DataFrame | None = None, weight: Weight | None = None
) -> DataFrame:
    """Materialize the result of :func:`find_components` for ``vertices`` if given, otherwise for the edge endpoints."""
    with scratch_scope(edges.sparkSession) as save_result:
        components = find_components(edges, weight)
        return save_result(
            components if vertices is None else with_components(vertices, components),
            "components",
        )


def min_node_components(edges: DataFrame) -> DataFrame:
    """Return (node, least_node, size), identifying each component by its minimum node."""
    labelled = label_components(edges)
    summary = labelled.groupBy("component").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return lookup(labelled, summary, "component", "inner").drop("component")
