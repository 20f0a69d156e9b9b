"""Find the connected components within each group without materializing all pairs of members.

Each task processes a *tile* of bounded size, skips pairs that are already connected, and emits at most
one edge per member. A small group fits in one tile. A large group is processed in two steps:

1. Hash the members into blocks and replicate a few of them, the hubs, to every block. Components grow
   outwards from the hubs, which connects nearly all members in a group of duplicates.
2. Compare the *unresolved* members, those outside the largest component, with all others, block by block.

Every pair that could affect the result is tested. Both steps are linear in the group size as long as the
unresolved members fit in a few blocks. Groups with more can be delegated to a caller-supplied linker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import union_all
from idweave.kernels.arrays import Batches, min_connected_nodes
from idweave.llm.batches import group_bounds, numbers, parent_indices, rebatch_by_group
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

# Takes a batch with a ``payload`` column and returns a vectorized match predicate over pairs of row indices.
PairMatcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes the members of groups with too many unresolved blocks and returns the edges (src, dst) among them.
LargeGroupLinker = Callable[[DataFrame], DataFrame]

NUM_HUBS = 8
_MAX_OUTER_BLOCKS = 4
_TILE_KEY = ("group", "low_block", "high_block")
_EDGE_EXPRS = ("doc_id AS src", "root AS dst")


def build_spanning_edges(
    members: DataFrame,
    judge: PairMatcher,
    any_large: bool,
    large_group_linker: LargeGroupLinker | None = None,
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as the matching pairs within the groups.

    ``members`` has columns (group, size, blocks, doc_id, payload), where ``blocks`` is the number of blocks
    to split the group into. ``any_large`` indicates whether any group has more than one block. Hubs are
    sampled by hash, and an optional ``is_hub`` column marks additional ones. Groups with more than
    ``_MAX_OUTER_BLOCKS`` blocks of unresolved members are delegated to ``large_group_linker`` if provided,
    and are otherwise processed like any other group.
    """
    edges = materialize(
        _connect_tiles(_assign_blocks_with_hubs(members), judge), "tile-edges"
    )
    edge_dfs = [edges.selectExpr(*_EDGE_EXPRS)]
    if any_large:
        unresolved_groups, oversized_groups = _find_unresolved_groups(
            members.filter("blocks > 1"), edges.filter("blocks > 1")
        )
        if large_group_linker and oversized_groups.count():
            edge_dfs.append(
                large_group_linker(oversized_groups.select(*members.columns))
            )
            unresolved_groups = unresolved_groups.filter(
                F.col("outer_blocks") <= _MAX_OUTER_BLOCKS
            )
        edge_dfs.append(
            _connect_tiles(
                _build_unresolved_tiles(unresolved_groups), judge
            ).selectExpr(*_EDGE_EXPRS)
        )
    return union_all(edge_dfs)


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_buckets)


def _assign_blocks_with_hubs(members: DataFrame) -> DataFrame:
    num_blocks = F.col("blocks")
    is_hub = _hash_bucket(F.col("size"), 1) < NUM_HUBS
    if "is_hub" in members.columns:
        is_hub |= F.col("is_hub")
    block_ids = F.when(is_hub, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_hash_bucket(num_blocks, 2))
    )
    return members.withColumn("low_block", F.explode(block_ids)).withColumns(
        {
            "high_block": F.col("low_block"),
            "side": F.col("doc_id"),
            "leads": is_hub | (num_blocks == 1),
            "settled": F.lit(False),
        }
    )


def _find_unresolved_groups(
    members: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all unresolved groups, and separately those of groups exceeding ``_MAX_OUTER_BLOCKS``.

    In the first result, ``settled`` flags the members of the group's largest component.
    ``outer_blocks`` is the number of blocks needed for the group's unresolved members.
    """
    linked_members = edges.select(
        "group", "doc_id", "root", F.lit(True).alias("joined")
    ).distinct()
    largest = F.max(F.struct("count", "root")).alias("largest")
    largest_components = materialize(
        linked_members.groupBy("group", "root").count().groupBy("group").agg(largest),
        "largest-parts",
    )
    num_unresolved = F.col("size") - F.zeroifnull(F.col("count") + 1)
    unresolved_groups = lookup(
        members, largest_components.select("group", "largest.*"), "group"
    ).filter(num_unresolved > 0)
    unresolved_groups = unresolved_groups.withColumn(
        "outer_blocks", F.ceil(F.col("blocks") * (num_unresolved / F.col("size")))
    )
    is_resolved = F.col("joined").isNotNull() | F.col("doc_id").eqNullSafe(
        F.col("root")
    )
    flagged_members = unresolved_groups.join(
        linked_members, ["group", "doc_id", "root"], "left"
    ).withColumn("settled", is_resolved)
    return flagged_members, unresolved_groups.filter(
        F.col("outer_blocks") > _MAX_OUTER_BLOCKS
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles for step 2. Blocks of unresolved members are numbered before those of resolved members."""
    is_resolved = F.col("settled")
    num_blocks = F.col("blocks")
    num_outer_blocks = F.col("outer_blocks")
    block_id = F.when(
        is_resolved, num_outer_blocks + _hash_bucket(num_blocks, 3)
    ).otherwise(_hash_bucket(num_outer_blocks, 3))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_resolved, num_outer_blocks).otherwise(num_outer_blocks + num_blocks)
        - 1,
    )
    return members.withColumn("partner", F.explode(paired_blocks)).withColumns(
        {
            "low_block": F.least(block_id, "partner"),
            "high_block": F.greatest(block_id, "partner"),
            "side": F.when(block_id == F.col("partner"), F.col("doc_id")).otherwise(
                block_id
            ),
            "leads": F.lit(True),
        }
    )


def _connect_tiles(tiles: DataFrame, judge: PairMatcher) -> DataFrame:
    """Return (group, blocks, doc_id, root) for each member newly connected within its tile.

    ``root`` is the first member of the component in tile order. A pair is compared only if its members
    differ in ``side`` and at least one has ``leads`` set or is connected to a member that does.
    Members flagged as ``settled`` are treated as already connected.
    """
    return (
        tiles.select(
            *_TILE_KEY, "blocks", "doc_id", "side", "leads", "settled", "payload"
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("settled"), F.desc("leads"), "doc_id")
        .mapInArrow(
            partial(_connect_tile_batches, judge),
            "group long, blocks long, doc_id long, root long",
        )
    )


def _connect_tile_batches(judge: PairMatcher, batches: Batches) -> Batches:
    """Find components in many tiles at once by comparing each row with the row at offset 1, then 2, and so on."""
    for batch in rebatch_by_group(batches, _TILE_KEY):
        bounds = group_bounds(batch, _TILE_KEY)
        are_linked = judge(batch)
        side = numbers(batch["side"])
        is_leader = numbers(batch["leads"])
        tile_idx = parent_indices(bounds)
        left_idx = np.arange(len(batch))
        roots = initial_roots = np.where(
            numbers(batch["settled"]), bounds[tile_idx], left_idx
        )
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < bounds[tile_idx[left_idx] + 1]]
            if not len(left_idx):
                break
            left_roots = roots[left_idx]
            right_roots = roots[left_idx + offset]
            candidate_idx = left_idx[
                (left_roots != right_roots)
                & (side[left_idx] != side[left_idx + offset])
                & (is_leader[left_roots] | is_leader[right_roots])
            ]
            linked_idx = (
                candidate_idx[are_linked(candidate_idx, candidate_idx + offset)]
                if len(candidate_idx)
                else candidate_idx
            )
            if len(linked_idx):
                roots = min_connected_nodes(
                    roots[linked_idx], roots[linked_idx + offset], len(batch)
                )[roots]
        edges = batch.select(["group", "blocks", "doc_id"]).append_column(
            "root", batch["doc_id"].take(roots)
        )
        yield edges.filter(pa.array(roots != initial_roots))
