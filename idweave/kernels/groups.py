"""Task-side kernels for :mod:`idweave.algorithms.components` and :mod:`idweave.algorithms.contraction`."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from idweave.kernels.arrays import (
    GRAPH_BYTES,
    Batches,
    chunks,
    min_connected_nodes,
    factorize,
    invert_permutation,
    to_batches,
)

# A group ID stores the task's partition ID in its high bits and a counter in this many low bits.
_GROUP_BITS_PER_TASK = 36


def group_edges(max_rows: int, batches: Batches) -> Batches:
    """Yield (member, group) for the components of each chunk of (src, dst) edges. Group IDs are unique across tasks."""
    id_offset = TaskContext.get().partitionId() << _GROUP_BITS_PER_TASK
    for edges in chunks(batches, max_rows, GRAPH_BYTES):
        nodes, (src, dst) = factorize(edges["src"], edges["dst"])
        group_ids = id_offset + min_connected_nodes(src, dst, len(nodes))
        yield from to_batches(
            member=nodes, group=group_ids, **_sum_weights(edges, len(nodes), src, dst)
        )
        id_offset += len(nodes)
        # Free these now so they do not hold memory while the next chunk is read and factorized.
        del edges, nodes, src, dst, group_ids
        pa.default_memory_pool().release_unused()


def merge_groups(memberships: pa.Table) -> pa.Table:
    """Merge the groups that share a member, given (member, group, rank) rows.

    Returns one (member, group) row per member and one (merged, group) row per merged group.
    """
    members, (member_idx,) = factorize(memberships["member"])
    groups, member_group, representative = _find_overlaps(memberships, member_idx)
    merged_idx = np.flatnonzero(np.bincount(representative)[representative] > 1)
    weight_column = _sum_weights(memberships, len(members), member_idx)
    assignments = pa.table(
        {"member": members, "group": groups[member_group], **weight_column}
    )
    merges = pa.table(
        {"merged": groups[merged_idx], "group": groups[representative[merged_idx]]}
    )
    return pa.concat_tables([assignments, merges], promote_options="default")


def finish_groups(memberships: pa.Table) -> pa.Table:
    """Return each member's final group as (group, final), given the last remaining bucket of (member, group, rank)."""
    members, (member_idx,) = factorize(memberships["member"])
    groups, member_group, representative = _find_overlaps(memberships, member_idx)
    return pa.table({"group": members, "final": groups[representative[member_group]]})


def local_stars(max_rows: int, batches: Batches) -> Batches:
    """Replace each chunk's (src, dst) edges with one star graph per component, centred on its minimum node."""
    for edges in chunks(batches, max_rows, GRAPH_BYTES):
        nodes, (src, dst) = factorize(edges["src"], edges["dst"])
        sort_order = pc.sort_indices(nodes).to_numpy()
        rank = invert_permutation(sort_order)
        centre = min_connected_nodes(rank[src], rank[dst], len(nodes))
        leaves = np.flatnonzero(centre != np.arange(len(nodes)))
        yield from to_batches(
            src=nodes.take(sort_order[leaves]),
            dst=nodes.take(sort_order[centre[leaves]]),
        )


class _Overlaps(NamedTuple):
    """Group IDs sorted by rank (``groups``), and two arrays of indices into them.

    ``home`` maps each member to one of its groups. ``leader`` maps each group to the first group in its component.
    """

    groups: np.ndarray
    home: np.ndarray
    leader: np.ndarray


def _find_overlaps(memberships: pa.Table, member_idx: np.ndarray) -> _Overlaps:
    groups, (group_idx,) = factorize(memberships["group"])
    rank = np.empty(len(groups), np.int64)
    rank[group_idx] = memberships["rank"].to_numpy()
    order = np.argsort(rank)
    group_idx = invert_permutation(order)[group_idx]
    member_group = np.empty(member_idx.max() + 1, np.int64)
    member_group[member_idx] = group_idx
    return _Overlaps(
        groups.to_numpy()[order],
        member_group,
        min_connected_nodes(group_idx, member_group[member_idx], len(groups)),
    )


def _sum_weights(
    table: pa.Table, num_nodes: int, *node_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the ``weight`` column per node, or return an empty dict if the table has no such column.

    The second node of each row uses ``dst_weight`` instead, if that column exists.
    """
    if "weight" not in table.column_names:
        return {}
    totals = np.zeros(num_nodes, np.int64)
    for indices, column in zip(node_indices, ("weight", "dst_weight")):
        np.add.at(
            totals,
            indices,
            table[column if column in table.column_names else "weight"].to_numpy(),
        )
    return {"weight": totals}
