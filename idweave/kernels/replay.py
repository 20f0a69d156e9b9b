"""Replay the full history of the small components bucketed by :mod:`idweave.algorithms.pieces`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.functions.identifiers import KEY_SEPARATOR
from idweave.kernels.arrays import min_connected_nodes, factorize, invert_permutation

TRANSITION_SCHEMA = "node string, day date, leader string, earlier string"
_NO_NODE = -1


def replay_pieces(pairs: pa.Table) -> pa.Table:
    """Replay (src, dst, day, weight) pairs and return (node, day, leader, earlier) for each representative change.

    Each day's pairs are added incrementally, and representatives are recomputed only for the affected components.
    """
    pairs = pairs.sort_by("day")
    nodes, (src, dst) = factorize(pairs["src"], pairs["dst"])
    edge_weight = pairs["weight"].to_numpy()
    text_rank = _text_ranks(nodes)
    root = np.arange(len(nodes))
    node_weight = np.zeros(len(nodes), np.int64)
    leader = np.full(len(nodes), _NO_NODE)
    _, day_starts = np.unique(pairs["day"].to_numpy(), return_index=True)
    transitions = []
    for rows in np.split(np.arange(len(pairs)), day_starts[1:]):
        for endpoints in (src, dst):
            np.add.at(node_weight, endpoints[rows], edge_weight[rows])
        root = min_connected_nodes(root[src[rows]], root[dst[rows]], len(nodes))[root]
        members = np.flatnonzero(np.isin(root, root[src[rows]], kind="table"))
        members = members[
            np.lexsort((text_rank[members], node_weight[members], root[members]))
        ]
        component_starts = np.flatnonzero(np.diff(root[members], prepend=-1))
        new_leader = np.repeat(
            members[component_starts], np.diff(component_starts, append=len(members))
        )
        changed = np.flatnonzero(new_leader != leader[members])
        transitions.append(
            [
                members[changed],
                np.full(len(changed), rows[0]),
                new_leader[changed],
                leader[members[changed]],
            ]
        )
        leader[members] = new_leader
    node_idx, row_idx, next_leader, prev_leader = np.concatenate(transitions, axis=1)
    prev_leader = pa.array(prev_leader, mask=prev_leader == _NO_NODE)
    columns = (
        nodes.take(node_idx),
        pairs["day"].take(row_idx),
        nodes.take(next_leader),
        nodes.take(prev_leader),
    )
    return pa.table(columns, ["node", "day", "leader", "earlier"])


def _text_ranks(keys: pa.Array) -> np.ndarray:
    """Return the rank of each identifier key when sorted by (value, type)."""
    parts = pc.split_pattern(keys, KEY_SEPARATOR, max_splits=1)
    sort_keys = pa.table(
        {"value": pc.list_element(parts, 1), "type": pc.list_element(parts, 0)}
    )
    return invert_permutation(
        pc.sort_indices(
            sort_keys, [("value", "ascending"), ("type", "ascending")]
        ).to_numpy()
    )
