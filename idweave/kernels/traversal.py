"""Graph traversal kernels for the small components bucketed by :mod:`idweave.algorithms.pieces`.

A bucket contains edge rows (src, dst) and query rows, which have a null ``dst`` and refer to the node ``src``.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.kernels.arrays import min_connected_nodes, factorize

_UNREACHED = np.iinfo(np.int64).max


def flood_pieces(max_hops: int, keep_first: bool, rows: pa.Table) -> pa.Table:
    """Propagate labels from seeds (src, label) along the edges and return (node, label, hops) for each reached node.

    With ``keep_first`` a node keeps the smallest of the labels that reach it first, otherwise the smallest overall.
    """
    edges = _filter_not_null(rows, "dst")
    seeds = _sort_by_label(_filter_not_null(rows, "label"))
    nodes, (src, dst, seed_nodes) = factorize(edges["src"], edges["dst"], seeds["src"])
    labels, (label_rank,) = factorize(seeds["label"])
    node_labels = np.full(len(nodes), _UNREACHED)
    np.minimum.at(node_labels, seed_nodes, label_rank)
    hops = _propagate_labels(src, dst, node_labels, max_hops, keep_first)
    reached = np.flatnonzero(node_labels != _UNREACHED)
    return pa.table(
        {
            "node": nodes.take(reached),
            "label": labels.take(node_labels[reached]),
            "hops": hops[reached],
        }
    )


def settle_pieces(max_hops: int, keep_first: bool, rows: pa.Table) -> pa.Table:
    """Propagate labels from seeds (src, label, hops) along edges weighted by ``length``.

    Returns (node, label, hops) for each label a node accepts. Labels are processed in order of distance,
    as in Dijkstra's algorithm. With ``keep_first`` a node accepts only its first label, otherwise every
    label smaller than its current one.
    """
    edges = _filter_not_null(rows, "dst")
    seeds = _sort_by_label(_filter_not_null(rows, "label"))
    nodes, (src, dst, seed_nodes) = factorize(edges["src"], edges["dst"], seeds["src"])
    labels, (label_rank,) = factorize(seeds["label"])
    adjacency = defaultdict(list)
    for u, v, length in zip(src.tolist(), dst.tolist(), edges["length"].to_pylist()):
        adjacency[u].append((v, length))
        adjacency[v].append((u, length))
    heap = sorted(
        zip(seeds["hops"].to_pylist(), label_rank.tolist(), seed_nodes.tolist())
    )
    label_bound = [len(labels)] * len(nodes)
    accepted = []
    while heap:
        hops, label, node = heappop(heap)
        if hops <= max_hops and label < label_bound[node]:
            label_bound[node] = 0 if keep_first else label
            accepted.append((node, label, hops))
            for neighbour, length in adjacency[node]:
                if label < label_bound[neighbour]:
                    heappush(heap, (hops + length, label, neighbour))
    node, label, hops = np.array(accepted, np.int32).reshape(-1, 3).T
    return pa.table(
        {"node": nodes.take(node), "label": labels.take(label), "hops": hops}
    )


def measure_pieces(rows: pa.Table) -> pa.Table:
    """Return shortest path lengths (src, dst, hops) for connected (src, target) queries, which must not be adjacent.

    A shortest path either passes through its component's pivot, the node with the most edges and queries, or
    is unaffected by removing it. One breadth-first search per pivot therefore serves all queries, and pivots
    are removed until every query is resolved.
    """
    edges = _filter_not_null(rows, "dst")
    queries = _filter_not_null(rows, "target")
    nodes, (src, dst, query_src, query_dst) = factorize(
        edges["src"], edges["dst"], queries["src"], queries["target"]
    )
    min_hops = np.full(len(query_src), _UNREACHED)
    while True:
        component = min_connected_nodes(src, dst, len(nodes))
        # Two hops is the minimum distance between non-adjacent nodes.
        pending = np.flatnonzero(
            (component[query_src] == component[query_dst]) & (min_hops > 2)
        )
        if not len(pending):
            break
        sources = query_src[pending]
        targets = query_dst[pending]
        is_needed = np.isin(component[src], component[sources])
        src, dst = src[is_needed], dst[is_needed]
        is_pivot = _most_frequent_node_mask(
            component, np.concatenate([src, dst, sources, targets])
        )
        hops = _propagate_labels(
            src, dst, np.where(is_pivot, 0, _UNREACHED), len(nodes), keep_first=True
        )
        min_hops[pending] = np.minimum(min_hops[pending], hops[sources] + hops[targets])
        avoids_pivots = ~(is_pivot[src] | is_pivot[dst])
        src, dst = src[avoids_pivots], dst[avoids_pivots]
    reachable = np.flatnonzero(min_hops != _UNREACHED)
    hops = min_hops[reachable].astype(np.int32)
    return pa.table(
        {
            "src": nodes.take(query_src[reachable]),
            "dst": nodes.take(query_dst[reachable]),
            "hops": hops,
        }
    )


def peel_pieces(min_degree: int, pairs: pa.Table) -> pa.Table:
    """Return the (src, dst) pairs of the k-core by repeatedly removing nodes with degree below ``min_degree``."""
    nodes, (src, dst) = factorize(pairs["src"], pairs["dst"])
    while True:
        has_min_degree = (
            np.bincount(np.concatenate([src, dst]), minlength=len(nodes)) >= min_degree
        )
        edge_mask = has_min_degree[src] & has_min_degree[dst]
        if edge_mask.all():
            break
        src, dst = src[edge_mask], dst[edge_mask]
    return pa.table({"src": nodes.take(src), "dst": nodes.take(dst)})


def _filter_not_null(table: pa.Table, column: str) -> pa.Table:
    return table.filter(pc.is_valid(table[column]))


def _sort_by_label(seeds: pa.Table) -> pa.Table:
    """Sort seeds by label using Spark's ordering, which compares structs field by field."""
    fields = seeds.select(["label"]).flatten()
    return seeds.take(
        pc.sort_indices(
            fields, [(index, "ascending") for index in range(fields.num_columns)]
        )
    )


def _propagate_labels(
    src: np.ndarray,
    dst: np.ndarray,
    labels: np.ndarray,
    max_hops: int,
    keep_first: bool,
) -> np.ndarray:
    """Propagate ``labels`` along the edges in place and return the hop at which each node last changed."""
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    neighbours = dst[np.argsort(src)]
    degree = np.bincount(src, minlength=len(labels))
    offsets = np.cumsum(degree) - degree
    changed_at = np.zeros(len(labels), np.int32)
    frontier = np.flatnonzero(labels != _UNREACHED)
    hop = 0
    while len(frontier) and hop < max_hops:
        hop += 1
        targets = neighbours[_concat_ranges(offsets[frontier], degree[frontier])]
        candidate_labels = np.repeat(labels[frontier], degree[frontier])
        should_update = (
            labels[targets] == _UNREACHED
            if keep_first
            else candidate_labels < labels[targets]
        )
        np.minimum.at(labels, targets[should_update], candidate_labels[should_update])
        frontier = np.unique(targets[should_update])
        changed_at[frontier] = hop
    return changed_at


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _most_frequent_node_mask(
    component: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Return a mask of each component's most frequent node. Random tie-breaking roughly bisects long chains."""
    num_nodes = len(component)
    score = np.bincount(
        occurrences, minlength=num_nodes
    ) * num_nodes + np.random.default_rng(0).permutation(num_nodes)
    max_score = np.zeros(num_nodes, np.int64)
    np.maximum.at(max_score, component, score)
    return score == max_score[component]
