"""Brute-force reference implementations of the graph algorithms, and test graph generators."""

import random
from collections import defaultdict
from hashlib import md5
from itertools import combinations, pairwise


def digest(key):
    return md5(key.encode()).hexdigest()


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src] |= {dst} - {src}
        adjacency[dst] |= {src} - {dst}
    return dict(adjacency)


def distances(graph, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def components(edges):
    graph = build_adjacency(edges)
    return {frozenset(distances(graph, node)) for node in graph}


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def propagate_labels(edges, seeds, max_hops=None):
    """Return {(node, label, hops)} with each node's nearest label, or its smallest within ``max_hops`` if given."""
    graph = build_adjacency(edges)
    candidates = defaultdict(list)
    for seed, label in seeds:
        for node, hops in distances(graph, seed).items():
            if max_hops is None or hops <= max_hops:
                candidates[node].append((label, hops))
    sort_key = (lambda candidate: candidate[::-1]) if max_hops is None else None
    return {
        (node, *min(node_candidates, key=sort_key))
        for node, node_candidates in candidates.items()
    }


def k_core(edges, min_degree):
    pairs = canonicalize_edges(edges)
    while low_degree := {
        node
        for node, neighbors in build_adjacency(pairs).items()
        if len(neighbors) < min_degree
    }:
        pairs = {pair for pair in pairs if not low_degree & set(pair)}
    return pairs


def canonicalize_edges(edges):
    return {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}


def path(start, length):
    return list(pairwise(range(start, start + length + 1)))


def star(center, num_leaves):
    return [(center + leaf, center) for leaf in range(1, num_leaves + 1)]


def clique(start, size):
    return list(combinations(range(start, start + size), 2))


def random_graph(start, num_nodes, num_edges, seed=0):
    rng = random.Random(seed)
    return [
        (start + rng.randrange(num_nodes), start + rng.randrange(num_nodes))
        for _ in range(num_edges)
    ]


def shuffled(rows, seed=0):
    return random.Random(seed).sample(rows, len(rows))
