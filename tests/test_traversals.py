"""Compare graph traversals with brute-force results on graphs with both small and oversized components."""

import pytest
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.cores import k_core_edges
from idweave.algorithms.distances import shortest_path_lengths
from idweave.algorithms.flooding import min_labels, nearest_labels
from idweave.algorithms.pieces import partition_by_component, assign_components
from idweave.algorithms.trees import subtree_totals
from idweave.settings import TASK_ROWS_KEY, session_settings
from tests import brute_force
from tests.brute_force import clique, path, random_graph, canonicalize_edges, star
from tests.support import make_df, rows

# A star with a long tail, which is oversized until its hub is removed, plus two small components.
STAR_WITH_TAIL_EDGES = canonicalize_edges(
    star(0, 40) + path(40, 18) + path(100, 12) + clique(200, 4)
)

# A hub at the end of a chain that is oversized by itself, with a clique halfway along that cannot be contracted.
LONG_TAIL_EDGES = canonicalize_edges(
    star(0, 30) + path(30, 240) + clique(300, 8) + [(150, 300)]
)
LADDER_EDGES = canonicalize_edges(
    path(0, 80) + path(100, 80) + [(step, 100 + step) for step in range(81)]
)


@pytest.fixture(autouse=True)
def pieces_of_twenty_edges(spark):
    with session_settings(spark, {TASK_ROWS_KEY: "80"}):
        yield


def test_only_components_above_edge_limit_are_oversized(spark):
    edges_df = make_df(spark, path(0, 20) + path(100, 21), "src", "dst")
    partitioned = partition_by_component(
        assign_components(edges_df, label_components(edges_df))
    )
    assert rows(partitioned.small.select("src", "dst")) == set(path(0, 20))
    assert rows(partitioned.oversized.select("src", "dst")) == set(path(100, 21))


def test_nearest_labels(spark):
    seeds = [(3, "b"), (4, "a"), (58, "c"), (100, "b"), (112, "a")]
    result = nearest_labels(
        make_df(spark, STAR_WITH_TAIL_EDGES, "src", "dst"),
        make_df(spark, seeds, "node", "label"),
    )
    assert rows(result) == brute_force.propagate_labels(STAR_WITH_TAIL_EDGES, seeds)


def test_oversized_component_without_seed_stays_unlabelled(spark):
    seeds = [(100, "a"), (999, "alone")]
    result = nearest_labels(
        make_df(spark, STAR_WITH_TAIL_EDGES, "src", "dst"),
        make_df(spark, seeds, "node", "label"),
    )
    assert rows(result) == brute_force.propagate_labels(STAR_WITH_TAIL_EDGES, seeds)


@pytest.mark.parametrize("max_hops", [0, 9])
def test_min_labels_respects_max_hops(spark, max_hops):
    seeds = [
        (node, (node * 37) % 61)
        for node in brute_force.build_adjacency(STAR_WITH_TAIL_EDGES)
        if node % 3
    ]
    result = min_labels(
        make_df(spark, STAR_WITH_TAIL_EDGES, "src", "dst"),
        make_df(spark, seeds, "node", "label"),
        max_hops,
    )
    assert rows(result) == brute_force.propagate_labels(
        STAR_WITH_TAIL_EDGES, seeds, max_hops
    )


def test_min_labels_on_component_still_oversized_after_hub_removal(spark):
    edges = canonicalize_edges(star(0, 6) + clique(6, 8) + path(13, 7))
    seeds = [(node, node) for node in brute_force.build_adjacency(edges) if node > 6]
    result = min_labels(
        make_df(spark, edges, "src", "dst"), make_df(spark, seeds, "node", "label"), 6
    )
    assert rows(result) == brute_force.propagate_labels(edges, seeds, 6)


def test_nearest_labels_on_long_chain_takes_far_fewer_steps_than_hops(spark, written):
    seeds = [(270, "end"), (269, "near")]
    result = nearest_labels(
        make_df(spark, LONG_TAIL_EDGES, "src", "dst"),
        make_df(spark, seeds, "node", "label"),
    )
    assert rows(result) == brute_force.propagate_labels(LONG_TAIL_EDGES, seeds)
    assert len(written) < 90


def test_min_labels_on_long_chain(spark, written):
    seeds = [
        (node, (node * 37) % 311)
        for node in brute_force.build_adjacency(LONG_TAIL_EDGES)
        if node % 3
    ]
    result = min_labels(
        make_df(spark, LONG_TAIL_EDGES, "src", "dst"),
        make_df(spark, seeds, "node", "label"),
        100,
    )
    assert rows(result) == brute_force.propagate_labels(LONG_TAIL_EDGES, seeds, 100)
    assert len(written) < 200


@pytest.mark.parametrize(
    "edges, min_degree",
    [(LONG_TAIL_EDGES, 2), (LADDER_EDGES | canonicalize_edges(clique(180, 5)), 3)],
)
def test_k_core_prunes_low_degree_chain_in_few_steps(spark, written, edges, min_degree):
    assert rows(
        k_core_edges(make_df(spark, edges, "src", "dst"), min_degree)
    ) == brute_force.k_core(edges, min_degree)
    assert len(written) < 40


def test_shortest_paths_do_not_materialize_hub_neighbours_per_pair(spark, written):
    hubs, degree = range(0, 5000, 100), 60
    edges = [
        edge
        for hub in hubs
        for edge in [
            *star(hub, degree),
            (hub + 1, hub + 2),
            (hub + 3, (hub + 104) % 5000),
        ]
    ]
    edges += [(0, 2500), (1205, 3700), (4, 5), (5, 6), (6, 4007)]
    graph = brute_force.build_adjacency(edges)
    query_pairs = brute_force.shuffled(
        clique(0, 5) + list(zip(graph, brute_force.shuffled(list(graph))))
    )[:600] + [(5, 4007)]
    with session_settings(spark, {TASK_ROWS_KEY: "12000"}):
        result = shortest_path_lengths(
            make_df(spark, edges, "src", "dst"),
            make_df(spark, query_pairs, "src", "dst"),
        )
    assert rows(result) == {
        (*sorted((a, b)), brute_force.distances(graph, a)[b]) for a, b in query_pairs
    }
    assert (
        max(written)
        < 2 * (len(edges) + len(query_pairs))
        < len(query_pairs) * degree / 4
    )


def test_shortest_paths_via_hub_bypassing_hub_and_without_hubs(spark):
    wheel = star(0, 30) + path(1, 8) + path(30, 6)
    ladder = (
        path(100, 12)
        + path(200, 12)
        + [(100 + step, 200 + step) for step in range(0, 13, 3)]
    )
    edges = wheel + ladder + path(300, 9) + [(400, 400)]
    query_pairs = [
        (1, 3),
        (2, 20),
        (36, 33),
        (36, 5),
        (0, 35),
        (101, 202),
        (104, 207),
        (100, 102),
        (300, 309),
    ]
    query_pairs += [(1, 2), (2, 1), (400, 400), (1, 100), (999, 999), (1, 999)]
    graph = brute_force.build_adjacency(edges)
    expected = {
        (*sorted((a, b)), brute_force.distances(graph, a).get(b))
        for a, b in query_pairs
        if a in graph
    }
    result = shortest_path_lengths(
        make_df(spark, edges, "src", "dst"), make_df(spark, query_pairs, "src", "dst")
    )
    assert rows(result) == {row for row in expected if row[2] is not None}


@pytest.mark.parametrize("min_degree", [2, 3])
def test_k_core_edges(spark, min_degree):
    edges = (
        clique(0, 8)
        + path(7, 3)
        + random_graph(100, 14, 19)
        + clique(200, 4)
        + path(203, 12)
    )
    assert rows(
        k_core_edges(make_df(spark, edges, "src", "dst"), min_degree)
    ) == brute_force.k_core(edges, min_degree)


def test_subtree_totals(spark):
    parents = {
        0: None,
        50: None,
        **{node: node - 1 for node in range(1, 12)},
        **{node: 4 for node in range(20, 30)},
    }
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        ancestor = node
        while ancestor is not None:
            expected[ancestor] += node
            ancestor = parents[ancestor]
    tree_df = make_df(
        spark,
        [(node, parent, node) for node, parent in parents.items()],
        "node",
        "parent",
        "total",
    )
    assert dict(rows(subtree_totals(tree_df, {"total": F.sum}))) == expected
