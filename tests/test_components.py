"""Tests for connected components and edge contraction, with tasks small enough to exercise every pass."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from idweave.algorithms.components import find_components
from idweave.algorithms.contraction import STAR_SALTS, contract
from idweave.errors import NotConverged
from idweave.plans.supplied_graph import contract_edges
from idweave.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import clique, path, random_graph, shuffled, star
from tests.support import bag, make_df, rows, read_table_rows

MIXED_EDGES = shuffled(
    path(0, 300)
    + star(1000, 300)
    + clique(2000, 12)
    + random_graph(3000, 300, 200)
    + [(-5, -5)]
)


def test_components_and_weights_match_brute_force(small_tasks):
    edges_df = make_df(
        small_tasks,
        [(*edge, sum(edge)) for edge in MIXED_EDGES],
        "src",
        "dst",
        "evidence",
    )
    actual = rows(find_components(edges_df, F.col("evidence")))
    assert brute_force.group_by_label(
        row[:2] for row in actual
    ) == brute_force.components(MIXED_EDGES)
    expected_weights = Counter()
    for edge in MIXED_EDGES:
        for node in edge:
            expected_weights[node] += sum(edge)
    assert {node: weight for node, _, weight in actual} == expected_weights


def test_passes_converge_quickly_without_key_skew(small_tasks):
    checkpoints = []

    def record_checkpoint(df, name):
        checkpoints.append(materialize(df, name))
        return checkpoints[-1]

    edges = shuffled(star(0, 600) + path(600, 600))
    find_components(
        make_df(small_tasks, edges, "src", "dst").coalesce(1), store=record_checkpoint
    )
    groups_df, *pass_dfs = checkpoints
    member_counts = [
        bag(groups_df.select("member")),
        *(bag(df.select("merged").dropna()) for df in pass_dfs),
    ]
    sizes = [counts.total() for counts in member_counts]
    assert sizes == sorted(sizes, reverse=True)
    assert len(pass_dfs) <= 10
    assert member_counts[0][(0,)] == len(edges) // 80
    assert max(max(counts.values()) for counts in member_counts) <= 25


def test_raises_when_components_do_not_converge(small_tasks):
    with pytest.raises(NotConverged):
        find_components(make_df(small_tasks, MIXED_EDGES, "src", "dst"), max_passes=1)


def assert_contraction_invariants(edges, contracted_edges):
    canonical_edges = brute_force.canonicalize_edges(edges)
    assert brute_force.components(contracted_edges) == brute_force.components(
        canonical_edges
    )
    assert all(src > dst for src, dst in contracted_edges)
    assert len(contracted_edges) <= len(canonical_edges)
    child_counts = Counter(
        (dst, src % STAR_SALTS)
        for src, dst in contracted_edges
        if (src - dst) % STAR_SALTS
    )
    assert set(child_counts.values()) == {1}


def test_contraction_preserves_components_and_salts_hubs(small_tasks):
    edges = shuffled(
        MIXED_EDGES + [(-(10**6), leaf) for leaf in range(-40 * 256, 40 * 256, 256)] * 2
    )
    assert_contraction_invariants(
        edges, rows(contract(make_df(small_tasks, edges, "src", "dst")))
    )


def test_supplied_graph_contraction_satisfies_invariants(spark, data_dir):
    edges = [
        (row["src_id"], row["dst_id"])
        for row in read_table_rows(data_dir, "graph_edges")
    ]
    assert_contraction_invariants(edges, rows(contract_edges(spark, data_dir)))
