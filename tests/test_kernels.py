"""Tests for the in-task kernels on small random graphs, without Spark."""

import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from idweave.kernels.arrays import chunks, min_connected_nodes, factorize
from idweave.kernels.copies import drop_local_copies
from idweave.kernels.groups import local_stars
from idweave.kernels.traversal import flood_pieces, measure_pieces, peel_pieces
from tests import brute_force

NODES = st.integers(0, 15)
EDGES = st.lists(st.tuples(NODES, NODES), min_size=1, max_size=30)
EDGE_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_record_batches(rows, *column_names):
    columns = zip(*rows)
    return pa.table(
        {
            name: pa.array(column, pa.int64())
            for name, column in zip(column_names, columns)
        }
    ).to_batches(7)


def make_bucket_table(rows, *column_names):
    return pa.Table.from_batches(make_record_batches(rows, *column_names))


def output(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@hypothesis_settings
@given(EDGES)
def test_each_node_maps_to_min_node_in_component(edges):
    graph = brute_force.build_adjacency(edges)
    expected = [min(brute_force.distances(graph, node)) for node in range(16)]
    assert min_connected_nodes(*np.array(edges).T, 16).tolist() == expected


@hypothesis_settings
@given(EDGES, st.integers(1, 12))
def test_chunks_are_bounded_and_complete(edges, max_rows):
    tables = list(chunks(make_record_batches(edges, "src", "dst"), max_rows))
    assert all(0 < table.num_rows <= max_rows for table in tables)
    assert output(tables) == edges


@hypothesis_settings
@given(EDGES, st.integers(1, 12))
def test_local_stars_preserve_components(edges, max_rows):
    star_edges = output(local_stars(max_rows, make_record_batches(edges, "src", "dst")))
    assert all(leaf > centre for leaf, centre in star_edges)
    assert brute_force.components(star_edges) == brute_force.components(
        brute_force.canonicalize_edges(edges)
    )


@hypothesis_settings
@given(
    EDGES,
    st.lists(st.tuples(NODES, st.integers(-3, 3)), max_size=6),
    st.none() | st.integers(0, 4),
)
def test_label_propagation_finds_nearest_or_min_label(edges, seeds, max_hops):
    rows = [(*edge, None) for edge in edges] + [
        (node, None, label) for node, label in seeds
    ]
    max_steps = sys.maxsize if max_hops is None else max_hops
    actual = output(
        [
            flood_pieces(
                max_steps,
                max_hops is None,
                make_bucket_table(rows, "src", "dst", "label"),
            )
        ]
    )
    assert sorted(actual) == sorted(
        brute_force.propagate_labels(edges, seeds, max_hops)
    )


@hypothesis_settings
@given(EDGES, EDGES)
def test_shortest_path_lengths_match_brute_force(edges, query_pairs):
    graph = brute_force.build_adjacency(edges)
    non_adjacent_pairs = brute_force.canonicalize_edges(
        query_pairs
    ) - brute_force.canonicalize_edges(edges)
    rows = [(*edge, None) for edge in edges] + [
        (src, None, target) for src, target in non_adjacent_pairs
    ]
    expected = {
        (src, target, brute_force.distances(graph, src).get(target))
        for src, target in non_adjacent_pairs
    }
    actual = output([measure_pieces(make_bucket_table(rows, "src", "dst", "target"))])
    assert set(actual) == {row for row in expected if row[2] is not None}


@hypothesis_settings
@given(EDGES, st.integers(1, 4))
def test_k_core_matches_brute_force(edges, min_degree):
    edge_table = pa.Table.from_batches(
        make_record_batches(brute_force.canonicalize_edges(edges), "src", "dst"),
        EDGE_SCHEMA,
    )
    actual = output([peel_pieces(min_degree, edge_table)])
    assert set(actual) == brute_force.k_core(edges, min_degree)


def test_chunks_split_on_byte_limit_before_row_limit():
    batches = pa.table({"value": ["x" * 1000] * 100}).to_batches(10)
    assert [
        table.num_rows for table in chunks(batches, max_rows=100, max_bytes=30_000)
    ] == [30, 30, 30, 10]


def test_factorize_uses_all_struct_fields_and_distinguishes_null_from_empty():
    values = [
        {"scope": scope, "key": key}
        for scope, key in [(None, "a"), ("", "a"), (None, "b"), (None, "a")]
    ]
    uniques, (codes,) = factorize(pa.chunked_array([values]))
    assert codes.tolist() == [0, 1, 2, 0]
    assert uniques.to_pylist() == values[:3]


def test_local_deduplication_keeps_first_row():
    rows = [(1, None, 10), (1, 2, 11), (1, None, 12), (None, 1, 13)]
    deduplicated = output(
        drop_local_copies(["a", "b"], 100, make_record_batches(rows, "a", "b", "c"))
    )
    assert deduplicated == [(1, None, 10), (1, 2, 11), (None, 1, 13)]
