"""Tests that kernel memory usage stays within a small multiple of the input size."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from idweave.kernels.arrays import GRAPH_BYTES, factorize
from idweave.kernels.groups import group_edges

# A memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())
NUMBERS = st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), max_size=40)


@pytest.fixture
def traced():
    tracemalloc.start()
    yield
    tracemalloc.stop()


@pytest.fixture
def arrow_pool():
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    yield COUNTING_POOL
    pa.set_memory_pool(original_pool)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(NUMBERS, NUMBERS, st.lists(st.none(), max_size=2))
def test_factorize_orders_integers_by_first_occurrence(left, right, nulls):
    columns = [left, nulls + right]
    uniques, codes = factorize(
        *(pa.chunked_array([column], pa.int64()) for column in columns)
    )
    assert uniques.to_pylist() == list(dict.fromkeys(left + nulls + right))
    assert [uniques.take(column).to_pylist() for column in codes] == columns


def test_factorize_peak_memory_is_bounded_for_full_integer_chunk(traced, arrow_pool):
    nodes = pa.chunked_array([np.random.default_rng(0).permutation(GRAPH_BYTES // 8)])
    assert len(factorize(nodes)[0]) == len(nodes)
    assert (
        tracemalloc.get_traced_memory()[1] + arrow_pool.max_memory() < 8 * GRAPH_BYTES
    )


def test_chunk_is_freed_before_next_is_read(traced, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    memory_samples = []

    def generate_edge_batches():
        for start in range(0, 300_000, 10_000):
            memory_samples.append(tracemalloc.get_traced_memory()[0])
            src = np.arange(start, start + 10_000)
            yield pa.record_batch({"src": src, "dst": -1 - src})

    assert sum(map(len, group_edges(100_000, generate_edge_batches()))) == 600_000
    chunk_bytes = 100_000 * 16
    assert max(memory_samples) - memory_samples[1] < 1.5 * chunk_bytes
