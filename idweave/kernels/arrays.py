"""Conversions between Arrow batches and NumPy arrays of dense integer codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

MAX_CHUNK_BYTES = 128 << 20
# Input size per graph kernel call. Its hash tables, copies and index arrays use several times as much memory.
GRAPH_BYTES = 16 << 20
OUTPUT_BATCH_ROWS = 50_000


def chunks(
    batches: Batches, max_rows: int, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into non-empty tables of at most ``max_rows`` rows, flushing each once it reaches ``max_bytes``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            batch_slice = batch[start : start + max_rows]
            if num_rows + batch_slice.num_rows > max_rows or num_bytes >= max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
            buffer.append(batch_slice)
            num_rows += batch_slice.num_rows
            num_bytes += batch_slice.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_batches(**columns) -> list[pa.RecordBatch]:
    """Convert equal-length columns to output record batches."""
    return pa.table(columns).to_batches(OUTPUT_BATCH_ROWS)


def factorize(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the columns' distinct values in order of first appearance, and each column as indices into them."""
    value_type = columns[0].type
    values = pa.chunked_array(
        [chunk for column in columns for chunk in column.cast(value_type).chunks],
        value_type,
    )
    uniques, codes = _encode(values)
    column_ends = np.cumsum([len(column) for column in columns])
    return uniques, np.split(codes, column_ends[:-1])


def _encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    if not len(values):
        return pa.array([], values.type), np.empty(0, np.int64)
    if pa.types.is_struct(values.type):
        return _encode_structs(values)
    if pa.types.is_int64(values.type) and not values.null_count:
        return _encode_numbers(values.to_numpy())
    encoded = pc.dictionary_encode(values, null_encoding="encode").chunks
    # NumPy cannot reuse the hash table's memory until Arrow's memory pool releases it.
    pa.default_memory_pool().release_unused()
    return encoded[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded], dtype=np.int64
    )


def _encode_numbers(values: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Factorize integers by sorting, since Arrow's hash table grows 4x and uses up to 240 bytes per distinct value."""
    order = np.argsort(values)
    is_run_start = _differs_from_previous(values[order])
    first_rows = np.minimum.reduceat(order, np.flatnonzero(is_run_start))
    is_first = np.zeros(len(values), bool)
    is_first[first_rows] = True
    run_codes = np.cumsum(is_first, dtype=np.int32)[first_rows] - 1
    del first_rows
    codes = np.empty(len(values), np.int64)
    codes[order] = run_codes[np.cumsum(is_run_start, dtype=np.int32) - 1]
    return pa.array(values[is_first]), codes


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _encode_structs(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Factorize structs by encoding each field and combining the codes, since Arrow cannot hash structs."""
    fields = [_encode(field) for field in values.flatten()]
    _, codes = fields[0]
    for uniques, field_codes in fields[1:]:
        _, codes = _encode_numbers(codes * len(uniques) + field_codes)
    first_rows = first_occurrences(codes)
    columns = [uniques.take(field_codes[first_rows]) for uniques, field_codes in fields]
    return pa.StructArray.from_arrays(columns, fields=list(values.type)), codes


def first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the row index of each value's first occurrence, given the codes from :func:`factorize`."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each element to its index in ``order``."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def min_connected_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in the connected component of each of ``num_nodes`` nodes.

    Each step hooks every root under its smallest neighbour, flattens the trees by pointer jumping,
    and keeps only the edges that still connect different trees.
    """
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
        crosses_trees = src != dst
        src, dst = src[crosses_trees], dst[crosses_trees]
    return root
