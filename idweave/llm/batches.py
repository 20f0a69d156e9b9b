"""Utilities for splitting Arrow batches into size-bounded chunks and working with ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.kernels.arrays import Batches

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices with about ``max_bytes`` of text each. Individual texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    bounds = run_bounds(counts_to_offsets(sizes)[:-1] // max_bytes)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def split_text_batches(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], max_bytes: int = 4 * CHUNK_BYTES
) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans batches. The caller must limit group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            combined = pa.concat_batches([*pending, batch[start : start + step]])
            last_group_start = int(group_bounds(combined, keys)[-2])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Apply :func:`run_bounds` to the numeric key columns of a batch."""
    return run_bounds(*(numbers(batch[key]) for key in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in a ragged array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def byte_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string column by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's bytes and offsets, the inverse of :func:`byte_strings`. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
