"""Map-side deduplication for :func:`idweave.streaming.copies.deduplicate_stream`."""

from __future__ import annotations

from idweave.kernels.arrays import (
    OUTPUT_BATCH_ROWS,
    Batches,
    chunks,
    first_occurrences,
    factorize,
)


def drop_local_copies(keys: list[str], max_rows: int, batches: Batches) -> Batches:
    """Deduplicate each chunk on ``keys``, keeping the first row. Nulls compare as equal."""
    for chunk in chunks(batches, max_rows):
        _, (codes,) = factorize(chunk.select(keys).to_struct_array())
        yield from chunk.take(first_occurrences(codes)).to_batches(OUTPUT_BATCH_ROWS)
