"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle is hashed to one bucket. The bucket's register stores its minimum hash in floating-point form,
using 16 bits instead of 64: the number of leading zeros and the ten bits after the first set bit.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.llm.batches import counts_to_offsets, parent_indices, concat_ranges
from idweave.llm.words import ODD_MULTIPLIER, hash_ngrams, splitmix64, split_words

BUCKETS = 256
MANTISSA_BITS = 10
EMPTY = 0

_HASH_BITS = 53
_MAX_CELL_BITS = 24
_NO_HASH = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Ragged array of shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, distinct and ascending."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def members(self) -> list[np.ndarray]:
        """Return one array view per set."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def shared_sizes(self) -> np.ndarray:
        """Return an upper bound on the number of shingles each set shares with the other sets.

        Counts shingles whose hash table cell is hit more than once. The false positive rate is at most
        1/8, unless the sets contain millions of shingles.
        """
        cell_bits = min(len(self.hashes).bit_length() + 3, _MAX_CELL_BITS)
        cells = (self.hashes >> np.uint64(64 - cell_bits)).astype(np.int32)
        sorted_cells = np.sort(cells)
        is_shared = np.zeros(1 << cell_bits, bool)
        is_shared[sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]] = True
        return np.diff(counts_to_offsets(is_shared[cells])[self.bounds])


def shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Return the distinct word n-gram hashes of each text after ASCII lowercasing.

    A text with at least one but fewer than ``shingle_words`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts()
    starts = words.bounds[:-1]
    ngrams = np.pad(hash_ngrams(word_hashes, shingle_words), (0, shingle_words))
    for length in range(1, shingle_words):
        short_starts = starts[word_counts == length]
        ngrams[short_starts] = hash_ngrams(
            word_hashes[(short_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    multisets = ShingleSets(
        ngrams[concat_ranges(starts, shingle_counts)], counts_to_offsets(shingle_counts)
    )
    for members in multisets.members():
        members.sort()
    is_first = np.ones(len(multisets.hashes) + 1, bool)
    is_first[1:-1] = multisets.hashes[1:] != multisets.hashes[:-1]
    is_first[multisets.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return ShingleSets(
        multisets.hashes[unique_indices],
        np.searchsorted(unique_indices, multisets.bounds),
    )


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute registers indexed by (set, bucket). A hash's low bits select the bucket and its high bits are compared."""
    min_hashes = np.full(len(sets.sizes()) * BUCKETS, _NO_HASH)
    buckets = (sets.hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
    np.minimum.at(
        min_hashes, parent_indices(sets.bounds) * BUCKETS + buckets, sets.hashes
    )
    fraction, exponent = np.frexp(
        min_hashes >> np.uint64(64 - _HASH_BITS) | np.uint64(1)
    )
    leading_zeros = _HASH_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.where(
        min_hashes == _NO_HASH, EMPTY, (leading_zeros + 1) << MANTISSA_BITS | mantissa
    )
    return registers.astype(np.uint16).reshape(-1, BUCKETS)


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_sizes = (
        size
        for size in range(1, BUCKETS + 1)
        if (1 - similarity**size) ** (BUCKETS // size) <= miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute LSH keys indexed by (set, band) by hashing each band's index and its ``band_size`` registers."""
    num_bands = BUCKETS // band_size
    densified = _densify(registers)[:, : num_bands * band_size].reshape(
        len(registers), num_bands, band_size
    )
    keys = np.tile(
        splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(registers), 1)
    )
    for row in range(band_size):
        keys = splitmix64(keys * ODD_MULTIPLIER + densified[:, :, row])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty bucket in its probe order.

    Every register is tagged with its source bucket index. Without densification, two short texts would
    collide in a band just because it is empty in both.
    """
    flat = registers.ravel()
    source_indices = np.arange(len(flat))
    pending = np.flatnonzero(
        (registers == EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _DENSIFICATION_ORDER:
        if not len(pending):
            break
        buckets = pending % BUCKETS
        source_indices[pending] = pending - buckets + probe_buckets[buckets]
        pending = pending[flat[source_indices[pending]] == EMPTY]
    return (
        (source_indices % BUCKETS << 16 | flat[source_indices])
        .astype(np.uint64)
        .reshape(registers.shape)
    )


# Probe order indexed by (attempt, bucket). Each bucket has its own pseudo-random permutation of all buckets.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def collision_rate(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the probability that sketches of two disjoint sets have the same non-empty register in a bucket.

    A bucket's minimum hash is approximately exponentially distributed. For each leading-zero count,
    the probability is the mantissa step width times the integral of the product of the two densities.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    total_rate = np.maximum(left_rate + right_rate, 1 / BUCKETS)
    edges = 0.5 ** np.arange(int(np.log2(total_rate.max(initial=1))) + 10)
    mass = np.diff(np.exp(-total_rate[:, None] * edges), axis=1)
    return (
        left_rate * right_rate / total_rate * (mass @ edges[1:]) / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets used for each pair of sketches."""
    num_occupied = np.count_nonzero(left | right, axis=1)
    num_matches = num_occupied - np.count_nonzero(left != right, axis=1)
    num_occupied = np.maximum(num_occupied, 1)
    expected_collisions = BUCKETS * collision_rate(left_sizes, right_sizes)
    return (num_matches - expected_collisions) / (
        num_occupied - expected_collisions
    ), num_occupied
