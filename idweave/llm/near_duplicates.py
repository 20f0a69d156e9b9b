"""Near-duplicate detection using HyperMinHash LSH, with verification on the full shingle sets.

1. Sketch every text in one pass. Documents with identical sets are collapsed, so they add no comparisons.
2. Documents that match on a band of registers share an LSH bucket.
3. Within a bucket, a pair is a *candidate* unless its collision-corrected Jaccard estimate is far below
   the threshold. The connected components of these pairs form candidate groups.
4. Co-locate each group's texts once and verify its candidate pairs on their full shingle sets.
5. Compute connected components over the verified edges.

Steps 3 and 4 use :mod:`idweave.llm.tiles`, so buckets are never capped and no pair list is materialized.
When thousands of documents are similar but below the threshold, step 3 forwards the whole bucket, and
step 4 first splits it with :mod:`idweave.llm.crowds`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components, min_node_components
from idweave.kernels.arrays import Batches
from idweave.llm.batches import (
    byte_strings,
    flat_bytes,
    lists,
    numbers,
    split_text_batches,
)
from idweave.llm.crowds import split_large_groups
from idweave.llm.frames import deduplicate_by_id, texts_by_id, exclude_ids
from idweave.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    rows_per_band,
    shingle_sets,
    sketch,
)
from idweave.llm.tiles import LargeGroupLinker, build_spanning_edges
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope

# Pairs whose estimate is at most this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5
_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, registers binary, bands array<long>"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and ASCII-lowercased. Shorter
    texts have one shingle. LSH misses a pair at the threshold with probability at most ``miss_rate``, and
    more similar pairs far less often. The block sizes limit task memory and never affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    block_documents: int = 512
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_documents, self.block_bytes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"unusable settings: {self}")


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.
    Null or wordless texts have no shingles and never match. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum text value. Other columns are ignored.
    """
    texts = texts_by_id(docs, id_col, text_col)
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = materialize(
            texts.mapInArrow(partial(_sketch, similarity), _SKETCH_SCHEMA), "sketches"
        )
        exact_duplicates = materialize(_find_exact_duplicates(sketches), "copies")
        # A set can have an inexact match only if one extra shingle would still meet the threshold.
        can_differ = 100 * F.col("n_shingles") >= similarity.percent * (
            F.col("n_shingles") + 1
        )
        unique_docs = lookup(
            sketches.filter(can_differ).select("doc_id", "bands"),
            exact_duplicates,
            "doc_id",
            "left_anti",
        )
        candidate_groups = _candidate_groups(unique_docs, sketches, similarity)
        edges = _verify_candidates(
            texts,
            candidate_groups,
            similarity,
            partial(_verify_large_groups, similarity),
        )
        edges = edges.unionByName(exact_duplicates.toDF("src", "dst"))
        components = min_node_components(edges).withColumnRenamed("node", "doc_id")
        labelled = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("least_node", "doc_id").alias("component_id"),
        )
        return persist_result(
            labelled.withColumn("kept", F.col("doc_id") == F.col("component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    return exclude_ids(
        docs,
        id_col,
        find_near_duplicates(docs, similarity, id_col, text_col).filter("NOT kept"),
    )


def _sketch(similarity: Similarity, batches: Batches) -> Batches:
    band_size = rows_per_band(similarity.percent / 100, similarity.miss_rate)
    for batch in split_text_batches(batches):
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        registers = sketch(shingles)
        bands = band_keys(registers, band_size)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.sizes(),
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingles.members()
                ],
                "registers": byte_strings(
                    registers, row_offsets * BUCKETS * registers.itemsize
                ),
                "bands": lists(bands.ravel(), row_offsets * bands.shape[1]),
            }
        )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, original), mapping each duplicate to the lowest id with the same 128-bit set fingerprint."""
    fingerprints = sketches.filter("n_shingles > 0").select("doc_id", "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    groups = materialize(groups.filter("holders > 1").drop("holders"), "shared-sets")
    return (
        lookup(fingerprints, groups, "fingerprint", "inner")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _candidate_groups(
    unique_docs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, group) for the connected components of candidate pairs that share an LSH bucket."""
    with scratch_scope(sketches.sparkSession) as persist_result:
        doc_bands = materialize(unique_docs, "bands").select(
            "doc_id", F.explode("bands").alias("group")
        )
        # Similar texts collide in many bands, so deduplicate buckets that have the same members.
        buckets = materialize(
            doc_bands.groupBy("group")
            .agg(
                F.count("*").alias("size"),
                F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            )
            .filter("size > 1")
            .groupBy("size", "members")
            .agg(F.min("group").alias("group"))
            .select(
                "group",
                "size",
                F.ceil(F.col("size") / similarity.block_documents).alias("blocks"),
            ),
            "buckets",
        )
        payloads = sketches.select(
            "doc_id", F.struct("n_shingles", "registers").alias("payload")
        )
        members = materialize(
            lookup(doc_bands, buckets, "group", "inner").join(payloads, "doc_id"),
            "bucket-members",
        )
        edges = build_spanning_edges(
            members,
            partial(_make_sketch_matcher, similarity),
            _has_large_groups(buckets),
            _bucket_star_edges,
        )
        return persist_result(
            label_components(edges).toDF("doc_id", "group"), "neighbourhoods"
        )


def _bucket_star_edges(members: DataFrame) -> DataFrame:
    """Return (src, dst) edges from each bucket member to the lowest id in that bucket."""
    min_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("dst")), "least-members"
    )
    return lookup(
        members.select("group", F.col("doc_id").alias("src")), min_ids, "group", "inner"
    ).drop("group")


def _verify_candidates(
    texts: DataFrame,
    candidate_groups: DataFrame,
    similarity: Similarity,
    link_large_groups: LargeGroupLinker | None = None,
) -> DataFrame:
    """Return (src, dst) edges spanning the components of verified matches within each candidate group."""
    candidates = materialize(
        lookup(texts, candidate_groups, "doc_id", "inner"), "suspects"
    )
    blocks = F.greatest(
        F.count("*") / similarity.block_documents,
        F.sum(F.octet_length("text")) / similarity.block_bytes,
    )
    groups = candidates.groupBy("group")
    sizes = materialize(
        groups.agg(F.count("*").alias("size"), F.ceil(blocks).alias("blocks")), "sizes"
    )
    members = lookup(
        candidates.withColumnRenamed("text", "payload"), sizes, "group", "inner"
    )
    return build_spanning_edges(
        members,
        partial(_make_text_matcher, similarity),
        _has_large_groups(sizes),
        link_large_groups,
    )


def _verify_large_groups(similarity: Similarity, members: DataFrame) -> DataFrame:
    texts = members.select("doc_id", F.col("payload").alias("text"))
    shingles = texts.mapInArrow(
        partial(_shingle, similarity), "doc_id long, shingles array<long>"
    )
    return _verify_candidates(
        texts, split_large_groups(shingles, similarity.percent), similarity
    )


def _shingle(similarity: Similarity, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": lists(shingles.hashes.view(np.int64), shingles.bounds),
            }
        )


def _has_large_groups(groups: DataFrame) -> bool:
    return groups.filter("blocks > 1").count() > 0


def _are_plausible(
    similarity: Similarity,
    registers: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    threshold = similarity.percent / 100
    left_sizes = sizes[left]
    right_sizes = sizes[right]
    estimate, buckets = estimate_jaccard(
        registers[left], registers[right], left_sizes, right_sizes
    )
    size_ratio_ok = 100 * np.minimum(
        left_sizes, right_sizes
    ) >= similarity.percent * np.maximum(left_sizes, right_sizes)
    return size_ratio_ok & (
        estimate
        >= threshold - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
    )


def _make_sketch_matcher(similarity: Similarity, rows: pa.RecordBatch):
    sizes, registers = rows["payload"].flatten()
    registers = flat_bytes(registers)[0].view(np.uint16).reshape(-1, BUCKETS)
    return partial(_are_plausible, similarity, registers, numbers(sizes))


def _make_text_matcher(similarity: Similarity, rows: pa.RecordBatch):
    shingles = shingle_sets(rows["payload"], similarity.shingle_words)
    registers = sketch(shingles)
    sizes = shingles.sizes()
    hashes = shingles.members()
    shared_sizes = shingles.shared_sizes()

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(shared_sizes[left], shared_sizes[right])
        is_match = 100 * max_overlap >= similarity.percent * (
            sizes[left] + sizes[right] - max_overlap
        )
        candidates = np.flatnonzero(is_match)
        is_match[candidates] = _are_plausible(
            similarity, registers, sizes, left[candidates], right[candidates]
        )
        for pair in np.flatnonzero(is_match):
            left_set = hashes[left[pair]]
            right_set = hashes[right[pair]]
            overlap = np.count_nonzero(
                right_set.take(right_set.searchsorted(left_set), mode="clip")
                == left_set
            )
            is_match[pair] = 100 * overlap >= similarity.percent * (
                len(left_set) + len(right_set) - overlap
            )
        return is_match

    return match_pairs
