"""Exact substring deduplication: use seed-and-extend to remove long passages found in an earlier document.

1. *Anchors.* Select the minimum-hash n-gram in every window of ``min_words`` words (winnowing:
   Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same n-gram, so no repeat is
   missed, and only about one row is emitted per twenty words.
2. *Seeds.* Emit each anchor shared by multiple documents, with the windows that selected it as context.
3. *Extension.* Group the seeds by anchor and extend each one left and right against the seeds of
   earlier documents. Keep matches of at least ``min_words`` words.
4. Merge each document's matches into maximal repeats and remove them.

To limit skew, the seeds of a very frequent anchor are hashed into slices and extended within each slice.
Cross-slice matches are then found by comparing whole windows, using each slice's earliest occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.kernels.arrays import Batches
from idweave.llm.batches import (
    group_bounds,
    lists,
    numbers,
    parent_indices,
    run_bounds,
    split_text_batches,
    rebatch_by_group,
)
from idweave.llm.frames import texts_by_id
from idweave.llm.words import Words, hash_ngrams, split_words
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope

_SLICE_KEY = ("anchor", "slice")
_SEED_SCHEMA = "anchor long, slices long, doc_id long, lead long, context binary, starts array<long>"
_MATCH_SCHEMA = (
    "doc_id long, starts array<long>, first long, last long, anchor long, window long"
)
_REPEAT_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class RepeatRule:
    """Settings for removing any ``min_words`` consecutive words that also occur in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization. ``anchor_words`` (anchor
    length) and ``slice_seeds`` (seeds per slice) only affect performance, never the result.
    """

    min_words: int = 50
    anchor_words: int = 12
    slice_seeds: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.min_words or self.slice_seeds < 1:
            raise ValueError(f"unusable settings: {self}")

    def reach(self) -> int:
        """Return the number of words an anchor must be extended by, left and right combined."""
        return self.min_words - self.anchor_words


def remove_repeated_passages(
    docs: DataFrame,
    rule: RepeatRule = RepeatRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_words, n_removed, repeats, text) for every document.

    ``repeats`` lists the removed spans as (start, end) word offsets, and ``text`` holds the remaining
    words joined by single spaces. Repeats are detected against the original input, and repeats within a
    single document are kept. A null text is returned as an empty string. Rows with a null ID are dropped,
    and the rest are deduplicated by ID, keeping the text that sorts last. Other columns are ignored.
    """
    texts = texts_by_id(docs, id_col, text_col)
    seeds = texts.join(_find_shared_anchors(texts, rule), "doc_id").mapInArrow(
        partial(_build_seeds, rule), _SEED_SCHEMA
    )
    matches = (
        seeds.withColumn("slice", F.pmod(F.xxhash64("doc_id", "starts"), "slices"))
        .repartition(*_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, "doc_id")
        .mapInArrow(partial(_find_matches, rule), _MATCH_SCHEMA)
    )
    # A row with a window hash is only a candidate: keep it if another slice has that hash in an earlier document.
    window_spec = Window.partitionBy(
        "anchor", F.coalesce("window", "doc_id"), F.isnull("window")
    )
    spans = (
        matches.withColumn("earliest", F.min("doc_id").over(window_spec))
        .filter("window IS NULL OR doc_id > earliest")
        .withColumn("base", F.explode("starts"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.expr("struct(base + first AS start, base + last AS end)")
            ).alias("spans")
        )
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_shared_anchors(texts: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return (doc_id, shared), listing the anchors each document shares with another and their slice counts."""
    with scratch_scope(texts.sparkSession) as materialize_result:
        anchors = materialize(
            texts.mapInArrow(
                partial(_extract_anchors, rule), "doc_id long, anchor long"
            ),
            "anchors",
        )
        anchor_counts = anchors.groupBy("anchor").count().filter("count > 1")
        num_slices = F.ceil(F.col("count") / rule.slice_seeds).alias("slices")
        shared_anchors = materialize(
            anchor_counts.select("anchor", num_slices), "shared"
        )
        by_document = lookup(anchors, shared_anchors, "anchor", "inner").groupBy(
            "doc_id"
        )
        return materialize_result(
            by_document.agg(
                F.collect_list(F.struct("anchor", "slices")).alias("shared")
            ),
            "shared-anchors",
        )


def _winnow(
    words: Words, rule: RepeatRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each selected n-gram's hash and word offset, and the start and end of the windows that selected it."""
    ngram_hashes = hash_ngrams(words.hashes(), rule.anchor_words)
    window_starts = words.gram_starts(rule.min_words)
    # Pack the position into the low 32 bits to break ties leftmost and to recover the argmin afterwards.
    position_mask = np.uint64((1 << 32) - 1)
    rolling_min = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width <= rule.reach():
        step = min(width, rule.reach() + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    min_positions = (rolling_min[window_starts] & position_mask).astype(np.int64)
    runs = run_bounds(min_positions)
    positions = min_positions[runs[:-1]]
    return (
        ngram_hashes[positions].view(np.int64),
        positions,
        window_starts[runs[:-1]],
        window_starts[runs[1:] - 1] + rule.min_words,
    )


def _extract_anchors(rule: RepeatRule, batches: Batches) -> Batches:
    """Map (doc_id, text) rows to distinct (doc_id, anchor) rows."""
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        anchors, positions, _, _ = _winnow(words, rule)
        doc_anchors = pa.table(
            {
                "doc_id": batch["doc_id"].take(words.text_of(positions)),
                "anchor": anchors,
            }
        )
        yield from doc_anchors.group_by(
            doc_anchors.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _build_seeds(rule: RepeatRule, batches: Batches) -> Batches:
    """Map (doc_id, text, shared) rows to a seed per shared anchor. ``lead`` is the anchor's word offset in ``context``.

    A context repeated within a document is emitted once, with all of its offsets in ``starts``.
    """
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        shared_anchors, num_slices = batch["shared"].flatten().flatten()
        winnowed = _winnow(words, rule)
        shared_idx = pc.index_in(pa.array(winnowed[0]), shared_anchors)
        anchors, positions, starts, ends = (
            column[numbers(shared_idx.is_valid())] for column in winnowed
        )
        doc_idx = words.text_of(positions)
        context_spans = zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        )
        seeds = {
            "anchor": anchors,
            "slices": num_slices.take(shared_idx.drop_null()),
            "doc_id": batch["doc_id"].take(doc_idx),
            "lead": positions - starts,
            "context": pa.array(
                (words.data[start:end] for start, end in context_spans), pa.binary()
            ),
        }
        grouped = pa.table({**seeds, "start": starts - words.bounds[doc_idx]}).group_by(
            list(seeds), use_threads=False
        )
        yield from grouped.aggregate([("start", "list")]).rename_columns(
            [*seeds, "starts"]
        ).to_batches()


def _find_matches(rule: RepeatRule, batches: Batches) -> Batches:
    """Yield within-slice matches and cross-slice candidates as word ranges [first, last) of each seed's context."""
    for seeds in rebatch_by_group(batches, _SLICE_KEY):
        words = split_words(seeds["context"])
        bounds = group_bounds(seeds, _SLICE_KEY)
        anchor_offsets = numbers(seeds["lead"])
        hashes = words.hashes()
        left, right = _extend_seeds(
            rule,
            *_get_anchor_context(rule, words, hashes, anchor_offsets),
            numbers(seeds["doc_id"]),
            bounds,
        )
        matched = np.flatnonzero(left + right >= rule.reach())
        first = (anchor_offsets - left)[matched]
        last = (anchor_offsets + rule.anchor_words + right)[matched]
        yield _build_match_batch(
            seeds, matched, first, last, pa.nulls(len(matched), pa.int64())
        )
        if pc.max(seeds["slices"]).as_py() > 1:
            yield _build_cross_slice_candidates(rule, seeds, words, hashes, bounds)


def _build_match_batch(
    seeds: pa.RecordBatch,
    seed_idx: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    window_hashes,
) -> pa.RecordBatch:
    doc_ids, starts, anchors = (
        seeds[name].take(seed_idx) for name in ("doc_id", "starts", "anchor")
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "starts": starts,
            "first": first,
            "last": last,
            "anchor": anchors,
            "window": window_hashes,
        }
    )


def _get_anchor_context(
    rule: RepeatRule, words: Words, hashes: np.ndarray, anchor_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes around each anchor, with shape (side, seed, distance), and the word count per side.

    Positions beyond a seed's context are padded with its row index, a sentinel that matches no other seed.
    """
    context_lengths = np.stack(
        [anchor_offsets, words.counts() - anchor_offsets - rule.anchor_words]
    )
    positions = (words.bounds[:-1] + anchor_offsets)[:, None]
    distance = np.arange(rule.reach() + 1)
    context_hashes = hashes.take(
        np.stack([positions - 1 - distance, positions + rule.anchor_words + distance]),
        mode="clip",
    )
    return (
        np.where(
            distance < context_lengths[:, :, None],
            context_hashes,
            np.arange(len(anchor_offsets), dtype=np.uint64)[:, None],
        ),
        context_lengths,
    )


def _extend_seeds(
    rule: RepeatRule,
    context_hashes: np.ndarray,
    context_lengths: np.ndarray,
    doc_ids: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Extend each seed against earlier documents and return the match extents, with shape (side, seed).

    An extent covers all matches of at least ``min_words`` words, or the longest match if none qualifies.

    Every seed is compared with the first seed in its slice, then the second, and so on. A comparison can
    only increase the extent if it matches at the seed's current mismatch position, so that word is checked
    first. Seeds whose entire context is matched are skipped in later iterations.
    """
    extents = np.zeros_like(context_lengths)
    slice_start, active_idx = bounds[parent_indices(bounds)], np.arange(len(doc_ids))
    for rank in count():
        active_idx = active_idx[
            doc_ids[slice_start[active_idx] + rank] < doc_ids[active_idx]
        ]
        if not len(active_idx):
            return extents
        reference_idx = slice_start[active_idx] + rank
        can_extend = [
            side[active_idx, stop[active_idx]] == side[reference_idx, stop[active_idx]]
            for side, stop in zip(context_hashes, extents)
        ]
        candidate_idx = active_idx[can_extend[0] | can_extend[1]]
        prev_extents = extents[:, candidate_idx]
        new_extents = (
            context_hashes[:, candidate_idx]
            == context_hashes[:, slice_start[candidate_idx] + rank]
        ).argmin(axis=2)
        both_qualify = (
            np.minimum(prev_extents.sum(axis=0), new_extents.sum(axis=0))
            >= rule.reach()
        )
        longer_extents = np.where(
            new_extents.sum(axis=0) > prev_extents.sum(axis=0),
            new_extents,
            prev_extents,
        )
        extents[:, candidate_idx] = np.where(
            both_qualify, np.maximum(prev_extents, new_extents), longer_extents
        )
        active_idx = active_idx[
            (extents[:, active_idx] < context_lengths[:, active_idx]).any(axis=0)
        ]


def _build_cross_slice_candidates(
    rule: RepeatRule,
    seeds: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    """For multi-slice anchors, return each distinct window's occurrences in its earliest document per slice."""
    starts = words.gram_starts(rule.min_words)
    starts = starts[numbers(seeds["slices"])[words.text_of(starts)] > 1]
    window_hashes = hash_ngrams(hashes, rule.min_words).view(np.int64)
    starts = starts[np.argsort(window_hashes[starts], kind="stable")]
    seed_idx = words.text_of(starts)
    doc_ids = numbers(seeds["doc_id"])[seed_idx]
    runs = run_bounds(window_hashes[starts], parent_indices(bounds)[seed_idx])
    is_earliest = doc_ids == doc_ids[runs[parent_indices(runs)]]
    starts = starts[is_earliest]
    seed_idx = seed_idx[is_earliest]
    first = starts - words.bounds[seed_idx]
    return _build_match_batch(
        seeds, seed_idx, first, first + rule.min_words, window_hashes[starts]
    )


def _remove_spans(batches: Batches) -> Batches:
    """Merge overlapping or adjacent spans in (doc_id, text, spans) rows and remove the words they cover."""
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        starts, ends = map(numbers, batch["spans"].flatten().flatten())
        doc_offsets = words.bounds[numbers(pc.list_parent_indices(batch["spans"]))]
        size = len(words.starts) + 1
        coverage = np.cumsum(
            np.bincount(doc_offsets + starts, minlength=size)
            - np.bincount(doc_offsets + ends, minlength=size)
        )
        removed_idx = np.flatnonzero(coverage)
        retained_idx = np.flatnonzero(coverage[:-1] == 0)

        doc_idx = words.text_of(removed_idx)
        runs = run_bounds(removed_idx - np.arange(len(removed_idx)), doc_idx)
        repeat_starts = (removed_idx - words.bounds[doc_idx])[runs[:-1]]
        repeats = pa.StructArray.from_arrays(
            [repeat_starts, repeat_starts + np.diff(runs)], fields=list(_REPEAT_TYPE)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": np.bincount(doc_idx, minlength=len(batch)),
                "repeats": lists(
                    repeats, np.searchsorted(removed_idx[runs[:-1]], words.bounds)
                ),
                "text": pc.binary_join(
                    lists(
                        words.strings(retained_idx),
                        np.searchsorted(retained_idx, words.bounds),
                    ),
                    " ",
                ),
            }
        )
