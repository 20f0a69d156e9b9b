"""Pack document pieces into fixed-length sequences using bulk-synchronous best-fit bin packing.

Each piece longer than half the capacity starts its own sequence. The rest are placed in supersteps:

1. Open as many empty sequences as the lower bound for the pending pieces requires.
2. Range-sort pieces and gaps (free space in a sequence) together by descending size. A running total
   adds 1 per gap and subtracts 1 per piece, as in bracket matching, so each piece closes the smallest
   gap that fits it. Pieces competing for the same gap have different nesting depths, so the first by
   rank gets that gap and the next gets the next smallest.
3. Match pieces to gaps at the same depth and update the remaining gap sizes.

A gap that fits several of the longest pending pieces exposes that many slots at once, so the number
of supersteps depends on the spread of lengths rather than the piece count. Equal lengths are split
across range partitions by rank, and each depth or sequence has at most ``2 * capacity`` rows.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import union_all
from idweave.llm.sweeps import add_running_total
from idweave.settings import task_count
from idweave.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_GAP, _PIECE = 1, -1


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. Rows must be unique on (doc_id, piece).

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties go to the lower id, so the
    result is independent of partitioning. Empty input returns no rows. The two output columns are overwritten
    if present, and others are preserved. Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    count_exprs = (
        F.count("*"),
        F.count_if(length.between(1, capacity)),
        F.count_if(2 * length > capacity),
    )
    total, num_valid, num_large = pieces.agg(*count_exprs).first()
    if num_valid < total:
        raise ValueError(
            f"{total - num_valid} pieces do not have a length from 1 to {capacity}"
        )
    with scratch_scope(pieces.sparkSession) as persist_result:
        keys = pieces.select(
            "doc_id", "piece", length.cast("long").alias("size"), F.lit(1).alias("step")
        )
        ranked = add_running_total(
            keys,
            [F.desc("size"), "doc_id", "piece"],
            task_count(pieces.sparkSession, total),
        )
        ranked = ranked.withColumn("number", F.col("total") - 1)
        assignments = ranked.join(
            _assign_sequences(ranked.select("number", "size"), num_large, capacity),
            "number",
        )
        assignments = persist_result(
            assignments.select("doc_id", "piece", "sequence_id", "offset"), "places"
        )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into one (sequence_id, ids, doc_ids, lengths) row per sequence."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _assign_sequences(ranked: DataFrame, num_large: int, capacity: int) -> DataFrame:
    """Return (number, sequence_id, offset) assignments for pieces numbered by descending length."""
    spark = ranked.sparkSession
    is_large = F.col("number") < num_large
    assignments = [
        ranked.filter(is_large).selectExpr(
            "number", "number AS sequence_id", "0L AS offset"
        )
    ]
    state = ranked.select(
        F.when(is_large, _GAP).otherwise(_PIECE).alias("step"),
        "number",
        F.when(is_large, capacity - F.col("size"))
        .otherwise(F.col("size"))
        .alias("size"),
    )
    num_sequences = num_large
    while True:
        piece_counts, gap_counts = _histograms(state, capacity)
        if not piece_counts.any():
            return union_all(assignments)
        num_new = sequence_count_lower_bound(piece_counts, gap_counts)
        log.info(
            "%d pieces wait, with %d sequences and %d new ones",
            piece_counts.sum(),
            num_sequences,
            num_new,
        )
        num_partitions = task_count(
            spark, int(piece_counts.sum() + gap_counts.sum()) + num_new
        )
        new_sequences = spark.range(
            num_sequences, num_sequences + num_new, numPartitions=num_partitions
        )
        state = state.unionByName(
            new_sequences.selectExpr(
                f"{_GAP} AS step", "id AS number", f"{capacity}L AS size"
            )
        )
        shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        result = materialize(
            _fill_gaps(_match_gaps(state, shortest, longest, num_partitions), capacity),
            "superstep",
        )
        assignments.append(
            result.filter("offset IS NOT NULL").select(
                "number", "sequence_id", "offset"
            )
        )
        state = result.filter("offset IS NULL").select("step", "number", "size")
        num_sequences += num_new


def _histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and gaps by size, collecting at most ``2 * capacity`` counts to the driver."""
    histograms = {step: np.zeros(capacity + 1, np.int64) for step in (_PIECE, _GAP)}
    for step, size, count in state.groupBy("step", "size").count().collect():
        histograms[step][size] = count
    return histograms[_PIECE], histograms[_GAP]


def sequence_count_lower_bound(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the additional sequences needed, given piece and gap counts by size.

    Pieces of at least a given size must fit into gaps of at least that size, by both token count and piece count.
    """

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    capacity = len(piece_counts) - 1
    token_bound = -(
        -suffix_sum((piece_counts - gap_counts) * np.arange(capacity + 1)).max()
        // capacity
    )
    cum_pieces = suffix_sum(piece_counts)
    cum_gaps = suffix_sum(gap_counts)
    excess = (
        (cum_pieces[size] - cum_gaps[size::size].sum(), capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    count_bounds = (-(-count // per_sequence) for count, per_sequence in excess)
    return int(max(0, token_bound, *count_bounds))


def _match_gaps(
    state: DataFrame, shortest: int, longest: int, num_partitions: int
) -> DataFrame:
    """Return the usable gaps and all pieces, each with the ``sequence_id`` and ``room`` of its gap, if any."""
    slots = state.filter(F.col("size") >= shortest).withColumnRenamed("size", "room")
    slots = slots.withColumn(
        "size",
        F.explode(F.sequence("room", F.least("room", F.lit(longest)), F.lit(-longest))),
    )
    sort_keys = [F.desc("size"), F.desc("step"), "number"]
    is_gap = F.col("step") == _GAP
    depth = F.when(is_gap, F.col("total")).otherwise(F.col("total") + 1)
    gap = F.struct(F.col("number").alias("sequence_id"), "room")
    # Gaps and pieces alternate within a depth, so the row preceding a piece is its matching gap.
    matched_gap = F.when(is_gap, gap).otherwise(
        F.lag(gap).over(Window.partitionBy(depth).orderBy(*sort_keys))
    )
    return (
        add_running_total(slots, sort_keys, num_partitions)
        .withColumn("gap", matched_gap)
        .filter("size = room")
        .select("step", "number", "size", "gap.*")
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign an ``offset`` to matched pieces and shrink their gaps. Unmatched pieces pass through unchanged."""
    is_gap = F.col("step") == _GAP
    used_tokens = F.sum(F.when(is_gap, 0).otherwise(F.col("size")))
    # Each unmatched piece gets its own window partition. A gap sorts last, so its running sum covers all its pieces.
    window = Window.partitionBy(
        F.coalesce("sequence_id", -1 - F.col("number"))
    ).orderBy("step", "number")
    return matched.withColumn("left", F.col("room") - used_tokens.over(window)).select(
        "step",
        "number",
        "sequence_id",
        F.when(is_gap, F.col("left")).otherwise(F.col("size")).alias("size"),
        F.when(~is_gap, capacity - F.col("left") - F.col("size")).alias("offset"),
    )
