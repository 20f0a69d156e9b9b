"""Exact top-k inner product search using a pivot table (LAESA: Micó, Oncina and Vidal, 1994).

Distances from every vector to a few pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance between
them. Since ``2 q·x = |q|² + |x|² - d²``, this gives an upper bound on their score. Candidates are
scored in descending order of that bound, until it falls below the k-th best score.

Both sides are hash-partitioned into blocks of bounded size. Each task searches one candidate block for
one query block, so nothing that grows with either input is broadcast or collected.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructType

from idweave.kernels.arrays import Batches
from idweave.llm.batches import lists, numbers
from idweave.llm.frames import bounded_sample, deduplicate_by_id

_PIVOT_SAMPLE_SIZE = 2048
_INITIAL_CANDIDATES = 64
# Bounds are widened by this fraction of the squared norms involved, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    pivots: int = 32,
    block_bytes: int = 8 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` candidates per query, by highest inner product.

    Ties go to the lower id. With ``exclude_self``, the candidate with the same id as the query is
    skipped. If both sides have integral vectors, scores are exact bigints clamped to the bigint
    range; otherwise they are doubles. Shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Duplicate ids resolve to the maximum vector value. Other columns are ignored.

    Pivots are selected from a sample of 2,048 candidates and affect only performance, never the result.
    The optional ``scored`` accumulator counts the inner products computed.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and the number of pivots must be at least 1")
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        _valid_vectors(df, id_col, vector_col, numeric_type)
        for df in (queries, candidates)
    )
    sample = bounded_sample(candidates.select("vector"), _PIVOT_SAMPLE_SIZE).toArrow()
    pivot_vectors = _select_pivots(_to_matrix(sample["vector"]).astype(float), pivots)
    query_blocks, candidate_blocks = (
        _block_count(df, pivots, block_bytes) for df in (queries, candidates)
    )

    block_cols = ("query_block", "candidate_block")
    blocked_queries = _replicate_blocks(
        _with_distances(queries, pivot_vectors),
        *block_cols,
        query_blocks,
        candidate_blocks,
    )
    blocked_candidates = _replicate_blocks(
        _with_distances(candidates, pivot_vectors),
        *reversed(block_cols),
        candidate_blocks,
        query_blocks,
    )
    local_top_k = (
        blocked_queries.groupBy(*block_cols)
        .cogroup(blocked_candidates.groupBy(*block_cols))
        .applyInArrow(
            lambda left, right: _search(left, right, k, exclude_self, scored),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        df[id_col].cast("long"), df[vector_col].cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return deduplicate_by_id(vectors, "id", "vector").filter(is_finite)


def _block_count(df: DataFrame, pivots: int, block_bytes: int) -> int:
    (num_values,) = df.agg(F.sum(F.size("vector") + pivots)).first()
    return max(1, ceil(8 * (num_values or 0) / block_bytes))


def _replicate_blocks(
    df: DataFrame,
    block_col: str,
    other_block_col: str,
    num_blocks: int,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it once per block of the other side."""
    blocked = df.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return blocked.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with at least ``min_width`` columns."""
    lengths = numbers(pc.list_value_length(column))
    values = numbers(pc.list_flatten(column))
    matrix = np.zeros((len(column), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _select_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin."""
    pivot_vectors = np.zeros((pivots, sample.shape[1]))
    min_sq_distances = _squared_norms(sample)
    for i in range(1, min(pivots, len(sample) + 1)):
        pivot_vectors[i] = sample[min_sq_distances.argmax()]
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(sample - pivot_vectors[i])
        )
    return pivot_vectors


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a ``distances`` column with each vector's distance to every pivot."""
    schema = StructType([*df.schema]).add("distances", ArrayType(DoubleType()))
    return df.mapInArrow(partial(_compute_pivot_distances, pivots), schema)


def _compute_pivot_distances(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        padded = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
        distances = np.sqrt(
            np.column_stack([_squared_norms(vectors - pivot) for pivot in padded])
        )
        yield batch.append_column(
            "distances",
            lists(distances.ravel(), np.arange(len(batch) + 1) * len(pivots)),
        )


def _search(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    exclude_self: bool,
    scored: Accumulator | None,
) -> pa.Table:
    """Return the top ``k`` matches in one candidate block for each query in one query block."""
    query_vectors = _to_matrix(queries["vector"])
    vectors = _to_matrix(candidates["vector"], query_vectors.shape[1])
    query_vectors = np.pad(
        query_vectors, ((0, 0), (0, vectors.shape[1] - query_vectors.shape[1]))
    )
    ids = numbers(candidates["id"])
    pivot_table = np.ascontiguousarray(_to_matrix(candidates["distances"]).T)
    sq_norm_bounds = (
        _squared_norms(vectors) * (1 + _TOLERANCE)
        + _TOLERANCE * pivot_table.max(axis=0) ** 2
    )
    max_norm = np.sqrt(_squared_norms(vectors).max(initial=0))

    results = {"query_id": [ids[:0]], "vec_id": [ids[:0]], "score": [vectors[:0, 0]]}
    query_rows = zip(
        numbers(queries["id"]),
        query_vectors,
        _squared_norms(query_vectors),
        _to_matrix(queries["distances"]),
    )
    for query_id, query, sq_norm, distances in query_rows:
        upper_bounds = (
            sq_norm * (1 + _TOLERANCE)
            + sq_norm_bounds
            - _distance_lower_bounds(pivot_table, distances) ** 2
        ) / 2
        order = np.argsort(-upper_bounds)
        order = order[ids[order] != query_id] if exclude_self else order
        may_overflow = (
            vectors.dtype.kind == "i" and np.sqrt(sq_norm) * max_norm >= 2.0**62
        )
        top_rows = order[:0]
        scores = vectors[:0, 0]
        num_scored = 0
        while num_scored < len(order) and (
            len(top_rows) < k
            or upper_bounds[order[num_scored]] >= scores[-1]
            or may_overflow
        ):
            rows = order[num_scored : 2 * num_scored + _INITIAL_CANDIDATES]
            products = (
                _clamped_dot_products(vectors[rows], query)
                if may_overflow
                else np.einsum("ij,j->i", vectors[rows], query)
            )
            top_rows, scores = _select_top_k(
                np.append(top_rows, rows), np.append(scores, products), ids, k
            )
            num_scored += len(rows)
        for column, values in zip(
            results.values(), (np.full(len(top_rows), query_id), ids[top_rows], scores)
        ):
            column.append(values)
        if scored is not None:
            scored.add(num_scored)
    return pa.table({name: np.concatenate(parts) for name, parts in results.items()})


def _distance_lower_bounds(
    pivot_table: np.ndarray, query_distances: np.ndarray
) -> np.ndarray:
    """Return the tightest lower bound, over all pivots, on each candidate's distance from the query."""
    bounds = np.zeros(pivot_table.shape[1])
    diff = np.empty(pivot_table.shape[1])
    for candidate_distances, query_distance in zip(pivot_table, query_distances):
        np.maximum(
            bounds,
            np.abs(
                np.subtract(candidate_distances, query_distance, out=diff), out=diff
            ),
            out=bounds,
        )
    return bounds


def _clamped_dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and their scores, in descending score order."""
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((~ids[rows], scores))[::-1][:k]
    return rows[order], scores[order]
