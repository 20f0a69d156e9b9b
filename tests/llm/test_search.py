from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from idweave.llm.jobs import nearest_vectors
from idweave.llm.jobs_sql import NEAREST_VECTORS
from idweave.llm.search import top_k
from tests.support import assert_matches_sql, rows


def make_vectors_df(spark, vector_rows, element_type=pa.int64()):
    ids = pa.array([vec_id for vec_id, _ in vector_rows], pa.int64())
    embeddings = pa.array([vector for _, vector in vector_rows], pa.list_(element_type))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, "score": ids, "id": ids})
    ).coalesce(2)


def brute_force_top_k(queries, candidates, k):
    result = set()
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        result |= {
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        }
    return result


def test_job_matches_sql(spark, corpus):
    assert_matches_sql(nearest_vectors(spark, corpus), NEAREST_VECTORS, corpus)


def test_job_skips_invalid_vectors(spark, tmp_path):
    values = [
        [0.5, -0.001],
        None,
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
        [0.25, 1],
        [0.25, 1],
        [0, 0],
    ]
    embeddings = pa.array(values, pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": [0, 50, 100, 150, 200, -50, 7, 8], "embedding": embeddings}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    valid_rows = [(0, [128, -1]), (-50, [64, 256]), (7, [64, 256]), (8, [0, 0])]
    assert rows(nearest_vectors(spark, str(tmp_path))) == brute_force_top_k(
        valid_rows[:2], valid_rows, 5
    )


def test_top_k_handles_ties_duplicates_and_mixed_dimensions_across_blocks(spark):
    rng = np.random.default_rng(0)
    vector_rows = [
        (vec_id, rng.integers(-3, 4, rng.integers(0, 6)).tolist())
        for vec_id in range(200)
    ]
    vector_rows += [(vec_id, [3, 3, 3]) for vec_id in range(200, 300)]
    vectors_df = make_vectors_df(
        spark, [*vector_rows, vector_rows[5], (None, [9, 9, 9]), (400, None)]
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 4 = 1"), vectors_df, 7, pivots=4, block_bytes=2000
    )
    assert rows(result_df) == brute_force_top_k(vector_rows[1::4], vector_rows, 7)


def test_top_k_prunes_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(
        scale=0.02, size=(2000, 16)
    )
    points = (
        np.round(1024 * points / np.linalg.norm(points, axis=1, keepdims=True)) / 1024
    )
    vector_rows = list(enumerate(points.tolist()))
    scored_count = spark.sparkContext.accumulator(0)
    result_df = top_k(
        make_vectors_df(spark, vector_rows[::100], pa.float64()),
        make_vectors_df(spark, vector_rows, pa.float64()),
        5,
        scored=scored_count,
    )
    assert set(result_df.collect()) == brute_force_top_k(
        vector_rows[::100], vector_rows, 5
    )
    assert scored_count.value < 0.1 * 20 * len(vector_rows)


def test_scores_are_exact_beyond_double_precision_and_saturate_at_bigint_max(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**40, 0])]
    )
    result_df = top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3)
    assert rows(result_df) == {
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    }


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1, 2])])
    empty_df = make_vectors_df(spark, [])
    assert not rows(top_k(vectors_df, empty_df, 3)) and not rows(
        top_k(empty_df, vectors_df, 3)
    )
