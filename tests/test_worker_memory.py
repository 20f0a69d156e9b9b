"""Check that Python worker memory stays bounded under the default settings, regardless of row count."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idweave.algorithms import components
from idweave.algorithms.components import _local_components
from idweave.algorithms.pieces import partition_by_component
from idweave.skew.buckets import partition_into_buckets, per_bucket

MAX_BYTES = 20 << 20


def test_bucket_bytes_are_bounded_for_typical_identifiers(spark):
    row_count = 400_000 * spark.sparkContext.defaultParallelism
    edges_df = spark.range(row_count).selectExpr(
        "lpad(id, 30, 'x') AS src", "lpad(id, 30, 'y') AS dst"
    )
    bucketed_df = partition_into_buckets(edges_df, "src", row_count)
    sizes_df = per_bucket(
        bucketed_df,
        lambda table: pa.table({"n": [len(table)], "size": [table.nbytes]}),
        "n long, size long",
    )
    total_rows, max_bucket_bytes = sizes_df.agg(F.sum("n"), F.max("size")).first()
    assert total_rows == row_count and max_bucket_bytes < MAX_BYTES


def test_local_components_processes_edges_in_byte_limited_chunks(spark):
    star_df = spark.range(3 * MAX_BYTES // 200, numPartitions=1).selectExpr(
        "'hub' AS src", "lpad(id, 200, 'x') AS dst"
    )
    assert _local_components(star_df, None).filter("member = 'hub'").count() > 3


@pytest.fixture
def long_keys(spark):
    """Return URL-length keys that are still short enough for each to count as a single row when sizing buckets."""
    row_count = 120_000 * max(2, spark.sparkContext.defaultParallelism)
    return spark.range(row_count).selectExpr(
        "lpad(id, 240, 'x') AS src", "id AS component"
    )


def measure_buckets(bucketed_df):
    sizes_df = per_bucket(
        bucketed_df,
        lambda table: pa.table({"n": [len(table)], "size": [table.nbytes]}),
        "n long, size long",
    )
    return sizes_df.agg(F.sum("n"), F.max("size")).first()


def test_find_components_bounds_bucket_bytes_for_long_identifiers(
    long_keys, monkeypatch
):
    pass_stats = []

    def per_bucket_spy(bucketed_df, kernel, schema):
        pass_stats.append(measure_buckets(bucketed_df))
        return per_bucket(bucketed_df, kernel, schema)

    monkeypatch.setattr(components, "per_bucket", per_bucket_spy)
    result = components.find_components(long_keys.selectExpr("src", "src AS dst"))
    ((total_rows, max_bucket_bytes),) = pass_stats
    assert (
        total_rows == result.count() == long_keys.count()
        and max_bucket_bytes < MAX_BYTES
    )


def test_partition_by_component_bounds_bucket_bytes_for_long_identifiers(long_keys):
    total_rows, max_bucket_bytes = measure_buckets(
        partition_by_component(long_keys).small
    )
    assert total_rows == long_keys.count() and max_bucket_bytes < MAX_BYTES
