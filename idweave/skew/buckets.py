"""Shuffle rows into size-bounded buckets that a kernel processes one at a time.

The bucket count depends on the row count and row width, so that each bucket fits in a Python worker's memory. The
task count depends on the cluster: a task sorts its buckets, spilling if necessary, and processes them sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from idweave.kernels.arrays import GRAPH_BYTES
from idweave.settings import bucket_count, task_count

BUCKET = "bucket"
# Maximum bytes of text for a row to still count as a single row.
ROW_BYTES = 256
# Bucket size estimates: bytes per number, per string, and per row for data added before it reaches the kernel.
_NUMBER_BYTES = 8
_TEXT_BYTES = 32
_ADDED_BYTES = 16
# Size of the offset that Arrow stores for each string.
_OFFSET_BYTES = 4


def weighted_row_count(df: DataFrame) -> Column:
    """Return a row count aggregate that counts a wide row once per ``ROW_BYTES`` of text, including nested fields."""
    widths = list(_text_widths(df, df.schema))
    if not widths:
        return F.count("*")
    return F.zeroifnull(F.sum(F.greatest(F.ceil(sum(widths) / ROW_BYTES), F.lit(1))))


def count_weighted_rows(df: DataFrame) -> int:
    """Compute :func:`weighted_row_count` over all rows. Buckets sized by it are bounded in both bytes and rows."""
    return df.agg(weighted_row_count(df)).first()[0]


def measure_weighted_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Compute the :func:`count_weighted_rows` total and the size in bytes in a single scan."""
    row_width = sum(
        _text_widths(df, df.schema), F.lit(_estimate_bytes(df.schema, _OFFSET_BYTES))
    )
    return tuple(df.agg(weighted_row_count(df), F.zeroifnull(F.sum(row_width))).first())


def _text_widths(parent: DataFrame | Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _text_widths(parent[field.name], field.dataType)
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield F.zeroifnull(F.octet_length(parent[field.name]))


def _estimate_bytes(data_type: DataType, bytes_per_string: int) -> int:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(field.dataType, bytes_per_string) for field in data_type
        )
    return (
        bytes_per_string
        if isinstance(data_type, (StringType, BinaryType))
        else _NUMBER_BYTES
    )


def partition_into_buckets(
    df: DataFrame, key: str, weighted_rows: int, measured_bytes: int = 0
) -> DataFrame:
    """Add a ``bucket`` column and repartition by it, given ``weighted_rows`` from :func:`count_weighted_rows`.

    Rows with the same ``key`` share a bucket, so there must be no hot keys. Strings are assumed to be short,
    unless ``measured_bytes`` from :func:`measure_weighted_rows_and_bytes` indicates otherwise.
    """
    spark = df.sparkSession
    num_tasks = task_count(spark, weighted_rows)
    total_bytes = (
        max(measured_bytes, weighted_rows * _estimate_bytes(df.schema, _TEXT_BYTES))
        + weighted_rows * _ADDED_BYTES
    )
    buckets_per_task = ceil(total_bytes / GRAPH_BYTES / num_tasks)
    bucket = F.pmod(
        F.xxhash64(key),
        F.lit(max(bucket_count(spark, weighted_rows), buckets_per_task * num_tasks)),
    ).cast("int")
    return df.withColumn(BUCKET, bucket).repartitionById(num_tasks, BUCKET)


def coalesce_to_single_bucket(df: DataFrame) -> DataFrame:
    """Put all rows in one bucket without a shuffle. The caller must have checked that ``df`` is small."""
    return df.coalesce(1).withColumn(BUCKET, F.lit(0))


def per_bucket(
    df: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``kernel`` to each bucket of ``df``."""

    # Spark inspects the function's signature to decide how to call it, which a partial would obscure.
    def apply_kernel(bucket):
        result = kernel(bucket)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return result

    return df.groupBy(BUCKET).applyInArrow(apply_kernel, schema)
