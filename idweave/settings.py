"""The library's two session settings, and the task sizes derived from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.idweave.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
MAX_ROW_BYTES_KEY = "spark.idweave.maxRowBytes"
DEFAULT_MAX_ROW_BYTES = 2_000_000_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def max_row_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the values in one result row; defaults to roughly Spark's limit."""
    return int(spark.conf.get(MAX_ROW_BYTES_KEY, str(DEFAULT_MAX_ROW_BYTES)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of graph rows that one Python task may hold in memory at a time."""
    max_rows = int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    if max_rows < 4:
        raise ValueError(f"{TASK_ROWS_KEY} must be at least 4, not {max_rows}")
    return max_rows


def max_subgraph_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a subgraph that one task processes without splitting it."""
    return max_task_rows(spark) // 4


def min_split_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task, or a separate salt for a hot key."""
    return max(1, max_task_rows(spark) // 40)


def bucket_count(spark: SparkSession, num_rows: int) -> int:
    """Return the bucket count for ``num_rows`` rows: enough for each to fit in memory and to use the cores."""
    buckets_for_memory = ceil(num_rows / max_task_rows(spark))
    buckets_for_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(num_rows / min_split_rows(spark))
    )
    return max(2, buckets_for_memory, buckets_for_parallelism)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for ``num_rows`` rows: one per bucket, capped at the session's parallelism."""
    return min(
        bucket_count(spark, num_rows),
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started inside the block keeps them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
