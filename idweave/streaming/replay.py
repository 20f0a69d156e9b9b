"""Backfill by replaying a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from idweave.settings import task_count
from idweave.sources.link_files import stream_link_files, write_lines
from idweave.sources.scratch import scratch_path
from idweave.streaming.sinks import run_available_now

DEFAULT_BATCH_COUNT = 3

# Takes the input stream and a checkpoint directory.
StreamJob = Callable[[DataFrame, str], Sequence[DataStreamWriter]]


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split rows into ``num_batches`` equal-width ranges of a numeric or timestamp column. Nulls go in the first.

    The range filters are pushed down to the scan, so a table sorted by this column is read about once in total.
    """
    column = F.col(order_by)
    column_type = df.schema[order_by].dataType
    start, end = df.agg(
        F.min(column).cast("bigint"), F.max(column).cast("bigint")
    ).first()
    if start is None or num_batches < 2:
        return [df]
    bounds = [
        F.lit(start + (end - start) * step // num_batches).cast(column_type)
        for step in range(1, num_batches)
    ]
    inner_ranges = [(column > low) & (column <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in [
            column.isNull() | (column <= bounds[0]),
            *inner_ranges,
            column > bounds[-1],
        ]
    ]


def replay_table(df: DataFrame, time_column: str, job: StreamJob) -> None:
    """Write a table to a stream source directory in batches, running the job from its checkpoint after each.

    Spark cannot coalesce state partitions at runtime, so the partition count is sized to the table up front.
    """
    spark = df.sparkSession
    source_dir = scratch_path(spark, "inbox")
    checkpoint = scratch_path(spark, "checkpoint")
    partitions = task_count(spark, df.count())
    for batch_df in split_into_batches(df, time_column):
        batch_df.write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(df.schema).parquet(source_dir)
        run_available_now(spark, *job(stream, checkpoint), partitions=partitions)


def replay_lines(lines: DataFrame, job: StreamJob) -> None:
    """Like :func:`replay_table`, but replay a raw line archive (line_id, line_text) as link files."""
    spark = lines.sparkSession
    source_dir = scratch_path(spark, "inbox")
    checkpoint = scratch_path(spark, "checkpoint")
    for batch_df in split_into_batches(lines, "line_id"):
        write_lines(batch_df, source_dir)
        run_available_now(spark, *job(stream_link_files(spark, source_dir), checkpoint))
