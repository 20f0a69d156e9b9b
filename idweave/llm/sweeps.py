"""Compute global running totals in sorted order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idweave.kernels.arrays import Batches
from idweave.llm.batches import numbers
from idweave.sources.scratch import materialize


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int
) -> DataFrame:
    """Add a ``total`` column with the inclusive cumulative sum of ``step``, ordered by ``order_by``.

    Rows are range-partitioned into ``tasks`` partitions, each sorted and summed independently. Only each
    partition's final total is collected to the driver, to compute the offsets of subsequent partitions.
    """
    partitioned = df.repartitionByRange(tasks, *order_by).sortWithinPartitions(
        *order_by
    )
    partitioned = partitioned.withColumn("range", F.spark_partition_id())
    schema = (
        StructType([*partitioned.schema])
        .add("total", "long")
        .add("closes_range", "boolean")
    )
    local_sums = materialize(
        partitioned.mapInArrow(_compute_partition_cumsum, schema), "swept"
    )
    partition_totals = dict(
        local_sums.filter("closes_range").select("range", "total").collect()
    )
    offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    partition_offset = F.expr(f"array({', '.join(f'{total}L' for total in offsets)})")[
        F.col("range")
    ]
    return local_sums.withColumn("total", F.col("total") + partition_offset).drop(
        "range", "closes_range"
    )


def _compute_partition_cumsum(batches: Batches) -> Batches:
    running_total = 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        totals = running_total + np.cumsum(numbers(batch["step"]), dtype=np.int64)
        running_total = totals[-1]
        is_last_row = np.zeros(len(batch), bool)
        is_last_row[-1] = next_batch is None
        yield batch.append_column("total", pa.array(totals)).append_column(
            "closes_range", pa.array(is_last_row)
        )
