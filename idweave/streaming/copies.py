"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from idweave.kernels.copies import drop_local_copies
from idweave.settings import min_split_rows


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting each key in the micro-batch where it first appears.

    Unlike a batch ``distinct``, streaming ``dropDuplicates`` has no map-side step and would send all
    duplicates of a hot key to one task. To avoid that skew, each partition is deduplicated locally first.
    """
    deduplicate_partition = partial(
        drop_local_copies, list(keys), min_split_rows(df.sparkSession)
    )
    return df.mapInArrow(deduplicate_partition, df.schema).dropDuplicates(list(keys))
