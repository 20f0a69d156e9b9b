"""Step checkpoints that let a later process resume a long run, and input fingerprints."""

from __future__ import annotations

import logging
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.errors import RunStopped
from idweave.sources.folders import join_path, is_write_complete, write_table
from idweave.sources.scratch import Store

log = logging.getLogger(__name__)


def create_checkpoint_store(
    directory: str, should_stop: Callable[[str], bool] | None = None
) -> Store:
    """Create a store that checkpoints each named step, so it is computed only once across restarts.

    ``should_stop`` is called with the name of each newly written step and can stop the run there,
    for example when a maintenance window begins. A partially written step
    has no success marker and is recomputed.
    """

    def checkpoint_step(df: DataFrame, name: str) -> DataFrame:
        spark = df.sparkSession
        path = join_path(directory, name)
        if is_write_complete(spark, path):
            log.info("going on from saved step %s", name)
            return spark.read.schema(df.schema).parquet(path)
        checkpointed = write_table(df, path)
        if should_stop and should_stop(name):
            raise RunStopped(
                f"stopped after step {name}; start again with the same arguments to go on"
            )
        return checkpointed

    return checkpoint_step


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files. No content is read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    fingerprint = files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    return fingerprint or "empty"


def rows_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash that changes when a row is added, removed, duplicated or modified."""
    return combined_fingerprint(
        *df.agg(
            F.count("*"), F.sum(F.xxhash64(row_to_json(df)).cast("decimal(28)"))
        ).first()
    )


def combined_fingerprint(*parts: object) -> str:
    """Hash several fingerprints and settings into a single fingerprint."""
    return sha256(repr(parts).encode()).hexdigest()[:20]


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row to JSON, so it can be hashed and compared regardless of its column types."""
    return F.to_json(
        F.struct(*df.columns),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
    )
