"""Exactly-once sinks, and a runner that processes all available stream input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from idweave.settings import SHUFFLE_PARTITIONS_KEY, session_settings
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.scratch import scratch_scope

# The checkpoint guarantees that a replayed batch ID has the same rows, so a constant fingerprint is enough.
_STREAMED = "streamed"

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to(df: DataFrame, table_dir: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
    return (
        df.writeStream.format("parquet")
        .option("path", str(table_dir))
        .option("checkpointLocation", str(checkpoint))
    )


def upsert_into(
    df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    to_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Upsert each micro-batch into a keyed table, using the batch ID to make replays idempotent.

    The table and checkpoint are paired: neither may be reused with a different counterpart.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() > batch_id:
            raise ValueError(
                f"{table.folder} is ahead of the checkpoint {checkpoint}; they do not belong together"
            )
        if table.has_batch(batch_id, _STREAMED):
            # Already applied, but stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            table.apply(batch_id, to_changes(batch_df), _STREAMED)

    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(upsert_batch)
    )


def run_available_now(
    spark: SparkSession, *writers: DataStreamWriter, partitions: int | None = None
) -> None:
    """Start the streaming queries, process all available input, and stop them.

    The state store is RocksDB unless the session configures another. The number of state ``partitions``
    is fixed on a checkpoint's first run and defaults to the session's shuffle partition count.
    """
    settings = {
        key: value
        for key, value in ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    if partitions:
        settings[SHUFFLE_PARTITIONS_KEY] = str(partitions)
    queries = []
    try:
        with session_settings(spark, settings):
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in writers
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
