"""Tests for streaming restarts, crash recovery and deduplication of redelivered rows."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from idweave import MEMBER_KEY, KeyedTable
from idweave.plans.streams import stream_drop_redeliveries
from idweave.settings import shuffle_partitions
from idweave.sources.link_files import LINK_FIELDS
from idweave.sources.tables import read_table
from idweave.streaming.activity import maintain_activity_totals
from idweave.streaming.links import EDGE_KEY, keep_edge_weights, keep_members
from idweave.streaming.replay import split_into_batches
from idweave.streaming.sinks import ROCKSDB_STATE_CONFIG, run_available_now
from tests.support import utc_timestamp, bag, make_df, link, make_links_df, rows


class CrashingTable(KeyedTable):
    """Keyed table that fails after applying a batch, before the stream commits it to the checkpoint."""

    def apply(self, batch, changes, fingerprint=None):
        super().apply(batch, changes, fingerprint)
        raise OSError("a made-up crash")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a stream reading from it."""

    def append_batch(batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "inbox"))

    return append_batch


def test_deduplication_keeps_one_source_row_per_link(spark, data_dir):
    source_rows = bag(read_table(spark, data_dir, "id_links"))
    deduplicated_df = stream_drop_redeliveries(spark, data_dir)
    assert rows(deduplicated_df.select(*LINK_FIELDS)) == {
        row[:-1] for row in source_rows
    }
    assert rows(deduplicated_df) < set(source_rows)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)
    assert shuffle_partitions(spark) == 8


@pytest.mark.parametrize(
    ("job", "keys"), [(keep_edge_weights, EDGE_KEY), (keep_members, MEMBER_KEY)]
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, deliver, tmp_path, job, keys
):
    table = KeyedTable(spark, tmp_path / "table", keys)
    checkpoint_dir = tmp_path / "checkpoint"
    stream_df = deliver(make_links_df(spark, [link("a=1", "b=1")]))
    with pytest.raises(StreamingQueryException, match="a made-up crash"):
        run_available_now(
            spark,
            job(stream_df, CrashingTable(spark, table.folder, keys), checkpoint_dir),
        )
    deliver(make_links_df(spark, [link("b=1", "a=1", "2020-01-01")]))
    run_available_now(spark, job(stream_df, table, checkpoint_dir))
    assert set(bag(table.read().select("weight"))) == {(20,)}


def test_table_rejects_stream_with_mismatched_checkpoint(spark, deliver, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", MEMBER_KEY)
    table.apply(
        5, make_df(spark, [("a", "1", 10, "id")], *MEMBER_KEY, "weight", "identity_id")
    )
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        run_available_now(
            spark,
            keep_members(
                deliver(make_links_df(spark, [link("a=1", "b=1")])),
                table,
                tmp_path / "new",
            ),
        )


def test_events_are_deduplicated_across_batches(spark, deliver, tmp_path):
    members_df = make_df(
        spark, [("phone::1", "ada"), ("email::a", "ada")], "node", "identity_id"
    )
    totals = KeyedTable(spark, tmp_path / "totals", ["identity_id"])
    event = (1, "phone", "1", utc_timestamp("2024-05-01"), 100)
    late_event = (2, "email", "a", utc_timestamp("2020-01-01"), 5)
    for batch in ([event, event], [event, late_event]):
        stream_df = deliver(
            make_df(
                spark,
                batch,
                "activity_id",
                "id_type",
                "id_value",
                "occurred_at",
                "amount_cents",
            )
        )
        run_available_now(
            spark,
            maintain_activity_totals(
                stream_df, members_df, totals, tmp_path / "checkpoint"
            ),
        )
    assert rows(totals.read()) == {("ada", 2, 105, utc_timestamp("2024-05-01"))}


@pytest.mark.parametrize(
    "times", [[None, None], [7, 7], [None, -(2**62), 0, 1, 2**62], list(range(10))]
)
def test_split_into_batches_includes_each_row_exactly_once(spark, times):
    df = spark.createDataFrame(list(enumerate(times)), "number int, time bigint")
    assert sum(map(bag, split_into_batches(df, "time")), Counter()) == bag(df)
