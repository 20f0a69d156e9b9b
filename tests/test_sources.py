"""Tests for link file parsing, output publishing, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from idweave import (
    BatchConflict,
    KeyedTable,
    read_link_files,
    read_profiles,
    scratch_scope,
    write_profiles,
)
from idweave.sources.link_files import stream_link_files
from idweave.sources.profile_files import read_snapshot, write_snapshot
from idweave.sources.progress import create_checkpoint_store
from idweave.sources.scratch import materialize, shared_folder, replace_materialized
from idweave.streaming.links import ingest
from idweave.streaming.sinks import run_available_now
from tests.support import bag, make_df, rows


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_read_link_files_parses_fields_without_normalizing(spark, tmp_path):
    # Synthetic input with a byte order mark and CRLF line endings.
    text = '\ufeffa;"x;y"; b ;007;"";{"k":"v;w"};null;g;s;extra\r\n \t\r\n#short\r\n'
    (tmp_path / "links.txt").write_bytes(text.encode())
    assert rows(read_link_files(spark, tmp_path)) == {
        ("a", "x;y", " b ", "007", None, '{"k":"v', 'w"}', "null", "g"),
        ("#short", *[None] * 8),
    }


def test_read_link_files_tolerates_excessive_field_count(spark, tmp_path):
    # Synthetic malformed line that exceeds the CSV reader's column limit.
    (tmp_path / "links.txt").write_text("a;1;b;2" + ";x" * 1_100_000)
    assert rows(read_link_files(spark, tmp_path)) == {("a", "1", "b", "2", *"xxxxx")}


def test_control_character_lines_are_parsed_and_quarantined(spark, tmp_path):
    inbox, links, quarantine, checkpoints = (
        tmp_path / name for name in ("in", "links", "quarantine", "checkpoints")
    )
    inbox.mkdir()
    # Synthetic malformed lines. Only the last one counts as blank.
    (inbox / "links.txt").write_text("\x01\n\x00;x\n \x1f \n\x0b\x0c")
    run_available_now(
        spark, *ingest(stream_link_files(spark, inbox), links, quarantine, checkpoints)
    )
    for df in (read_link_files(spark, inbox), spark.read.parquet(str(quarantine))):
        assert rows(df.select("left_type")) == {("\x01",), ("\x00",), (" \x1f ",)}


def test_published_profiles_are_overwritten_only_on_success(spark, tmp_path):
    def make_profiles_df(id_expr):
        return spark.sql(
            f"SELECT {id_expr} identity_id, map('a', array('1')) id_map, '20240701' generate_date"
        )

    table_dir = tmp_path / "table"
    export_dir = tmp_path / "export"
    write_read_pairs = [
        (
            lambda df: write_snapshot(df, table_dir, "20240701"),
            lambda: read_snapshot(spark, table_dir, "20240701"),
        ),
        (
            lambda df: write_profiles(df, export_dir, "csv"),
            lambda: read_profiles(spark, export_dir, "csv"),
        ),
    ]
    for write, read in write_read_pairs:
        write(make_profiles_df("'first'"))
        with pytest.raises(Exception, match="a made-up failure"):
            write(make_profiles_df("string(raise_error('a made-up failure'))"))
        assert rows(read()) == rows(make_profiles_df("'first'"))
        write(make_profiles_df("'second'"))
        assert rows(read()) == rows(make_profiles_df("'second'"))
    assert not list(tmp_path.rglob("*staging*"))


def test_keyed_table_applies_batches_idempotently_and_supports_time_travel(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], snapshot_every=3)
    assert table.read() is None
    batches = [
        [(1, "a", False), (2, "b", False), (9, "never there", True)],
        [(1, "changed", False), (2, "", True)],
        [(2, "back", False), (3, "c", False)],
        [(1, "", True)],
        [(3, "after the snapshot", False)],
    ]
    expected, expected_versions = {}, []
    for batch_id, batch in enumerate(batches):
        table.apply(batch_id, make_df(spark, batch, "key", "value", "is_deleted"))
        table.apply(batch_id, make_df(spark, batch[::-1], "key", "value", "is_deleted"))
        with pytest.raises(BatchConflict, match="other content"):
            table.apply(
                batch_id,
                make_df(spark, [(7, "a replay with other rows")], "key", "value"),
            )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in batch
        }
        expected_versions.append(
            {row for row in expected.items() if row[1] is not None}
        )
    assert [
        rows(table.read(as_of=batch_id)) for batch_id in range(len(batches))
    ] == expected_versions
    assert {
        Path(uri).parent.name.rpartition("-")[0] for uri in table.read().inputFiles()
    } == {
        "000000000003-snapshot",
        "000000000004-changes",
    }


def test_changes_larger_than_snapshot_trigger_compaction(small_tasks, tmp_path):
    table = KeyedTable(small_tasks, tmp_path, ["id"])
    file_counts = []
    for batch_id, size in enumerate([5000, 10, 20_000]):
        table.apply(batch_id, small_tasks.range(size, numPartitions=1))
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts[:2] == [1, 2] and get_table_folder(table.read()).name.startswith(
        "000000000002-snapshot"
    )
    assert rows(table.read()) == {(key,) for key in range(20_000)}


def test_partially_written_batches_and_checkpoints_are_rewritten(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.apply(0, make_df(spark, [(1, "a")], "key", "value"))
    for name in ("000000000001-changes-second", "step"):
        (tmp_path / name).mkdir()
        # Simulate a truncated file left by a failed write.
        (tmp_path / name / "part-0.parquet").write_text("cut off")
    assert not table.has_batch(1, "second") and rows(table.read()) == {(1, "a")}
    table.apply(1, make_df(spark, [(1, "b")], "key", "value"), "second")
    assert rows(create_checkpoint_store(tmp_path)(table.read(), "step")) == {(1, "b")}


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    shared_dir = Path(shared_folder(spark))
    (shared_dir / "of-another-job").write_text("stays")
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark) as retain:
        first_df = replace_materialized(outer_df, outer_df, "state")
        first_dir = get_table_folder(first_df)
        second_df = replace_materialized(first_df, first_df, "state")
        assert not first_dir.exists()
        retained_df = retain(second_df, "kept")
    assert (
        get_table_folder(second_df).is_relative_to(shared_dir)
        and not get_table_folder(second_df).exists()
    )
    assert bag(retained_df) == bag(outer_df) == bag(spark.range(3))
    assert (shared_dir / "of-another-job").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_folder(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
