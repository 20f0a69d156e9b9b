"""Tests for comparing a keyed table with an earlier version."""

from idweave import KeyedTable
from tests.support import make_df, physical_plan, rows

EXPECTED_DIFF = {(1, "a", "a"), (2, None, "b"), (4, "e", None)}


def make_table_with_changes(spark, table_dir, **options):
    table = KeyedTable(spark, table_dir, ["key"], **options)
    columns = ("key", "value", "is_deleted")
    initial_rows = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        *((key, str(key)) for key in range(10, 3000)),
    ]
    table.apply(0, make_df(spark, initial_rows, "key", "value"))
    table.apply(
        1, make_df(spark, [(2, None, False), (4, "d", False)], *columns).coalesce(1)
    )
    table.apply(
        2, make_df(spark, [(3, None, True), (4, "e", False)], *columns).coalesce(1)
    )
    return table


def test_read_with_earlier_uses_single_join(small_tasks, tmp_path):
    diff_df = make_table_with_changes(small_tasks, tmp_path).read_with_earlier(
        0, "value", "before"
    )
    assert physical_plan(diff_df).count("Join") == 1
    assert rows(diff_df.filter("key < 10")) == EXPECTED_DIFF


def test_read_with_earlier_is_unaffected_by_intermediate_snapshot(spark, tmp_path):
    diff_df = make_table_with_changes(
        spark, tmp_path, snapshot_every=2
    ).read_with_earlier(0, "value", "before")
    assert rows(diff_df.filter("key < 10")) == EXPECTED_DIFF
