"""Tests for the tables written by the maintenance jobs."""

import pytest

from idweave import MEMBER_KEY, BatchConflict, KeyedTable, merge_batch, resolve_links
from idweave.operators.changes import PROFILE_KEY, STORED_FIELDS
from idweave.operators.registry import number_rows, register_identifiers
from idweave.plans import maintenance, maintenance_sql
from idweave.plans.common_sql import (
    links_cte,
    nodes_cte,
    profiles_cte,
    build_query,
    resolution_ctes,
)
from idweave.plans.streams_sql import STORED_MEMBERS
from idweave.sources.tables import read_table
from tests.brute_force import digest
from tests.support import (
    assert_matches_sql,
    utc_timestamp,
    bag,
    make_df,
    link,
    make_links_df,
    rows,
)

SELECT_STORED = "SELECT id_type, id_value, weight, identity_id FROM members"
INITIAL_LINKS = [
    link("n=a", "n=b", "2024-03-01"),
    link("n=b", "n=c", "2024-06-10"),
    link("n=x", "n=y", "2024-06-10"),
]
EXTENDED_LINKS = [
    *INITIAL_LINKS,
    link("n=d", "n=e", "2024-06-20"),
    link("n=a", "n=b", "2024-06-20"),
]
CORRECTED_LINKS = [*INITIAL_LINKS[:2], link("n=late", "n=a", "2024-02-01")]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_merge_matches_full_rebuild_and_is_idempotent(spark, data_dir, tmp_path):
    first_result = bag(maintenance.merge_new_links(spark, data_dir, str(tmp_path)))
    assert_matches_sql(
        KeyedTable(spark, tmp_path / "members", MEMBER_KEY).read(),
        STORED_MEMBERS,
        data_dir,
    )
    mtimes = get_file_mtimes(tmp_path)
    assert (
        bag(maintenance.merge_new_links(spark, data_dir, str(tmp_path))) == first_result
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_reruns_with_changed_links_match_full_rebuild(spark, make_folder, tmp_path):
    for links in (INITIAL_LINKS, EXTENDED_LINKS, CORRECTED_LINKS, INITIAL_LINKS):
        input_dir = make_folder(id_links=links)
        merged_df = maintenance.merge_new_links(spark, input_dir, str(tmp_path))
        assert_matches_sql(merged_df, maintenance_sql.MERGED_MEMBERS, input_dir)


def test_incremental_run_updates_stored_profiles_and_registry(
    spark, make_folder, tmp_path
):
    current_ids = set()
    for links in (INITIAL_LINKS, EXTENDED_LINKS):
        input_dir = make_folder(id_links=links)
        previous_ids = current_ids
        maintenance.merge_profile_changes(spark, input_dir, str(tmp_path))
        current_ids = rows(
            maintenance.register_node_ids(spark, input_dir, str(tmp_path)).select(
                "id_value", "node_id"
            )
        )
    profiles_df = KeyedTable(spark, tmp_path / "profiles", PROFILE_KEY).read()
    assert_matches_sql(
        profiles_df,
        build_query(resolution_ctes(), profiles_cte(), "FROM profiles"),
        input_dir,
    )
    assert previous_ids < current_ids and sorted(
        node_id for _, node_id in current_ids
    ) == list(range(1, 8))
    mtimes = get_file_mtimes(tmp_path)
    maintenance.merge_profile_changes(spark, input_dir, str(tmp_path))
    maintenance.register_node_ids(spark, input_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes


def test_retractions_are_cumulative_and_idempotent(spark, make_folder, tmp_path):
    links = [
        link("n=a", "n=b", source="s1"),
        link("n=b", "n=c", source="s2"),
        link("n=c", "n=d", source=None),
    ]
    input_dir = make_folder(id_links=links)
    table = KeyedTable(spark, tmp_path / "members", MEMBER_KEY)
    first_result = rows(
        maintenance.retract_source(spark, input_dir, str(tmp_path), "s1")
    )
    assert rows(maintenance.retract_source(spark, input_dir, str(tmp_path), "s2")) == {
        ("n", "b", digest("n::b"), None),
        ("n", "c", digest("n::b"), digest("n::c")),
        ("n", "d", digest("n::b"), digest("n::c")),
    }
    mtimes = get_file_mtimes(tmp_path)
    assert (
        rows(maintenance.retract_source(spark, input_dir, str(tmp_path), "s1"))
        == first_result
    )
    assert get_file_mtimes(tmp_path) == mtimes
    assert rows(table.read()) == {("n", value, 10, digest("n::c")) for value in "cd"}


def test_merge_batch_skips_replays_and_rejects_conflicts(spark, tmp_path):
    table, (batch_df, conflicting_df) = KeyedTable(spark, tmp_path, MEMBER_KEY), (
        make_links_df(spark, [row]) for row in INITIAL_LINKS[:2]
    )
    merge_batch(table, 5, batch_df)
    merge_batch(table, 5, batch_df)
    with pytest.raises(BatchConflict, match="never had"):
        merge_batch(table, 3, conflicting_df)
    with pytest.raises(BatchConflict, match="other content"):
        merge_batch(table, 5, conflicting_df)
    assert rows(table.read().select("id_value", "weight")) == {("a", 10), ("b", 10)}


def test_repeated_link_updates_identity_id_for_affected_component_only(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, MEMBER_KEY)
    merge_batch(
        table,
        0,
        make_links_df(
            spark, [link("n=a", "n=b"), link("n=b", "n=c"), link("n=x", "n=y")]
        ),
    )
    merge_batch(table, 1, make_links_df(spark, [link("n=b", "n=a")]))
    assert rows(table.changes(1).select("id_value", "weight", "identity_id")) == {
        ("a", 20, digest("n::c")),
        ("b", 30, digest("n::c")),
        ("c", 10, digest("n::c")),
    }


def test_weighted_batches_match_full_rebuild_when_min_weight_member_changes(
    spark, tmp_path
):
    columns = (
        "left_type",
        "left_value",
        "left_weight",
        "right_type",
        "right_value",
        "right_weight",
    )
    old_links = [
        ("n", "a", 1, "n", "b", 50),
        ("n", "b", 5, "n", "c", 7),
        ("n", "x", 1, "n", "y", 2),
    ]
    new_links = [
        ("n", "b", -60, "n", "d", 3),
        ("n", "x", 0, "n", "y", 0),
        ("n", "z", 0, "n", "z", 0),
    ]
    table = KeyedTable(spark, tmp_path, MEMBER_KEY)
    for batch_id, links in enumerate([old_links, new_links]):
        merge_batch(table, batch_id, make_df(spark, links, *columns))
    assert rows(table.read()) == rows(
        resolve_links(make_df(spark, old_links + new_links, *columns)).select(
            STORED_FIELDS
        )
    )
    assert {value for (value,) in rows(table.changes(1).select("id_value"))} == set(
        "abcdz"
    )


def test_merge_batch_rejects_link_weight_because_pairs_are_not_stored(spark, tmp_path):
    negative_links_df = make_links_df(spark, [link("n=a", "n=b")]).selectExpr(
        "*", "-10 AS link_weight"
    )
    with pytest.raises(ValueError, match="link_weight"):
        merge_batch(KeyedTable(spark, tmp_path, MEMBER_KEY), 0, negative_links_df)


def test_applied_profile_changes_match_full_rebuild(spark, data_dir, tmp_path):
    maintenance.merge_profile_changes(spark, data_dir, str(tmp_path))
    table = KeyedTable(spark, tmp_path / "profiles", PROFILE_KEY)
    table.apply(2, table.changes(1))
    expected_sql = build_query(
        resolution_ctes(), profiles_cte(), "SELECT identity_id, id_map FROM profiles"
    )
    for batch_id in (1, 2):
        assert_matches_sql(table.read(as_of=batch_id), expected_sql, data_dir)


def test_retraction_matches_full_rebuild_without_source(spark, data_dir, tmp_path):
    maintenance.retract_source(spark, data_dir, str(tmp_path), "ods.app_login")
    filtered_ctes = resolution_ctes(
        "(FROM id_links WHERE source_name IS DISTINCT FROM 'ods.app_login')"
    )
    table = KeyedTable(spark, tmp_path / "members", MEMBER_KEY)
    assert_matches_sql(
        table.read(), build_query(filtered_ctes, SELECT_STORED), data_dir
    )


def test_erasure_removes_only_rows_referencing_erased_identifiers(
    spark, data_dir, tmp_path
):
    erased_ids = rows(
        maintenance.erase_identities(spark, data_dir, str(tmp_path)).select(MEMBER_KEY)
    )
    original = bag(read_table(spark, data_dir, "id_links"))
    expected = {
        row: count
        for row, count in original.items()
        if not {row[:2], row[2:4]} & erased_ids
    }
    assert ("a", "p::q") in erased_ids and len(expected) < len(original)
    assert bag(spark.read.parquet(str(tmp_path / "id_links"))) == expected


def test_node_ids_are_consecutive_and_stable_across_incremental_loads(
    spark, data_dir, tmp_path
):
    registry_df = maintenance.register_node_ids(spark, data_dir, str(tmp_path))
    first_seen_sql = build_query(
        links_cte(),
        nodes_cte(extra="min(arrived_at) AS first_seen"),
        "SELECT id_type, id_value, first_seen FROM nodes",
    )
    assert_matches_sql(registry_df.drop("node_id"), first_seen_sql, data_dir)
    node_ids, timestamps = zip(
        *sorted(rows(registry_df.select("node_id", "first_seen")))
    )
    assert node_ids == tuple(range(1, len(node_ids) + 1))
    is_new = [timestamp >= utc_timestamp("2024-06-01") for timestamp in timestamps]
    assert is_new == sorted(is_new) and 0 < sum(is_new) < len(is_new)

    registry = KeyedTable(spark, tmp_path / "node_ids", MEMBER_KEY)
    register_identifiers(registry, read_table(spark, data_dir, "id_links"))
    assert registry.changes(2).isEmpty()


def test_row_numbers_are_consecutive_across_uneven_and_empty_partitions(spark):
    uneven_df = spark.range(100, numPartitions=10).filter("id NOT BETWEEN 13 AND 47")
    assert sorted(
        row_number for _, row_number in rows(number_rows(uneven_df, "number", 5))
    ) == list(range(5, 70))
