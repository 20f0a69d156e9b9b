"""Tests for row size limits: a group that exceeds one row raises an error unless pagination is requested."""

import pytest

from idweave import RowTooLarge, run_link_table
from idweave.algorithms.edges import adjacency
from idweave.plans.maintenance import merge_profile_changes
from idweave.plans.resolution import profile_pages
from idweave.plans.resolution_sql import PLAIN_MEMBERS
from idweave.settings import MAX_ROW_BYTES_KEY, session_settings
from idweave.sources.profile_files import read_snapshot
from tests.brute_force import digest, star
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_df, link, make_links_df, rows, run_duckdb

HUB_LINKS = [link("device=0", f"cookie={n:03d}") for n in range(200)]


def test_pages_contain_each_member_once_and_respect_size_limit(spark, make_folder):
    wide_links = [
        link("device=0", f"type{n}={'v' * length}")
        for n in range(10)
        for length in (1400, 2000)
    ]
    input_dir = make_folder(
        id_links=[
            *EDGE_CASE_ROWS["id_links"],
            *HUB_LINKS,
            *wide_links,
            link("device=0", "t" * 4000 + "=v"),
        ]
    )
    pages = rows(profile_pages(spark, input_dir, max_bytes=3000))
    members = [
        (id_type, value, page[0])
        for page in pages
        for id_type, values in page[2]
        for value in values
    ]
    assert sorted(members) == sorted(rows(run_duckdb(PLAIN_MEMBERS, input_dir)))
    for _, _, id_map in pages:
        sizes = [
            len((id_type + value).encode()) + 16
            for id_type, values in id_map
            for value in values
        ]
        assert len(sizes) == 1 or sum(sizes) <= 3000
    assert (
        len({page[:2] for page in pages})
        == len(pages)
        > len({page[0] for page in pages})
    )


def test_oversized_identity_is_reported_and_snapshot_is_unchanged(spark, tmp_path):
    base_links = [link("a=1", "b=1")]
    published = rows(
        run_link_table(make_links_df(spark, base_links), str(tmp_path), "20240701")
    )
    with session_settings(spark, {MAX_ROW_BYTES_KEY: "2000"}):
        with pytest.raises(
            RowTooLarge, match=f"{digest('cookie::000')}.*profile_pages"
        ):
            run_link_table(
                make_links_df(spark, HUB_LINKS + base_links), str(tmp_path), "20240701"
            )
    assert rows(read_snapshot(spark, tmp_path / "profiles", "20240701")) == published


def test_extended_identity_emits_one_update_even_if_total_size_exceeds_row_limit(
    spark, make_folder
):
    unrelated_links = [link(f"a={n}", f"b={n}") for n in range(100)]
    input_dir = make_folder(
        id_links=[
            *HUB_LINKS,
            *unrelated_links,
            link("device=0", "cookie=new", "2024-06-15"),
        ]
    )
    with session_settings(spark, {MAX_ROW_BYTES_KEY: "6000"}):
        (change,) = merge_profile_changes(spark, input_dir).collect()
    assert (
        change[:2] == (digest("cookie::000"), "update")
        and len(change.id_map["cookie"]) == 201
    )


def test_hub_adjacency_is_one_complete_row_or_raises(spark):
    edges_df = make_df(spark, star(7, 200) * 2, "src", "dst")
    with session_settings(spark, {MAX_ROW_BYTES_KEY: "2000"}):
        assert rows(adjacency(edges_df).filter("node = 7")) == {
            (7, tuple(range(8, 208)), 200)
        }
    with session_settings(spark, {MAX_ROW_BYTES_KEY: "1000"}), pytest.raises(
        RowTooLarge, match="^7 needs"
    ):
        adjacency(edges_df)
