"""Tests for Bloom filtering, which avoids shuffling unmatched rows even when a join is too large to broadcast."""

import pytest

from idweave import MEMBER_KEY, KeyedTable, merge_batch
from idweave.skew import sieve
from tests.brute_force import digest
from tests.support import make_df, link, make_links_df, rows


def member_table(spark, table_dir, num_members):
    """Create a member table of two-member identities: (n::0, n::0+), (n::1, n::1+), and so on."""
    members = [
        ("n", f"{n}{suffix}", 10, digest(f"n::{n}"))
        for n in range(num_members // 2)
        for suffix in ("", "+")
    ]
    table = KeyedTable(spark, table_dir, MEMBER_KEY)
    table.apply(0, make_df(spark, members, *MEMBER_KEY, "weight", "identity_id"))
    return table


@pytest.mark.parametrize(("words", "most_passing"), [(sieve.MAX_WORDS, 600), (1, 3000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    candidates, rejected = map(
        rows, sieve.BloomFilter(spark.range(500), "id").split(spark.range(3000), "id")
    )
    assert candidates >= rows(spark.range(500)) and len(candidates) <= most_passing
    assert rejected == rows(spark.range(3000)) - candidates


def test_merge_does_not_shuffle_unaffected_members(spark, tmp_path, looked_up):
    table = member_table(spark, tmp_path, 10_000)
    merge_batch(table, 1, make_links_df(spark, [link("n=1", "n=2")]))
    assert sum(looked_up) < 1000
    changes = rows(table.changes(1).select("id_value", "identity_id"))
    assert changes == {(value, digest("n::1+")) for value in ("1", "1+", "2", "2+")}


def test_merge_is_exact_when_bloom_filter_is_saturated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    table = member_table(spark, tmp_path, 600)
    merge_batch(
        table, 1, make_links_df(spark, [link(f"n={n}", f"n={n}") for n in range(200)])
    )
    assert rows(table.changes(1).select("id_value", "weight", "identity_id")) == {
        (f"{n}{suffix}", weight, digest(f"n::{n}+"))
        for n in range(200)
        for suffix, weight in (("", 30), ("+", 10))
    }
